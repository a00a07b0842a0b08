"""Tests for rankings and metrics on small corpora, with hand-computed expected values."""

from math import log, log2

import pytest

from termloom.operators.block_search import search_blocks
from termloom.operators.evaluation import ranking_quality
from termloom.operators.expansion import (
    find_related_terms,
    search_with_feedback,
    propagate_relevance,
)
from termloom.operators.phrases import phrase_postings
from termloom.operators.positional import with_snippets
from termloom.operators.posting_lists import build_skip_blocks
from termloom.operators.requests import compare_answers
from termloom.operators.saved_searches import count_hits_by_facet, search_bm25
from termloom.operators.store_content import build_row_store_content
from termloom.scratch import materialize
from tests.helpers import CORPUS_SCHEMA, utc_timestamp, make_df, rows

HITS_SCHEMA = "search_id bigint, file_name string, score double"


def make_corpus_df(spark, **bodies):
    return make_df(spark, CORPUS_SCHEMA, bodies.items())


def make_search_df(spark, *terms):
    return make_df(spark, "saved_searches", [(1, list(terms), None)])


def make_requests_df(spark, *term_lists):
    return make_df(
        spark, "request_id bigint, terms array<string>", list(enumerate(term_lists))
    )


def test_bm25(spark):
    # The three non-empty files average two tokens each. Two contain "zip", so its IDF is ln(1 + 1.5 / 2.5).
    result = search_bm25(
        make_search_df(spark, "zip"),
        make_corpus_df(spark, a="zip zip x", b="zip", c="x y", d=None),
    )
    assert rows(result) == [
        (1, "a", pytest.approx(log(1.6) * 4.4 / (2 + 1.2 * 1.375)), 2),
        (1, "b", pytest.approx(log(1.6) * 2.2 / (1 + 1.2 * 0.625)), 1),
    ]


def test_pseudo_relevance_feedback(spark):
    # In the only hit, TF-IDF is 2 ln 2 for "wheel" and ln 2 for "road".
    # The query is therefore expanded with "wheel", which matches b but not c.
    corpus = make_corpus_df(
        spark, a="car wheel wheel road", b="wheel", c="road", d="rose"
    )
    assert rows(
        search_with_feedback(make_search_df(spark, "car"), corpus, additions=1)
    ) == [
        (1, "a", pytest.approx(log(4) + 2 * log(2)), 1, "wheel"),
        (1, "b", pytest.approx(log(2)), 2, "wheel"),
    ]


def test_relevance_propagation(spark):
    # File a receives all the probability mass and propagates half back: 1/3 to "car" and 1/6 to "road".
    # The other half restarts at "car".
    result = propagate_relevance(
        make_corpus_df(spark, a="car road", b="road", c="rose"),
        ["car"],
        steps=2,
        restart=0.5,
    )
    assert rows(result) == [
        ("a", pytest.approx(5 / 6 + 1 / 12)),
        ("b", pytest.approx(1 / 12)),
    ]


def test_related_terms(spark):
    corpus = make_corpus_df(
        spark, a="car road wheel", b="car road wheel", c="car rose", d="road"
    )
    result = find_related_terms(make_df(spark, "term string", [("car",)]), corpus)
    assert rows(result) == [("car", "road", 2, 2 / 4, 2), ("car", "wheel", 2, 2 / 3, 1)]


def test_facets(spark):
    files = [
        ("a", "web", utc_timestamp("2024-01-31T23:59"), "x", ""),
        ("b", "web", utc_timestamp("2024-02-01T00:00"), None, ""),
    ]
    result = count_hits_by_facet(
        make_df(spark, HITS_SCHEMA, [(1, "a", 1.0), (1, "b", 2.0)]),
        make_df(spark, "corpus_files", files),
    )
    assert rows(result.drop("search_id")) == [
        ("category", "(none)", 1, "b"),
        ("category", "x", 1, "a"),
        ("month", "2024-01", 1, "a"),
        ("month", "2024-02", 1, "b"),
        ("origin", "web", 2, "b"),
    ]


def test_snippets(spark):
    hits = make_df(spark, HITS_SCHEMA, [(1, "a", 1.0)])
    corpus = make_corpus_df(spark, a="One two three ZIP, 00 four five zip")
    result = with_snippets(hits, make_search_df(spark, "00", "zip"), corpus, context=2)
    assert rows(result, "snippet") == [("two three [zip] [00] four",)]


def test_ranking_quality(spark):
    # Excluding the unjudged hit, the ranking is a (grade 0), b (3). The ideal ranking is b (3), c (2).
    hits = make_df(
        spark, HITS_SCHEMA, [(1, "ungraded", 3.0), (1, "a", 2.0), (1, "b", 1.0)]
    )
    judgments = make_df(
        spark, "judgments", [(1, "a", 0), (1, "b", 1), (1, "b", 3), (1, "c", 2)]
    )
    ndcg = (3 / log2(3)) / (3 + 2 / log2(3))
    assert rows(ranking_quality(make_search_df(spark), hits, judgments)) == [
        (1, 3, 0.1, 0.5, 0.5, pytest.approx(ndcg))
    ]


def test_phrases_require_min_document_frequency_and_lift(spark):
    # "new" and "york" each occur twice in 8 tokens, so "new york" has a lift of 2 * 8 / 4. The lift of "a a" is 1.
    corpus = make_corpus_df(spark, f="New York: a a", g="a a, new-york")
    assert rows(phrase_postings(corpus, 2, 4)) == [
        ("new york", name, 1, 2, 4.0, 0.5) for name in "fg"
    ]
    assert (
        phrase_postings(corpus, 2, 5).isEmpty()
        and phrase_postings(corpus, 3, 1).isEmpty()
    )


def test_blocks_are_skipped_by_file_name_range_and_max_weight(either_spark):
    # With a block size of 2, the file name ranges are r: a-z; x: a-b, c-d, y-z; y: b-bb, z.
    # Of the postings for r, only z falls within a block range of y.
    posting_lists = {
        "r": ["a", "z"],
        "x": ["a", "b", "c", "d", "y", "z"],
        "y": ["b", "bb", "z"],
    }
    postings = [
        (term, name, 2.0 if name == "d" else 1.0, 1.0)
        for term, names in posting_lists.items()
        for name in names
    ]
    blocks = build_skip_blocks(
        make_df(
            either_spark,
            "term string, file_name string, tf double, df double",
            postings,
        ),
        2,
    )
    result = search_blocks(
        make_requests_df(either_spark, ["r", "x", "y"], ["x"], ["x", "new"], []),
        materialize(blocks),
        1,
    )
    assert rows(result) == [
        (0, 1, "z", 3.0, 6, 3),
        (1, 1, "d", 2.0, 3, 2),
        (2, 0, None, None, 3, 3),
    ]


def test_compares_search_results_between_stores(spark):
    def make_store(**posting_lists):
        term_rows = [
            (term, 1, "1", list(zip(names, "321")))
            for term, names in posting_lists.items()
        ]
        return build_row_store_content(make_df(spark, "term_rows", term_rows))

    live = make_store(p="ab", q="ab", r="ab")
    staged = make_store(p="abc", q="ba", r="ac", s="a")
    assert rows(
        compare_answers(
            make_requests_df(spark, ["p"], ["q"], ["r"], ["s"], ["t"], None),
            live,
            staged,
            limit=2,
        )
    ) == [
        (0, 2, 3, 2, "same"),
        (1, 2, 2, 2, "reordered"),
        (2, 2, 2, 1, "changed"),
        (3, 0, 1, 0, "changed"),
        (4, 0, 0, 0, "same"),
    ]
