"""Tests for all-terms (AND) search, using hand-computed cases and a pure Python reference on random corpora."""

from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.operators.index_lines import import_postings
from termloom.operators.indexing import corpus_postings, format_index, with_weight
from termloom.operators.positional import search_by_proximity, search_phrases
from termloom.operators.requests import Searcher, find_zero_hit_requests
from termloom.operators.saved_searches import find_all_terms_hits
from termloom.operators.search import find_hits, intersect_hits, search, search_corpus
from termloom.scratch import materialize
from tests.helpers import CORPUS_SCHEMA, SMALL_INDEX, make_df, reference_tokenize, rows

WORDS = ["00", "ka", "lo", "mi", "nu", "po", "ra", "zip"]
corpora = st.lists(
    st.lists(st.sampled_from(WORDS), max_size=30), min_size=1, max_size=12
).map(
    lambda docs: [
        ("all-words", " ".join(WORDS)),
        *((f"f-{i}", " ".join(tokens)) for i, tokens in enumerate(docs)),
    ]
)
queries = st.lists(
    st.lists(st.sampled_from(WORDS), min_size=1, max_size=4), min_size=1, max_size=6
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def postings(spark):
    return materialize(
        import_postings(
            make_df(spark, "index_lines", [(1, line) for line in SMALL_INDEX])
        )
    )


def reference_scores(corpus, terms):
    counts_by_file = {name: Counter(reference_tokenize(body)) for name, body in corpus}
    doc_freq = Counter(
        term for term_counts in counts_by_file.values() for term in term_counts
    )
    return {
        name: reduce(
            float.__add__,
            (term_counts[term] / doc_freq[term] for term in sorted(set(terms))),
        )
        for name, term_counts in counts_by_file.items()
        if all(term in term_counts for term in terms)
    }


@pytest.mark.parametrize(
    "terms, expected",
    [
        (["zip", "00"], [("b.txt", 1.75), ("a.txt", 1.0)]),
        (["00", "zip", "00"], [("b.txt", 1.75), ("a.txt", 1.0)]),
        (["zip"], [("a.txt", 0.5), ("b.txt", 0.25), ("c.txt", 0.25), ("d.txt", 0.25)]),
        (["zip", "00", "data"], [("a.txt", 1.5)]),
        (["für"], [("e.txt", 1.0)]),
        (["zip", "nope"], []),
        (["spark", "zip", "data"], []),
        (["Zip"], []),
    ],
)
def test_search(postings, terms, expected):
    ranked_hits = [(rank, *hit) for rank, hit in enumerate(expected, 1)]
    assert rows(search(postings, terms), "rank", "file_name", "score") == ranked_hits


def test_search_limit_returns_top_hits(postings):
    assert rows(search(postings, ["zip"], limit=2)) == [
        ("a.txt", 0.5, 1),
        ("b.txt", 0.25, 2),
    ]


@pytest.mark.parametrize(
    "terms, error", [([], ValueError), ([None], ValueError), ("zip", TypeError)]
)
def test_search_rejects_invalid_terms(postings, terms, error):
    with pytest.raises(error):
        search(postings, terms)


def test_intersect_hits_matches_searching_for_both_terms(postings):
    intersection_df = intersect_hits(
        find_hits(postings, ["00"]), find_hits(postings, ["zip"])
    )
    assert rows(intersection_df, "file_name", "score") == rows(
        find_hits(postings, ["zip", "00"])
    )


def test_single_hit_missed_by_initial_probe_is_still_found(spark):
    posting_lists = {"ka": range(100), "lo": range(99, 200), "mi": range(200, 300)}
    records = [
        (term, f"f{file_id}", 1.0)
        for term, file_ids in posting_lists.items()
        for file_id in file_ids
    ]
    requests = make_df(
        spark,
        "request_id bigint, terms array<string>",
        [(1, ["ka", "lo"]), (2, ["lo", "mi"])],
    )
    zero_hit_df = find_zero_hit_requests(
        requests,
        make_df(spark, "term string, file_name string, weight double", records),
        2,
    )
    assert rows(zero_hit_df) == [(2, "no_common_file", 0, "mi")]


@few_examples
@given(corpora, queries)
def test_all_search_paths_match_reference_scores_exactly(spark, corpus, requests):
    requests = list(enumerate([*requests, WORDS[::-1], WORDS[:5]]))
    expected = sorted(
        (i, *hit)
        for i, terms in requests
        for hit in reference_scores(corpus, terms).items()
    )
    corpus_df = make_df(spark, CORPUS_SCHEMA, corpus)
    assert (
        rows(
            find_all_terms_hits(
                make_df(spark, "search_id bigint, terms array<string>", requests),
                corpus_df,
            )
        )
        == expected
    )

    reimported = import_postings(
        format_index(corpus_df).selectExpr("1L AS load_ts", "index_line AS raw_line")
    )
    assert rows(reimported.drop("load_ts")) == rows(
        with_weight(corpus_postings(corpus_df))
    )
    answers = Searcher(reimported).best_hits(
        make_df(spark, "request_id bigint, terms array<string>", requests), 100
    )
    assert rows(answers.drop("rank")) == expected
    assert dict(
        rows(search_corpus(corpus_df, requests[0][1]).drop("rank"))
    ) == reference_scores(corpus, requests[0][1])


@few_examples
@given(corpora, queries)
def test_phrase_and_proximity_search_match_brute_force(spark, corpus, requests):
    phrases, spans = [], []
    for search_id, terms in enumerate(requests):
        for name, tokens in ((name, reference_tokenize(body)) for name, body in corpus):
            positions = range(len(tokens))
            if starts := [
                pos + 1 for pos in positions if tokens[pos : pos + len(terms)] == terms
            ]:
                phrases.append((search_id, name, len(starts), starts[0]))
            if windows := [
                (j - i + 1, i + 1)
                for i in positions
                for j in positions
                if set(terms) <= set(tokens[i : j + 1])
            ]:
                spans.append((search_id, name, *min(windows)))
    searches = make_df(
        spark, "search_id bigint, terms array<string>", enumerate(requests)
    )
    inputs = searches, make_df(spark, CORPUS_SCHEMA, corpus)
    assert rows(search_phrases(*inputs).drop("score", "rank")) == sorted(phrases)
    assert rows(search_by_proximity(*inputs).drop("rank")) == sorted(spans)
