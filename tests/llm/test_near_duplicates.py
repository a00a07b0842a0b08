"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest

from termloom.llm import near_duplicates, queries, set_join
from termloom.llm.count_tree import GROUPS, CountTree, is_similar
from termloom.llm.near_duplicates import drop_near_duplicates, jaccard_components
from tests.helpers import assert_tables_equal, make_df, rows, run_sql, measure_shuffle
from tests.llm.samples import DOCS_SCHEMA, documents, random_words


def brute_force_near_duplicates(docs, percent=80, width=5):
    def build_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [build_shingles(text) for _, text in docs]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for start, (doc_id, _) in enumerate(docs):
        component = [start]
        for node in component:
            component += set(neighbors[node]) - set(component)
        min_doc_id = min(
            (docs[node][0] for node in component if docs[node][0] is not None),
            default=None,
        )
        results.append(
            (doc_id, len(shingle_sets[start]), min_doc_id, len(neighbors[start]))
        )
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            ["x", "y", f"new{rng.random()}"], k=rng.randint(0, 1)
        )
    return words


def families():
    rng = random.Random(5)
    texts = [
        apply_random_edits(rng, random_words("dense", 90), rng.randint(0, 4))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, random_words(seed, 20 + 9 * seed), rng.randint(0, 5))
        for seed in range(25)
        for _ in range(3)
    ]
    texts += [
        random_words("chain", 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    texts += [
        [*random_words(f"letter{size}", size), f"name{n}"]
        for size in (8, 11, 12, 60)
        for n in range(12)
    ]
    texts += [random_words("letter11", 11)]
    texts += [
        random_words("boilerplate", 50) + random_words(f"own{size}", size)
        for size in range(0, 40, 2)
    ]
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("percent", "width", "page_sets"), [(80, 5, 16), (50, 2, 2048)]
)
def test_components_and_link_counts_match_brute_force(spark, percent, width, page_sets):
    texts = families()
    docs = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    actual = jaccard_components(
        make_df(spark, DOCS_SCHEMA, docs), percent, width, page_sets
    )
    assert rows(actual) == brute_force_near_duplicates(docs, percent, width)


def test_handles_edge_cases_threshold_ties_and_long_texts(spark_at_scale):
    short_doc = random_words(1, 9)
    long_doc = random_words(2, 120_000)
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (4, ""),
            (5, "One\x0btwo"),
            (6, "one  TWO"),
            (7, "É"),
            (8, "é"),
        ],
        *[
            (9, " ".join(short_doc)),
            (10, " ".join(short_doc[:8])),
            (11, " ".join(short_doc[:7])),
            (12, "a\xa0b"),
            (13, "a b"),
        ],
        *[
            (14, " ".join(long_doc)),
            (15, " ".join(long_doc[9_000:])),
            (16, "la " * 500),
            (17, "la " * 5),
        ],
        *[
            (20, "same row"),
            (20, "same row"),
            (21, "same id"),
            (21, "one two"),
            (None, "a b"),
            (None, "nobody"),
        ],
    ]
    expected = brute_force_near_duplicates(docs)
    assert (10, 4, 9, 1) in expected and (11, 3, 11, 0) in expected
    assert (
        rows(jaccard_components(make_df(spark_at_scale, DOCS_SCHEMA, docs))) == expected
    )


def test_components_are_unchanged_without_link_counts(spark):
    docs = list(enumerate(families()))
    actual = jaccard_components(
        make_df(spark, DOCS_SCHEMA, docs), page_sets=32, count_links=False
    )
    assert rows(actual) == [row[:3] for row in brute_force_near_duplicates(docs)]


def test_deduplication_keeps_one_row_per_component(spark):
    words = random_words(3, 60)
    duplicates = [
        (9, " ".join(words)),
        (4, " ".join(words[1:])),
        (4, " ".join(words[1:])),
        (None, " ".join(words[2:])),
    ]
    singletons = [(1, None), (2, ""), (3, ""), (9, " ".join(words[30:]))]
    assert rows(
        drop_near_duplicates(make_df(spark, DOCS_SCHEMA, duplicates + singletons))
    ) == sorted([duplicates[1], *singletons])


def test_deduplication_is_exact_without_self_joining_large_clusters(spark, monkeypatch):
    def seats_spy(meetings, page_places):
        captured_pairs.append(meetings.collect())
        return original_seats(meetings, page_places)

    original_seats = set_join._seats
    captured_pairs = []
    docs = list(enumerate(families()))
    monkeypatch.setattr(set_join, "_seats", seats_spy)
    retained_ids = rows(
        drop_near_duplicates(make_df(spark, DOCS_SCHEMA, docs), page_sets=8), "doc_id"
    )
    assert retained_ids == [
        (doc_id,)
        for doc_id, _, min_doc_id, _ in brute_force_near_duplicates(docs)
        if doc_id == min_doc_id
    ]
    cluster_pairs = [
        (host, page)
        for host, page in captured_pairs[1]
        if host.is_cluster or page.is_cluster
    ]
    assert cluster_pairs and not any(
        host[:3] == page[:3] for host, page in cluster_pairs
    )


def test_finds_singletons_without_shuffling_one_row_per_shingle(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BYTES", 50_000, raising=False)
    texts = [
        " ".join(f"d{doc_idx}w{word_idx}" for word_idx in range(5004))
        for doc_idx in range(20)
    ]
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [*enumerate(texts[:18]), (18, texts[0]), (1, texts[18]), (None, texts[19])],
    )
    run = measure_shuffle(
        spark, lambda: rows(near_duplicates._find_singletons(docs, 80, 5))
    )
    assert (
        run.result == [(doc_id, 5000) for doc_id in range(2, 18)]
        and 0 < run.rows < 1000
    )


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = (
        rng.poisson(2, (12, GROUPS)).repeat(50, axis=0)
        + rng.poisson(0.2, (600, GROUPS))
    ).astype(np.int32)
    sizes = points.sum(axis=1)
    similar_mask = is_similar(
        np.minimum(points[:, None], points).sum(axis=2), sizes[:, None], sizes, 80
    )
    assert sorted(zip(*CountTree(points, sizes).search(points, sizes, 80))) == list(
        zip(*np.nonzero(similar_mask))
    )
    assert 600 < similar_mask.sum() < 600**2 / 10


def test_components_query_matches_reference_sql(spark, medium_dir):
    actual = queries.near_duplicate_components(spark, medium_dir).toArrow()
    assert_tables_equal(
        actual, run_sql(medium_dir, queries.NEAR_DUPLICATE_COMPONENTS_SQL)
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_components(documents(spark, ["a"]), percent=0)
