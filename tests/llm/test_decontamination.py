"""Tests for spaced-seed decontamination against a brute-force sliding-window reference."""

import random
from itertools import combinations

import pytest

from termloom.llm import decontamination, queries
from termloom.llm.decontamination import (
    MIN_ITEM_WORDS,
    SUBSTITUTIONS,
    WINDOW,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    words_needed,
)
from tests.helpers import make_df, get_executed_plan, rows
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    DOCS_SCHEMA,
    documents,
    random_words,
    read_table_rows,
)


def overlaps(doc, item):
    if len(item) < MIN_ITEM_WORDS:
        return False
    min_matches = words_needed(min(len(item), WINDOW))
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + pos < len(doc) and doc[offset + pos] == word
            for pos, word in enumerate(item)
        ]
        if sum(matches) >= min_matches and any(
            sum(matches[pos : pos + WINDOW]) >= min_matches for pos in range(len(item))
        ):
            return True
    return False


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
    )


def test_flags_matches_only_within_substitution_limit_at_any_position(spark):
    item = random_words(1, WINDOW)
    substitution_sets = [
        *combinations(range(WINDOW), SUBSTITUTIONS),
        *combinations(range(WINDOW), SUBSTITUTIONS + 1),
    ]
    texts = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitution_sets
    ]
    flags = rows(
        flag_contaminated(documents(spark, texts), make_benchmark_df(spark, [item])),
        "doc_id",
        "contaminated",
    )
    assert flags == [
        (doc_id, len(positions) == SUBSTITUTIONS)
        for doc_id, positions in enumerate(substitution_sets)
    ]


@pytest.mark.parametrize("filter_bits", [64, 2**20])
def test_overlaps_match_brute_force_regardless_of_filter_size(
    spark_at_scale, filter_bits
):
    rng = random.Random(2)
    items = [
        rng.choices("abcdefgh", k=length)
        for length in (3, 7, 8, 10, 12, 14, 16, 25, 40)
    ]
    docs = []
    for _ in range(150):
        passage = [
            rng.choice("abz") if rng.random() < 0.17 else word
            for word in rng.choice(items)
        ]
        docs.append(
            rng.choices("abcdefgh", k=rng.randint(0, 9))
            + passage[rng.randint(0, 2) :]
            + ["z"]
        )
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if overlaps(doc, item)
    ]
    corpus = documents(spark_at_scale, map(" ".join, docs))
    overlaps_df = find_overlaps(
        corpus, make_benchmark_df(spark_at_scale, items), filter_bits
    )
    assert (
        rows(overlaps_df, "doc_id", "item_id") == expected and 20 < len(expected) < 130
    )


def test_finds_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = random_words(3, 30)
    text = " ".join(random_words(4, 200_000)) + "\n“" + ", ".join(item).upper() + "”"
    assert rows(
        find_overlaps(documents(spark, [text]), make_benchmark_df(spark, [item]))
    ) == [(0, 0, 200_000, 200_029, 16)]


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark):
    leaked_text = " ".join(random_words(5, 20))
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (2, None),
            (3, ""),
            (4, "clean"),
        ],
    )
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "clean"),
            (None, leaked_text),
            (None, "clean"),
            (2, None),
        ],
    )
    clean, contaminated = (False, 0, 0), (True, 2, 20)
    expected = [
        (None, *clean),
        (None, *contaminated),
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
    ]
    assert rows(flag_contaminated(docs, benchmark)) == expected
    assert rows(drop_contaminated(docs, benchmark)) == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_salts_hot_keys_when_benchmark_is_too_large_to_broadcast(spark_at_scale):
    item = random_words(6, 20)
    overlaps_df = find_overlaps(
        documents(spark_at_scale, [" ".join(item)] * 30),
        make_benchmark_df(spark_at_scale, [item]),
    )
    assert rows(overlaps_df) == [(doc_id, 0, 0, 19, 16) for doc_id in range(30)]
    assert "_salt" in get_executed_plan(
        overlaps_df
    ) and "ArrowEvalPython" not in get_executed_plan(overlaps_df)


def test_drop_contaminated_deduplicates_prompt_shared_by_many_items(spark, monkeypatch):
    def spy_item_seeds(benchmark):
        captured_seeds.append(original_item_seeds(benchmark))
        return captured_seeds[-1]

    original_item_seeds = decontamination._item_seeds
    captured_seeds = []
    prompt = random_words("prompt", 300)
    monkeypatch.setattr(decontamination, "_item_seeds", spy_item_seeds)
    benchmark = make_benchmark_df(
        spark, [prompt + random_words(i, 16) for i in range(40)]
    )
    docs = documents(
        spark, [" ".join(prompt[:20]), " ".join(random_words(39, 16)), "clean"]
    )
    assert rows(drop_contaminated(docs, benchmark)) == [(2, "clean")]
    assert captured_seeds[0].count() < original_item_seeds(benchmark).count() / 5


def test_contamination_query_flags_exactly_the_generated_leaks(spark, medium_dir):
    items = [row["text"] for row in read_table_rows(medium_dir, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items))
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    ) == sorted(expected)
