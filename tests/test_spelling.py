"""Tests for edit-distance joins and connected components against brute force. All misspellings are synthetic."""

import random
from itertools import combinations

from termloom.operators.components import connected_components
from termloom.operators.spelling import (
    LONG_WORD_THRESHOLD,
    suggest_terms,
    group_spelling_variants,
)
from tests.helpers import make_df, rows

LETTERS = "aé𠀡"


def edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target, 1):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def add_typos(rng, word, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(word) + 1)
        word = word[:pos] + rng.choice(["", *LETTERS]) + word[pos + rng.randrange(2) :]
    return word


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def assert_suggestions_equal_brute_force(spark, query_terms, vocabulary):
    expected = []
    for word in sorted(query_terms - vocabulary.keys() - {""}):
        distance, _, term = min(
            (edit_distance(word, term), -postings, term)
            for term, postings in vocabulary.items()
        )
        expected.append(
            (word, term, distance, 1) if distance <= 2 else (word, None, None, 1)
        )
    terms_df = make_df(
        spark, "term string, requests bigint", [(word, 1) for word in query_terms]
    )
    assert (
        rows(
            suggest_terms(
                terms_df,
                make_df(spark, "term string, postings bigint", vocabulary.items()),
            )
        )
        == expected
    )
    assert {row[2] for row in expected} == {1, 2, None}


def test_suggestions_match_brute_force_for_short_and_long_words(spark):
    rng = random.Random(1)
    base_words = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (1, 2, 3, 5, 8, 31, 32, 33, 34, 70)
    ]
    vocabulary = {add_typos(rng, word, 1): rng.randint(1, 3) for word in base_words * 4}
    query_terms = {add_typos(rng, word, rng.randint(1, 4)) for word in base_words * 12}
    assert_suggestions_equal_brute_force(spark, query_terms, vocabulary)


def test_more_frequent_candidate_differing_near_key_end_does_not_mask_suggestion(spark):
    rng = random.Random(3)
    base_words = [
        "".join(rng.choices("abcdefghijkl", k=length)) for length in range(29, 37)
    ]
    vocabulary = {
        f"{word[:pos]}9{word[pos + 1 :]}": 2
        for word in base_words
        for pos in range(28, len(word))
    }
    prefix_edits = [("xy", 0), ("x", 0), ("", 1), ("", 2), ("x", 1), ("xyz", 0)]
    query_terms = {
        prefix + word[num_deleted:]
        for word in base_words
        for prefix, num_deleted in prefix_edits
    }
    assert_suggestions_equal_brute_force(
        spark, query_terms, vocabulary | dict.fromkeys(base_words, 1)
    )


def test_variant_groups_match_brute_force(spark):
    rng = random.Random(2)
    lengths = (7, 7, 9, 27, 63, 64, 65, LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD)
    base_words = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    doc_freq = {
        add_typos(rng, word, rng.randint(0, 2)): rng.randint(1, 3)
        for word in base_words * 12
    }
    words = [word for word in doc_freq if len(word) >= 7]
    groups = find_connected_components(
        pair for pair in combinations(words, 2) if edit_distance(*pair) == 1
    )
    canonical_terms = {
        word: min(group, key=lambda term: (-doc_freq[term], term))
        for word, group in groups.items()
    }
    expected = [
        (word, doc_freq[word], canonical_terms[word], len(group))
        for word, group in groups.items()
    ]
    assert rows(
        group_spelling_variants(
            make_df(spark, "term string, df bigint", doc_freq.items())
        )
    ) == sorted(expected)


def test_variant_grouping_handles_million_character_word(spark):
    dictionary = make_df(
        spark,
        "term string, df bigint",
        [("ab" * 500_000, 1), ("spelling", 2), ("spellings", 1)],
    )
    assert rows(group_spelling_variants(dictionary)) == [
        ("spelling", 2, "spelling", 2),
        ("spellings", 1, "spelling", 2),
    ]


def test_connected_components_match_brute_force_on_chain_star_and_pairs(spark):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, n) for n in range(1001, 1100)),
        (-1, -2),
        (-2, -1),
        (-3, -4),
    ]
    components = {}
    for node, component in rows(
        connected_components(
            make_df(spark, "a bigint, b bigint", [*edges, (7777, 7777)])
        )
    ):
        components.setdefault(component, set()).add(node)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, find_connected_components(edges).values())
    )
