"""Tests for shuffle volume when tables are too large to broadcast or request counts grow with the index."""

import random
from itertools import combinations

import numpy as np
import pytest
from termloom.operators.block_search import search_blocks
from termloom.operators.expansion import propagate_relevance
from termloom.operators.indexing import corpus_postings
from termloom.operators.posting_lists import build_skip_blocks
from termloom.operators.requests import Searcher, compare_answers
from termloom.operators.shards import pack_shards
from termloom.operators.store_content import build_row_store_content
from termloom.scratch import materialize
from termloom.streaming.jobs import answer_feed, answers_table
from tests.helpers import make_df, rows, measure_shuffle

FILES, SUBJECTS, SUBJECT_TERMS = 800, 4, 40
ENTRIES = FILES * 31


def texts():
    """Generate synthetic documents, each with 30 topic terms and one unique term."""
    rng = np.random.default_rng(0)
    term_lists = (
        [
            f"s{i % SUBJECTS}w{word_id}"
            for word_id in rng.permutation(SUBJECT_TERMS)[:30]
        ]
        for i in range(FILES)
    )
    return [
        (f"f{i:03d}", " ".join([*topic_terms, f"own{i}"]))
        for i, topic_terms in enumerate(term_lists)
    ]


def make_requests_df(spark, term_lists):
    return make_df(
        spark, "request_id bigint, terms array<string>", enumerate(term_lists)
    )


def test_search_blocks_uses_rare_term_to_skip_blocks_of_frequent_term(spark):
    postings = [("all", f"f{i:04d}", 1.0, 1.0) for i in range(2000)]
    postings += [
        (f"rare{i}", f"f{file_id:04d}", 2.0, 1.0)
        for i in range(200)
        for file_id in (4 * i, 1999 - 4 * i)
    ]
    postings = make_df(
        spark, "term string, file_name string, tf double, df double", postings
    )
    blocks = materialize(build_skip_blocks(postings, 4))
    requests = make_requests_df(spark, (["all", f"rare{i}"] for i in range(200)))
    measurement = measure_shuffle(spark, lambda: rows(search_blocks(requests, blocks)))
    hits = (
        (i, rank, file_id)
        for i in range(200)
        for rank, file_id in ((1, 4 * i), (2, 1999 - 4 * i))
    )
    assert measurement.result == [
        (i, rank, f"f{file_id:04d}", 3.0, 501, 498) for i, rank, file_id in hits
    ]
    assert measurement.rows < 20_000


def test_frequent_term_requests_do_not_shuffle_every_request_file_pair(spark):
    def make_store(num_files):
        entries = [(f"f{i:03d}", str(i + 1)) for i in range(num_files)]
        return build_row_store_content(
            make_df(
                spark,
                "term_rows",
                [(f"t{term}", 1, "1", entries) for term in range(20)],
            )
        )

    requests = make_requests_df(
        spark, combinations((f"t{term}" for term in range(20)), 2)
    )
    measurement = measure_shuffle(
        spark, lambda: rows(compare_answers(requests, make_store(300), make_store(303)))
    )
    assert measurement.result == [
        (request_id, 300, 303, 7, "changed") for request_id in range(190)
    ]
    assert measurement.rows < 190 * 300


def test_shards_are_bounded_and_independent_of_input_order(spark_at_scale):
    def collect_shards(records):
        return rows(
            pack_shards(
                make_df(
                    spark_at_scale,
                    "term string, file_name string, weight double",
                    records,
                )
            )
        )

    postings = [
        (f"t{term}", f"f{file_id}", file_id + term / 8)
        for file_id in range(60)
        for term in range(5)
    ]
    shards = collect_shards(postings)
    sizes = [sum(lengths) for _, _, lengths, *_ in shards]
    assert (
        sum(sizes) == len(postings)
        and max(sizes) == 20
        and all(size % 5 == 0 for size in sizes)
    )
    assert (
        len({shard_id for shard_id, *_ in shards}) == len(shards)
        and collect_shards(postings[::-1]) == shards
    )
