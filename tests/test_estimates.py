"""Test that estimates stay within their documented error bounds relative to exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from termloom.operators.requests import estimate_hit_counts
from termloom.operators.sketches import find_frequent_terms
from termloom.operators.top_hits import find_approximate_top_hits
from termloom.plans.common import HITS_CTES
from termloom.sources.tables import read_table
from tests.helpers import make_df, rows, sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    total = 600_000
    skewed_term = F.floor(total / (F.pmod(F.xxhash64("id"), F.lit(total)) + 1))
    term = F.when(F.col("id") % 3 == 0, skewed_term).otherwise(-F.col("id"))
    writes = spark.range(0, total, 1, 5).select(term.cast("string").alias("term"))
    exact_counts = dict(
        rows(writes.groupBy("term").count().where(F.col("count") >= 0.001 * total))
    )
    estimates = rows(find_frequent_terms(writes))
    assert {term for term, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    assert len(estimates) > 10
    assert all(
        abs(estimate - exact_counts[term]) <= 0.001 * total and row_count == total
        for term, estimate, row_count in estimates
    )


def test_estimates_hit_counts_when_posting_lists_exceed_sample_size(spark):
    files = spark.range(60_000).select(
        F.col("id").cast("string").alias("file_name"), "id"
    )
    file_divisors = files.withColumn("divisor", F.explode(F.lit([2, 3, 4, 5]))).where(
        F.col("id") % F.col("divisor") == 0
    )
    postings = file_divisors.select(
        F.col("divisor").cast("string").alias("term"),
        "file_name",
        F.lit(1.0).alias("weight"),
    )
    requests = [(6, ["2", "3"]), (4, ["4", "2"]), (30, ["2", "3", "5"]), (5, ["5"])]
    estimates = estimate_hit_counts(
        make_df(spark, "request_id bigint, terms array<string>", requests), postings
    )
    for lcm, min_doc_freq, estimate in rows(estimates):
        assert (
            estimate <= min_doc_freq
            and abs(estimate - 60_000 / lcm) <= 0.05 * min_doc_freq
        )


@pytest.mark.parametrize("depth", [3, 12, 60, 1000])
def test_approximate_top_hits_miss_at_most_one_per_search(spark, medium_dir, depth):
    exact_hits = sql_rows(
        medium_dir, f"WITH {HITS_CTES} SELECT * FROM hits ORDER BY rank"
    )
    score_cutoffs = {
        search: score for search, _, score, rank in exact_hits if rank <= 10
    }
    searches, corpus = (
        read_table(spark, medium_dir, name)
        for name in ("saved_searches", "corpus_files")
    )
    actual = rows(find_approximate_top_hits(searches, corpus, depth=depth))
    assert sorted((row[0], row[3]) for row in actual) == sorted(
        (hit[0], hit[3]) for hit in exact_hits if hit[3] <= 10
    )
    assert {row[:3] for row in actual} <= {hit[:3] for hit in exact_hits}
    assert (
        max(
            Counter(
                search
                for search, _, score, _ in actual
                if score < score_cutoffs[search]
            ).values(),
            default=0,
        )
        <= 1
    )
