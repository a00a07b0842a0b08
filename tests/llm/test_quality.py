"""Test base quality counts against reference SQL and the likelihood-ratio model against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.documents import read_table
from termloom.llm.quality import (
    NUM_BUCKETS,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
)
from tests.helpers import assert_tables_equal, make_df, rows, run_sql, write_tables
from tests.llm.samples import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    random_words,
    make_edge_case_texts,
)

ZERO_WEIGHTS = np.zeros(NUM_BUCKETS)


def test_counts_match_hand_computed_values(spark):
    text = "a b c d\n \n \na b c d\nx <é> a b\r\nx <é> a b"
    assert rows(evaluate_quality(documents(spark, [text, None]), ZERO_WEIGHTS)) == [
        (0, 16, 20, 4, 1, 16, True, False, 0.0),
        (1, 0, 0, 0, 0, 0, True, False, 0.0),
    ]


def test_base_counts_match_reference_sql_on_edge_cases_and_thresholds(spark, tmp_path):
    half_repeated = [
        random_words(1, 25) + random_words(2, num_unique) + random_words(1, 25)
        for num_unique in (49, 50)
    ]
    texts = [
        *map(" ".join, [random_words(3, 49), random_words(3, 50), *half_repeated]),
        "x x x",
        "x x x x",
        *make_edge_case_texts(500),
    ]
    texts = [text and text[:60_000] for text in texts]
    actual = evaluate_quality(documents(spark, texts), ZERO_WEIGHTS)
    expected = run_sql(
        write_tables(tmp_path, documents=list(enumerate(texts))),
        queries.BASE_QUALITY_COUNTS_SQL,
    )
    assert_tables_equal(actual.drop("kept", "score").toArrow(), expected)
    assert rows(actual.where("doc_id < 4"), "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_quality_query_base_counts_match_reference_sql(spark, medium_dir):
    actual = queries.quality_verdicts(spark, medium_dir).drop("kept", "score").toArrow()
    assert_tables_equal(actual, run_sql(medium_dir, queries.BASE_QUALITY_COUNTS_SQL))


def test_score_is_mean_smoothed_log_ratio(either_spark):
    docs = make_df(either_spark, DOCS_SCHEMA, [(1, "a a"), (2, "b b"), (None, None)])
    trusted = make_df(either_spark, "doc_id bigint", [(1,), (1,), (None,), (99,)])
    scores = collect_by_id(
        evaluate_quality(docs, fit_log_ratios(docs, trusted)).select("doc_id", "score")
    )
    assert scores[1].score == pytest.approx((2 * np.log(7 / 6) + np.log(6 / 5.5)) / 3)
    assert scores[2].score == pytest.approx((2 * np.log(5 / 6) + np.log(5 / 5.5)) / 3)
    assert scores[None].score == 0


def test_min_score_is_inclusive_and_only_base_rules_apply_without_labels(spark):
    docs = documents(spark, [" ".join(random_words(1, 60)), "short"])
    model = fit_log_ratios(docs, docs.limit(0))
    assert rows(drop_low_quality(docs, model, min_score=0.0), "doc_id") == [(0,)]
    assert drop_low_quality(docs, model, min_score=1e-9).isEmpty()


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_predicts_held_out_labels(spark, request, size):
    data_dir = request.getfixturevalue(size)
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.col("doc_id") % 3 == 0
    model = fit_log_ratios(
        docs, queries.trusted_documents(spark, data_dir).where(~is_held_out)
    )
    predictions = evaluate_quality(docs, model).join(
        read_table(spark, data_dir, "labels").where(is_held_out), "doc_id"
    )
    outcomes = rows(predictions.where("not base_failed"), "quality", "kept")
    assert np.mean([kept for quality, kept in outcomes if quality]) >= 0.99
    assert np.mean([kept for quality, kept in outcomes if not quality]) <= 0.1
