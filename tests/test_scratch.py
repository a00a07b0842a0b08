"""Tests for checkpointing in iterative algorithms."""

from pyspark.sql import functions as F

from termloom.operators.components import connected_components
from termloom.scratch import MAX_ESTIMATED_BYTES, get_estimated_bytes, materialize
from tests.helpers import rows


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(5):
        df = materialize(df.join(df, "id").join(df, "id"))
        assert get_estimated_bytes(df) <= MAX_ESTIMATED_BYTES
    assert rows(df) == [(0,), (1,), (2,)]


def test_connected_components_converges_on_long_chains(spark):
    edges = spark.range(60_000).select(
        F.col("id").alias("a"), (F.col("id") + 2).alias("b")
    )
    stats = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node").alias("least"), F.count("*").alias("n"))
    )
    assert rows(stats, "least", "n") == [(0, 30_001), (1, 30_001)]
