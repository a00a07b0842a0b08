"""Ranking and ordering within groups of any size.

A window over a group runs in one task, and one search, run or term may hold a third of all rows. These
operators use a distributed sort instead, or reduce each group before the shuffle. `order_by` must uniquely
order the rows of a group, so that task retries are deterministic.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termloom.functions.arrays import as_column, collect_in_order
from termloom.operators.joins import Lookup
from termloom.scratch import materialize, materialize_with_metric
from termloom.settings import HOT_KEY_ROWS

Order = Sequence[Column | str]

BATCHES_PER_PIECE = 64


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, breaking ties on the remaining columns. Nulls sort first."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in key_cols and name not in order_by),
    ]
    last_rows = df.groupBy(*key_cols).agg(F.max(F.struct(*sort_cols)).alias("_last"))
    return last_rows.select(
        *(name if name in key_cols else f"_last.{name}" for name in df.columns)
    )


def rank_rows(
    df: DataFrame,
    order_by: Order,
    group_by: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add a 1-based `rank` within each group and, if `size_as` is given, a group size column with that name.

    Uses a window function if no group is large. Otherwise a distributed sort splits large groups across partitions,
    and a row's rank is its position among the group's rows in its partition plus their count in earlier partitions.
    """
    materialized, row_count = materialize_with_metric(
        df if group_by else df.withColumn("_all", F.lit(0)), F.count("*")
    )
    key_cols = group_by or ["_all"]
    skew_threshold = HOT_KEY_ROWS.get(df.sparkSession)
    if (
        row_count > skew_threshold
        and materialized.groupBy(*key_cols).count().agg(F.max("count")).first()[0]
        > skew_threshold
    ):
        sorted_df = materialize(
            sort_with_position(materialized, [*group_by, *order_by]).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        ranked = Lookup(
            _partition_rank_offsets(sorted_df, key_cols), [*key_cols, "_slice"]
        ).join(sorted_df, salt_by=None)
        rank = F.col("_place") + F.col("_shift")
    else:
        group_window = Window.partitionBy(*key_cols)
        # Avoid a shuffle when the whole input fits in one task.
        ranked = (
            materialized if row_count > skew_threshold else materialized.coalesce(1)
        ).withColumn("_size", F.count("*").over(group_window))
        rank = F.row_number().over(group_window.orderBy(*order_by))
    size_cols = [F.col("_size").alias(size_as)] if size_as else []
    return ranked.select(*df.columns, rank.cast("long").alias("rank"), *size_cols)


def top_rows(
    df: DataFrame, order_by: Order, limit: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `limit` rows of each group, with `rank`. Each task emits at most `limit` rows per group."""
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark applies the group limit before the shuffle only for limits up to this threshold.
        return rank_rows(df, order_by, group_by).where(F.col("rank") <= limit)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("long")
    )


def sort_with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally and add `_place`, which increases monotonically and is consecutive within a partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_place", F.monotonically_increasing_id())


def concat_in_order(
    sorted_df: DataFrame, item: Column | str, group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with its comma-separated items in `joined` and their count in `items`.

    `sorted_df` must come from `sort_with_position` with no intervening shuffle. Each task pre-aggregates its rows of
    every group in bounded chunks, so the final aggregation only has to concatenate the partial strings.
    """
    items = sorted_df.select(
        *group_by, "_place", as_column(item).cast("string").alias("joined")
    )

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_PER_PIECE)):
            # Disable threading so that Arrow's grouping preserves row order.
            groups = chunk.group_by(list(group_by), use_threads=False)
            groups = groups.aggregate(
                [("_place", "min"), ("joined", "list"), ("joined", "count")]
            )
            concatenated = pc.binary_join(
                groups["joined_list"], pa.scalar(",", chunk["joined"].type)
            )
            columns = [
                *(groups[name] for name in group_by),
                groups["_place_min"],
                concatenated,
                groups["joined_count"],
            ]
            yield from pa.table(
                columns, [*group_by, "_place", "joined", "items"]
            ).to_batches()

    partial_results = items.mapInArrow(
        concat_partition, StructType([*items.schema, StructField("items", LongType())])
    )
    joined = F.array_join(collect_in_order("joined", "_place"), ",")
    return partial_results.groupBy(*group_by).agg(
        joined.alias("joined"), F.sum("items").alias("items")
    )


def _partition_rank_offsets(sorted_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return, per group and partition, the offset that converts `_place` to a rank and the total group size."""
    partition_stats = sorted_df.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offset = preceding_rows + 1 - F.col("_first")
    return partition_stats.select(
        *group_by,
        "_slice",
        offset.alias("_shift"),
        F.sum("_rows").over(group_window).alias("_size"),
    )
