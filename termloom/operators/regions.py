"""Partition a store into contiguous term ranges of roughly equal size, for loading into a pre-split database."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.joins import Lookup
from termloom.operators.ordering import sort_with_position
from termloom.scratch import materialize, materialize_with_metric


def assign_regions(cells: DataFrame, num_regions: int) -> DataFrame:
    """Add region_no = 1 + floor(num_regions * B / T), where B counts rows with a smaller `term` and T counts all rows.

    A term is never split across regions, so a large one can leave gaps in the numbering. The running total is computed
    within each partition of the sorted terms, and only one subtotal per partition is summed globally.
    """
    if num_regions < 1:
        raise ValueError("there must be at least one region")
    term_sizes = sort_with_position(
        materialize(cells.groupBy("term").count()), ["term"]
    ).withColumn("stretch", F.spark_partition_id())
    term_sizes, total_cells = materialize_with_metric(term_sizes, F.sum("count"))
    partition_sizes = term_sizes.groupBy("stretch").agg(F.sum("count").alias("size"))
    partition_offsets = partition_sizes.withColumn(
        "start", F.sum("size").over(Window.orderBy("stretch")) - F.col("size")
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("stretch").orderBy("term")
    ) - F.col("count")
    term_offsets = term_sizes.join(
        F.broadcast(partition_offsets), "stretch"
    ).withColumn("before", F.col("start") + local_offset)
    region_no = F.expr(
        f"int(1 + {num_regions} * before div {max(total_cells, 1)})"
    ).alias("region_no")
    return Lookup(term_offsets.select("term", region_no), "term").join(
        cells, salt_by="qualifier", key_counts=term_sizes
    )


def get_region_key_ranges(assigned_cells: DataFrame) -> DataFrame:
    """Return (region_no, first_term, last_term, term_count, cells) for each non-empty region."""
    return assigned_cells.groupBy("region_no").agg(
        F.min("term").alias("first_term"),
        F.max("term").alias("last_term"),
        F.count_distinct("term").alias("term_count"),
        F.count("*").alias("cells"),
    )
