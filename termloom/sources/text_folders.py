"""Readers for index and result lines stored in text directories or Parquet tables.

A location may be a table, a directory of text files, or a directory of text files partitioned by
`load_ts=<time>` for indexes and `run_id=<number>` for results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources.filesystem import SUCCESS_MARKER, UNFINISHED_MARKER, Location
from termloom.sources.tables import (
    TABLES,
    TableSpec,
    is_parquet,
    read_parquet,
    ensure_parallelism,
)


def normalize_paths(paths: str | Sequence[str]) -> list[str]:
    """Return one or more paths as a list. Raise a ValueError if none are given."""
    if not paths:
        raise ValueError("a location is required")
    return [paths] if isinstance(paths, str) else list(paths)


def read_index_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the given indexes as (load_ts, raw_line) rows.

    An unpartitioned directory's load_ts is its modification time, or the next unused millisecond on a collision.
    The `folder_no=<n>` partitions of an exported store are assigned consecutive milliseconds.
    """
    line_dfs, next_available_ts = [], 0
    paths_with_mtime = [
        (Location(spark, path).require().modified_millis(), path)
        for path in normalize_paths(paths)
    ]
    for mtime, path in sorted(paths_with_mtime):
        lines = _read_lines(spark, path, TABLES["index_lines"])
        if "load_ts" not in lines.columns:
            base_ts = max(mtime, next_available_ts)
            offset_ms = (
                F.col("folder_no") - 1 if "folder_no" in lines.columns else F.lit(0)
            )
            lines = lines.withColumn("load_ts", F.lit(base_ts).cast("long") + offset_ms)
            next_available_ts = base_ts + max(
                1, len(Location(spark, path).glob("folder_no=*"))
            )
        line_dfs.append(lines.select(F.col("load_ts").cast("long"), "raw_line"))
    return reduce(DataFrame.union, line_dfs)


def read_result_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read results as (run_id, raw_line) rows. The run_id defaults to the 1-based position in `paths`."""
    line_dfs = []
    for position, path in enumerate(normalize_paths(paths), 1):
        lines = _read_lines(spark, path, TABLES["result_lines"])
        if "run_id" not in lines.columns:
            # A search with no hits leaves an empty directory. Add a blank line so the run is not lost.
            placeholder_df = spark.range(0, 1, 1, 1).select(F.lit(""))
            lines = (
                lines.select("raw_line")
                .union(placeholder_df)
                .withColumn("run_id", F.lit(position))
            )
        line_dfs.append(lines.select(F.col("run_id").cast("long"), "raw_line"))
    return reduce(DataFrame.union, line_dfs)


def _read_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    location = Location(spark, path).require()
    if location.has(UNFINISHED_MARKER) and not location.has(SUCCESS_MARKER):
        raise ValueError(
            f"{location} was left by a job that did not finish; run that job again"
        )
    if is_parquet(spark, path):
        return read_parquet(spark, str(location), spec)
    return ensure_parallelism(
        spark.read.text(str(location)).withColumnRenamed("value", "raw_line")
    )
