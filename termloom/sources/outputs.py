"""Writing tables and text folders that replace the output of an earlier run.

Tasks write to a hidden folder, and Spark moves their files into place and adds the success marker only
when all of them have succeeded. A stopped run thus leaves no partial data and can simply be run again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from termloom.functions.arrays import as_column
from termloom.sources.filesystem import SUCCESS_MARKER, UNFINISHED_MARKER, Location

# Set on every write so that the commit guarantee above does not depend on cluster defaults.
COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
WRITERS_PER_FOLDER = 16


def validate_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise an error if an input is missing, or if an output overlaps an input or another output."""
    used_locations = [Location(spark, path).require() for path in inputs]
    for output in (Location(spark, path) for path in outputs):
        for other in used_locations:
            if output.covers(other) or other.covers(output):
                raise ValueError(f"the output {output} overlaps {other}")
        used_locations.append(output)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    Partitioned writes shuffle first to limit the file count. Set `arranged` to skip the shuffle when `df` is
    already partitioned and sorted.
    """
    _writer(df, path, partition_by, arranged).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(
    df: DataFrame, line: Column | str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one line of text per row, partitioned into `column=value` subfolders by `partition_by`."""
    _writer(
        df.select(*partition_by, as_column(line).alias("value")), path, partition_by
    ).text(path)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to limit the output file count without bottlenecking any output partition on a single task.

    Each partition key gets a few salt values; adaptive execution then splits large shuffle partitions and
    coalesces small ones.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(WRITERS_PER_FOLDER))
    )
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")


def _writer(
    df: DataFrame, path: str, partition_by: Sequence[str], arranged: bool = False
) -> DataFrameWriter:
    target = Location(df.sparkSession, path)
    if target.exists() and not _is_replaceable(target):
        raise FileExistsError(
            f"{target} holds data that is not the output of an earlier run"
        )
    if partition_by and not arranged:
        df = repartition_for_write(df, partition_by)
    return (
        df.write.mode("overwrite").options(**COMMIT_OPTIONS).partitionBy(*partition_by)
    )


def _is_replaceable(target: Location) -> bool:
    if target.is_file():
        return False
    return (
        target.has(SUCCESS_MARKER)
        or target.has(UNFINISHED_MARKER)
        or target.first_file() is None
    )
