"""Parquet input: table schemas, and readers that validate them before processing starts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources.filesystem import Location


class TableSpec(NamedTuple):
    """A table's required schema and, if its rows are expensive to process, its repartition keys (otherwise None)."""

    schema: str
    spread_by: Sequence[str] | None = None


ROUND_ROBIN = ()
PARQUET_MAGIC = b"PAR1"

TABLES = {
    "corpus_files": TableSpec(
        "file_name string, origin string, modified_at timestamp, category string, body string",
        ["file_name"],
    ),
    "corpus_changes": TableSpec(
        "change_id bigint, file_name string, deleted boolean, changed_at timestamp, received_at timestamp, "
        "body string"
    ),
    "documents": TableSpec("doc_id bigint, text string", ["doc_id"]),
    "index_lines": TableSpec("load_ts bigint, raw_line string", ROUND_ROBIN),
    "result_lines": TableSpec("run_id bigint, raw_line string", ROUND_ROBIN),
    "term_cells": TableSpec(
        "term string, col_family string, qualifier string, cell_value string, ts bigint",
        ["term", "qualifier"],
    ),
    "term_rows": TableSpec(
        "term string, ts bigint, df string, entries array<struct<file_name:string,tf:string>>",
        ROUND_ROBIN,
    ),
    "withdrawn_files": TableSpec("file_name string, withdrawn_ts bigint"),
    "search_requests": TableSpec(
        "request_id bigint, asked_at timestamp, received_at timestamp, backend string, terms array<string>"
    ),
    "saved_searches": TableSpec(
        "search_id bigint, terms array<string>, unwanted array<string>"
    ),
    "judgments": TableSpec("search_id bigint, file_name string, grade int"),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table registered in `TABLES` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table_name), TABLES[table_name])


def read_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the columns declared in `spec` from the Parquet file or directory at `path`."""
    df = require_columns(
        spark.read.parquet(str(Location(spark, path).require())), spec.schema
    )
    return df if spec.spread_by is None else ensure_parallelism(df, spec.spread_by)


def require_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in `schema`, or raise a ValueError listing every missing or mistyped column."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError(f"unexpected input columns: {'; '.join(errors)}")
    return df.select(*expected_types)


def ensure_parallelism(
    scan_df: DataFrame,
    partition_cols: Sequence[str] = ROUND_ROBIN,
    filtered_df: DataFrame | None = None,
) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores. Large inputs are not repartitioned.

    Using the downstream grouping keys as `partition_cols` avoids a second shuffle.
    If `filtered_df`, a subset of the scan, is given, it is repartitioned and returned instead.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    df = scan_df if filtered_df is None else filtered_df
    return (
        df.repartition(parallelism, *partition_cols)
        if scan_df.rdd.getNumPartitions() < parallelism
        else df
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a Parquet table rather than text, based on the content of its first file.

    A Parquet file starts with the magic bytes and ends with the footer length followed by the magic bytes.
    """
    file = Location(spark, path).require()
    if not file.is_file():
        first_file = file.first_file()
        if first_file is None:
            return False
        file = Location(spark, f"{file}/{first_file}")
    size = file.size()
    if size < 12 or file.read_bytes(0, 4) != PARQUET_MAGIC:
        return False
    trailer = file.read_bytes(size - 8, 8)
    return trailer[4:] == PARQUET_MAGIC and int.from_bytes(trailer[:4], "little") < size
