"""Input table schemas and helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.joins import Lookup
from termloom.sources.tables import ensure_parallelism, table_path

# The columns and types that the operators require from each table.
TABLES = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
COMPUTE_HEAVY_TABLES = ("documents", "pages")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` from `data_dir`, casting the required columns and leaving the others unchanged."""
    raw_df = spark.read.parquet(table_path(data_dir, name))
    typed_df = raw_df.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in TABLES[name].items()}
    )
    return ensure_parallelism(typed_df) if name in COMPUTE_HEAVY_TABLES else typed_df


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows with the same doc_id but different text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `keys` on `row_key`, returning the remaining rows unchanged."""
    return _join_keys(docs, keys, "left_anti").select("row.*")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `docs` with `keys` on `row_key` and deduplicate, keeping one arbitrary, unchanged row per key."""
    return (
        _join_keys(docs, keys, "left_semi")
        .groupBy("row_key")
        .agg(F.any_value("row").alias("row"))
        .select("row.*")
    )


def _join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return Lookup(keys.select("row_key"), "row_key").join(keyed_docs, how, salt_by=None)
