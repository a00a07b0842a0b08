"""Audits and repairs for the keyed stores.

A reload replaces a term's df but deletes nothing, so stores accumulate old versions, stale cells for terms
removed from a file, and inconsistent df values.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.formats import DF_FAMILY, DF_QUALIFIER, number
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.store_content import (
    CELL_COLUMNS,
    CELL_KEY,
    StoreContent,
    get_latest_cells,
    is_df_cell,
    is_tf_cell,
    get_revision_columns,
)
from termloom.scratch import materialize

MAX_LOAD_DURATION_MILLIS = 3_600_000


class RepairResult(NamedTuple):
    """A report of the issues found, and the full write log of the repaired store."""

    report: DataFrame
    writes: DataFrame


def count_cell_versions(writes: DataFrame) -> DataFrame:
    """Return the latest cells with `versions`, the number of distinct (ts, value) pairs for each cell."""
    version = F.struct("ts", *get_revision_columns(writes), "cell_value")
    version_count = F.count_distinct(F.struct("ts", "cell_value")).alias("versions")
    cells = writes.groupBy(*CELL_KEY).agg(
        F.max(version).alias("current"), version_count
    )
    return cells.select(*CELL_KEY, "current.*", "versions").select(
        *writes.columns, "versions"
    )


def count_reload_outcomes(incoming: DataFrame, writes: DataFrame) -> DataFrame:
    """Count incoming cells as new, late, same or changed, returning (load_ts, col_family, outcome, cells)."""
    stored = get_latest_cells(writes).withColumnsRenamed(
        {"cell_value": "stored", "ts": "stored_ts"}
    )
    outcome = (
        F.when(F.col("stored_ts").isNull(), "new")
        .when(F.col("stored_ts") > F.col("ts"), "late")
        .when(F.col("stored") == F.col("cell_value"), "same")
        .otherwise("changed")
    )
    joined = merge_join(incoming, stored, CELL_KEY, "left")
    groups = joined.groupBy(
        F.col("ts").alias("load_ts"), "col_family", outcome.alias("outcome")
    )
    return groups.agg(F.count("*").alias("cells"))


def get_stale_cells(
    writes: DataFrame, load_duration_millis: int = MAX_LOAD_DURATION_MILLIS
) -> DataFrame:
    """Return (term, file_name, ts, file_ts) for tf cells not rewritten when their file was last indexed."""
    cells = writes.where(is_tf_cell()).groupBy(
        "term", F.col("qualifier").alias("file_name")
    )
    cells = materialize(cells.agg(F.max("ts").alias("ts")))
    files = cells.groupBy("file_name").agg(
        F.min("ts").alias("oldest"), F.max("ts").alias("file_ts")
    )
    reindexed_files = files.where(
        F.col("file_ts") - F.col("oldest") > load_duration_millis
    ).drop("oldest")
    joined = Lookup(reindexed_files, "file_name").join(cells, salt_by="term")
    return joined.where(F.col("file_ts") - F.col("ts") > load_duration_millis).select(
        "term", "file_name", "ts", "file_ts"
    )


def repair_df(writes: DataFrame) -> RepairResult:
    """Correct each df that differs from its count of numeric tf cells, and report (term, stored_df, counted_df)."""
    value = number("cell_value")
    cells_by_term = get_latest_cells(writes.where(is_tf_cell() | is_df_cell())).groupBy(
        "term"
    )
    term_stats = cells_by_term.agg(
        F.max(F.when(is_df_cell(), value)).alias("stored_df"),
        F.count(F.when(is_tf_cell(), value)).alias("counted_df"),
        F.max("ts").alias("newest"),
    )
    mismatches = materialize(
        term_stats.where(~F.col("stored_df").eqNullSafe(F.col("counted_df")))
    )
    return RepairResult(
        mismatches.drop("newest"), _append_df_cells(writes, mismatches, "counted_df")
    )


def purge_files(writes: DataFrame, withdrawals: DataFrame) -> RepairResult:
    """Delete all versions of tf cells last written at or before their file's latest withdrawal, and recompute df.

    `withdrawals` is (file_name, withdrawn_ts). The report is (term, removed, new_df) for terms with deleted cells.
    """
    latest_withdrawals = withdrawals.groupBy(F.col("file_name").alias("qualifier")).agg(
        F.max("withdrawn_ts").alias("until")
    )
    cells = (
        writes.where(is_tf_cell() | is_df_cell())
        .groupBy(*CELL_KEY)
        .agg(F.max("ts").alias("ts"))
    )
    cells_with_cutoff = Lookup(latest_withdrawals, "qualifier").join(
        cells, "left", salt_by="term", key_counts=writes.groupBy("qualifier").count()
    )
    is_purged = is_tf_cell() & F.coalesce(F.col("ts") <= F.col("until"), F.lit(False))
    cells = materialize(
        cells_with_cutoff.select(*CELL_KEY, "ts", is_purged.alias("gone"))
    )
    term_stats = cells.groupBy("term").agg(
        F.count_if("gone").alias("removed"),
        F.count_if(is_tf_cell() & ~F.col("gone")).alias("new_df"),
        F.max("ts").alias("newest"),
    )
    affected_terms = materialize(term_stats.where(F.col("removed") > 0))
    retained_writes = Lookup(cells.where("gone").select(*CELL_KEY), CELL_KEY).join(
        writes, "left_anti", salt_by="ts"
    )
    return RepairResult(
        affected_terms.drop("newest"),
        _append_df_cells(retained_writes, affected_terms, "new_df"),
    )


def diff_stores(row_store: StoreContent, cell_store: StoreContent) -> DataFrame:
    """Return (term, col_family, qualifier, difference, row_value, cell_value) for cells that differ between stores."""
    row_cells = row_store.cells().withColumnsRenamed(
        {"cell_value": "row_value", "ts": "row_ts"}
    )
    difference = (
        F.when(F.col("ts").isNull(), "only_rows")
        .when(F.col("row_ts").isNull(), "only_cells")
        .when(~F.col("row_value").eqNullSafe(F.col("cell_value")), "value")
    )
    joined = merge_join(row_cells, cell_store.cells(), CELL_KEY, "full")
    compared = joined.select(
        *CELL_KEY, difference.alias("difference"), "row_value", "cell_value"
    )
    return compared.where(F.col("difference").isNotNull())


def _append_df_cells(writes: DataFrame, terms: DataFrame, df_column: str) -> DataFrame:
    """Append a df cell per term at `newest` + 1, so it supersedes existing writes but not later loads."""
    cells = terms.select(
        "term",
        F.lit(DF_FAMILY),
        F.lit(DF_QUALIFIER),
        F.col(df_column).cast("string"),
        F.col("newest") + 1,
    )
    return writes.unionByName(cells.toDF(*CELL_COLUMNS), allowMissingColumns=True)
