"""Maintenance jobs that rewrite and export stores.

`store` can be a termloom store or a plain table of writes. A rewrite creates a new snapshot, so `output`
can be the input store itself: it stays readable during the rewrite and is updated atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.formats import (
    is_valid_file_name,
    is_ambiguous_posting,
    is_valid_term,
)
from termloom.jobs.indexing import default_quarantine_path
from termloom.operators.indexing import format_index_folders
from termloom.operators.posting_lists import build_skip_blocks
from termloom.operators.regions import assign_regions, get_region_key_ranges
from termloom.operators.store_content import CELL_KEY, build_row_store_content
from termloom.operators.store_upkeep import count_cell_versions, purge_files, repair_df
from termloom.scratch import materialize
from termloom.sources.outputs import validate_paths, write_lines, write_table
from termloom.sources.stores import (
    CellStore,
    read_cell_writes,
    read_row_writes,
    read_store,
)
from termloom.sources.tables import TABLES, read_parquet


def compact_cells(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Compact a cell store to the latest version of each cell; return the cells with their version counts."""
    cells = materialize(count_cell_versions(read_cell_writes(spark, store)))
    CellStore.open_or_create(spark, output).replace(cells)
    return cells.drop("revision")


def repair_cells(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Rewrite a cell store so each term's df is consistent with its tf cells; return the corrected terms."""
    correction = repair_df(read_cell_writes(spark, store))
    CellStore.open_or_create(spark, output).replace(correction.writes)
    return correction.report


def purge_cells(
    spark: SparkSession, store: str, notices: str, output: str
) -> DataFrame:
    """Rewrite a cell store without the withdrawn files; return the affected terms with their updated df."""
    withdrawn = read_parquet(spark, notices, TABLES["withdrawn_files"])
    correction = purge_files(read_cell_writes(spark, store), withdrawn)
    CellStore.open_or_create(spark, output).replace(correction.writes)
    return correction.report


def migrate_rows(spark: SparkSession, store: str, output: str) -> CellStore:
    """Migrate a row store's current values to a cell store, preserving their write timestamps."""
    validate_paths(spark, [store], [output])
    content = build_row_store_content(read_row_writes(spark, store))
    cell_store = CellStore.open_or_create(spark, output)
    cell_store.replace(content.cells())
    return cell_store


def split_store(
    spark: SparkSession, store: str, output: str, regions: int = 32
) -> DataFrame:
    """Partition a store into at most `regions` term ranges of similar size; write and return `output`/ranges.

    Each region's current cells are written to `output`/regions/region_no=<n>, sorted by key when the files are read
    in name order. Multiple tasks can write the same region, so skew from a frequent term isn't a bottleneck.
    """
    validate_paths(spark, [store], [output])
    region_cells = assign_regions(
        materialize(read_store(spark, store).cells()), regions
    )
    sorted_cells = region_cells.repartitionByRange(*CELL_KEY).sortWithinPartitions(
        "region_no", *CELL_KEY
    )
    written_cells = write_table(
        sorted_cells, f"{output}/regions", ["region_no"], arranged=True
    )
    return write_table(get_region_key_ranges(written_cells), f"{output}/ranges")


def write_blocks(
    spark: SparkSession, store: str, output: str, block_size: int = 128
) -> DataFrame:
    """Write a store's posting lists as blocks with their file name range and max weight; return the written table."""
    validate_paths(spark, [store], [output])
    return write_table(
        build_skip_blocks(read_store(spark, store).postings(), block_size), output
    )


def export_store(
    spark: SparkSession,
    store: str,
    output: str,
    postings_per_line: int = 10_000,
    quarantine: str | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Export a store as index lines to `output`/folder_no=<n>; return (folder_no, term, index_line).

    Long posting lists are split across partitions, because each partition allows only one line per term. Postings
    with an invalid term or file name go to the quarantine table. After a name such as `scan-1e`, a tf of 2 is
    written as 2.0 so it isn't parsed as an exponent. With `verbatim`, it is written unchanged and also
    reported in the quarantine table.
    """
    quarantine = quarantine or default_quarantine_path(output)
    validate_paths(spark, [store], [output, quarantine])
    error = F.when(~is_valid_term("term"), "unfit_term").when(
        ~is_valid_file_name("file_name"), "unfit_name"
    )
    reason = (
        error.when(is_ambiguous_posting("file_name", "tf"), "written_but_ambiguous")
        if verbatim
        else error
    )
    postings = materialize(read_store(spark, store).sound())
    write_table(
        postings.withColumn("reason", reason).dropna(subset="reason"), quarantine
    )
    lines = materialize(
        format_index_folders(
            postings.where(error.isNull()), postings_per_line, verbatim
        )
    )
    write_lines(lines, "index_line", output, ["folder_no"])
    return lines
