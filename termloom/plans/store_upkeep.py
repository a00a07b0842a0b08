"""Query plans for auditing, repairing, restructuring and exporting the archive's stores."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.upkeep import (
    compact_cells,
    export_store,
    migrate_rows,
    purge_cells,
    repair_cells,
    split_store,
    write_blocks,
)
from termloom.operators.index_lines import (
    validate_lines,
    deduplicate_lines,
    parse_lines,
)
from termloom.operators.posting_lists import posting_length_histogram
from termloom.operators.store_content import (
    build_cell_store_content,
    build_row_store_content,
    convert_rows_to_cells,
)
from termloom.operators.store_upkeep import (
    diff_stores,
    count_reload_outcomes,
    get_stale_cells,
)
from termloom.plans.common import CELL_CTES, LINE_CTES, ROW_CTES, parse_number_sql
from termloom.scratch import new_scratch_path
from termloom.sources.stores import read_cells
from termloom.sources.tables import read_table, table_path


def preview_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes each pending index folder would make to the cell store, without loading it."""
    parsed_df = parse_lines(
        deduplicate_lines(validate_lines(read_table(spark, data_dir, "index_lines")))
    )
    incoming_df = convert_rows_to_cells(parsed_df.withColumnRenamed("load_ts", "ts"))
    return count_reload_outcomes(incoming_df, read_table(spark, data_dir, "term_cells"))


PREVIEW_RELOAD_SQL = f"""
WITH {LINE_CTES}, {CELL_CTES}
SELECT l.ts AS load_ts, col_family,
    CASE WHEN c.ts IS NULL THEN 'new' WHEN c.ts > l.ts THEN 'late' WHEN c.cell_value = l.cell_value THEN 'same'
        ELSE 'changed' END AS outcome,
    count(*) AS cells
FROM line_cells l LEFT JOIN cells c USING (term, col_family, qualifier) GROUP BY ALL"""


def compact_cell_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the cell store to the latest version of each cell and return the cells with their version counts."""
    return compact_cells(
        spark, table_path(data_dir, "term_cells"), output or new_scratch_path(spark)
    )


COMPACT_CELL_STORE_SQL = f"""
WITH {CELL_CTES}
SELECT * FROM cells JOIN (
    SELECT term, col_family, qualifier, count(*) AS versions FROM (SELECT DISTINCT * FROM term_cells) GROUP BY ALL
) USING (term, col_family, qualifier)"""


def repair_store_df(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cell store with corrected document frequencies (df) and return the terms that were repaired."""
    return repair_cells(
        spark, table_path(data_dir, "term_cells"), output or new_scratch_path(spark)
    )


REPAIR_STORE_DF_SQL = f"""
WITH {CELL_CTES}
SELECT term, max({parse_number_sql("cell_value")}) FILTER (col_family = 'df') AS stored_df,
    count({parse_number_sql("cell_value")}) FILTER (col_family = 'tf') AS counted_df
FROM cells WHERE col_family = 'tf' OR (col_family = 'df' AND qualifier = 'value')
GROUP BY term HAVING stored_df IS DISTINCT FROM counted_df"""


def find_stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale tf cells left by reloads, for terms that no longer occur in an edited file."""
    return get_stale_cells(read_table(spark, data_dir, "term_cells"))


FIND_STALE_CELLS_SQL = """
SELECT *, max(ts) OVER (PARTITION BY file_name) AS file_ts
FROM (SELECT term, qualifier AS file_name, max(ts) AS ts FROM term_cells WHERE col_family = 'tf' GROUP BY ALL)
QUALIFY file_ts - ts > 3600000"""


def purge_withdrawn_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cell store without the withdrawn files and return the terms that had cells removed."""
    store_path = table_path(data_dir, "term_cells")
    withdrawals_path = table_path(data_dir, "withdrawn_files")
    return purge_cells(
        spark, store_path, withdrawals_path, output or new_scratch_path(spark)
    )


PURGE_WITHDRAWN_FILES_SQL = f"""
WITH {CELL_CTES}
SELECT term, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS new_df
FROM (
    SELECT term, EXISTS (SELECT 1 FROM withdrawn_files WHERE file_name = qualifier AND withdrawn_ts >= ts) AS gone
    FROM cells WHERE col_family = 'tf')
GROUP BY term HAVING removed > 0"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the row store and the cell store."""
    rows_df = read_table(spark, data_dir, "term_rows")
    cells_df = read_table(spark, data_dir, "term_cells")
    return diff_stores(
        build_row_store_content(rows_df), build_cell_store_content(cells_df)
    )


RECONCILE_STORES_SQL = f"""
WITH {ROW_CTES}, {CELL_CTES}
SELECT term, col_family, qualifier,
    CASE WHEN c.ts IS NULL THEN 'only_rows' WHEN r.ts IS NULL THEN 'only_cells' ELSE 'value' END AS difference,
    r.cell_value AS row_value, c.cell_value
FROM row_cells r
FULL JOIN (SELECT * FROM cells WHERE col_family = 'tf' OR (col_family = 'df' AND qualifier = 'value')) c
    USING (term, col_family, qualifier)
WHERE c.ts IS NULL OR r.ts IS NULL OR r.cell_value IS DISTINCT FROM c.cell_value"""


def migrate_rows_to_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the row store to a new cell store and return the cells read back from it."""
    return read_cells(
        spark,
        migrate_rows(
            spark, table_path(data_dir, "term_rows"), output or new_scratch_path(spark)
        ).path,
    )


MIGRATE_ROWS_TO_CELLS_SQL = f"WITH {ROW_CTES} SELECT * FROM row_cells"


def export_store_to_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the cell store to index folders, with tf and df exactly as stored, and return the index lines."""
    return export_store(
        spark,
        table_path(data_dir, "term_cells"),
        output or new_scratch_path(spark),
        verbatim=True,
    )


_EXPORT_SQL = r"""
SELECT folder_no, term, if(term = ' ', '', term) || chr(9)
    || string_agg(file_name || '-' || {tf}, ',' ORDER BY file_name) || ',' || df_text AS index_line
FROM (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY file_name) + 9999) // 10000 AS folder_no
    FROM {postings}
    WHERE regexp_full_match(term, ' |[^ \t\r\n\f]+') AND regexp_full_match(file_name, '[^, \t\r\n\f]+'))
GROUP BY folder_no, term, df_text"""

EXPORT_STORE_TO_INDEX_SQL = (
    f"WITH {CELL_CTES} {_EXPORT_SQL.format(postings='cell_postings', tf='tf_text')}"
)


def export_rows_to_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the row store to index folders whose postings round-trip through the loaders."""
    return export_store(
        spark, table_path(data_dir, "term_rows"), output or new_scratch_path(spark)
    )


_UNAMBIGUOUS_TF = r"tf_text || if(regexp_matches(file_name || ' ' || tf_text, '.-\d+(\.\d+)?[eE] \d+$'), '.0', '')"

EXPORT_ROWS_TO_INDEX_SQL = (
    f"WITH {ROW_CTES} {_EXPORT_SQL.format(postings='row_postings', tf=_UNAMBIGUOUS_TF)}"
)


def posting_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cell store's posting lists in blocks of 128 and return a summary of each block."""
    return write_blocks(
        spark, table_path(data_dir, "term_cells"), output or new_scratch_path(spark)
    ).drop("df", "entries")


POSTING_BLOCKS_SQL = f"""
WITH {CELL_CTES}
SELECT term, block_no, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS postings,
    max(tf / df) AS max_weight
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY file_name) + 127) // 128 AS block_no FROM cell_postings)
GROUP BY ALL"""


def posting_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of posting list lengths in the cell store."""
    return posting_length_histogram(
        build_cell_store_content(read_table(spark, data_dir, "term_cells")).postings()
    )


POSTING_LENGTH_PROFILE_SQL = f"""
WITH {CELL_CTES}
SELECT size_class, count(*) AS term_count, sum(length)::BIGINT AS postings,
    postings / (SELECT count(*) FROM cell_postings) AS posting_share, first(term ORDER BY length DESC, term) AS top_term
FROM (SELECT term, count(*) AS length FROM cell_postings GROUP BY term)
JOIN (SELECT 1::BIGINT << bit AS size_class FROM range(62) AS bits(bit))
    ON length >= size_class AND length < 2 * size_class
GROUP BY size_class"""


def split_store_regions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the row store as up to 32 balanced key ranges for bulk loading and return the ranges."""
    return split_store(
        spark, table_path(data_dir, "term_rows"), output or new_scratch_path(spark)
    )


SPLIT_STORE_REGIONS_SQL = f"""
WITH {ROW_CTES}
SELECT region_no, min(term) AS first_term, max(term) AS last_term, count(*) AS term_count, sum(size)::BIGINT AS cells
FROM (
    SELECT *, (1 + 32 * (sum(size) OVER (ORDER BY term) - size) // sum(size) OVER ())::INT AS region_no
    FROM (SELECT term, count(*) AS size FROM row_cells GROUP BY term))
GROUP BY region_no"""
