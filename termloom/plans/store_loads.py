"""Plans that load index folders into the row and cell stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.chain import index_load_search
from termloom.jobs.loading import load_cells, load_rows, resume_load
from termloom.jobs.searching import compare_stores, search_store
from termloom.plans.common import (
    CELL_CTES,
    LINE_CTES,
    REQUEST_TERMS_CTE,
    ROW_CTES,
    SCORE_SQL,
    DEFAULT_QUERY_TERMS,
    cell_ctes,
    corpus_ctes,
    default_search_sql,
)
from termloom.plans.corpus import FITTING_FILES_SQL
from termloom.scratch import new_scratch_path
from termloom.sources.stores import CellStore, RowStore, read_cells, read_store
from termloom.sources.tables import read_table, table_path


def load_row_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all index folders into a row store and read back its entries."""
    store = load_rows(
        spark, table_path(data_dir, "index_lines"), output or new_scratch_path(spark)
    )
    return read_store(spark, store.path).stored()


LOAD_ROW_STORE_SQL = f"""
WITH {LINE_CTES}
SELECT * FROM (SELECT term, file_name, arg_max(tf, load_ts) AS tf FROM line_entries GROUP BY ALL)
JOIN (SELECT term, arg_max(df, load_ts) AS df FROM counted_lines GROUP BY ALL) USING (term)"""


def load_cell_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all index folders into a cell store and read back its cells."""
    store = load_cells(
        spark, table_path(data_dir, "index_lines"), output or new_scratch_path(spark)
    )
    return read_cells(spark, store.path)


LOAD_CELL_STORE_SQL = f"WITH {LINE_CTES}, {cell_ctes('line_cells')} SELECT * FROM cells"


def reload_row_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the archive's row store, upsert the index folders into the copy, and return its entries."""
    store = RowStore.open_or_create(spark, output or new_scratch_path(spark))
    store.replace(read_table(spark, data_dir, "term_rows"))
    return load_row_store(spark, data_dir, store.path)


RELOAD_ROW_STORE_SQL = f"""
WITH {LINE_CTES}, {ROW_CTES},
merged AS (
    SELECT * FROM (SELECT *, 0 AS incoming FROM row_cells UNION ALL SELECT *, 1 FROM line_cells)
    QUALIFY row_number() OVER (PARTITION BY term, col_family, qualifier ORDER BY incoming DESC, ts DESC) = 1)
SELECT t.term, t.qualifier AS file_name, t.cell_value AS tf, d.cell_value AS df
FROM merged t LEFT JOIN merged d ON t.term = d.term AND d.col_family = 'df' WHERE t.col_family = 'tf'"""


def reload_cell_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the archive's cell store, upsert the index folders into the copy, and return its cells."""
    store = CellStore.open_or_create(spark, output or new_scratch_path(spark))
    store.replace(read_table(spark, data_dir, "term_cells"))
    return load_cell_store(spark, data_dir, store.path)


RELOAD_CELL_STORE_SQL = f"""
WITH {LINE_CTES}, {CELL_CTES}
SELECT * EXCLUDE (incoming) FROM (SELECT *, 0 AS incoming FROM cells UNION ALL SELECT *, 1 FROM line_cells)
QUALIFY row_number() OVER (PARTITION BY term, col_family, qualifier ORDER BY ts DESC, incoming DESC) = 1"""


def ranking_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage a reload of the cell store and compare live and staged results for each logged request."""
    output = output or new_scratch_path(spark)
    reload_cell_store(spark, data_dir, f"{output}/staged")
    live_path = table_path(data_dir, "term_cells")
    requests_path = table_path(data_dir, "search_requests")
    return compare_stores(
        spark, live_path, f"{output}/staged", requests_path, f"{output}/report"
    )


RANKING_REGRESSION_SQL = f"""
WITH {CELL_CTES}, {cell_ctes(f"({RELOAD_CELL_STORE_SQL})", "staged_cell")}, {REQUEST_TERMS_CTE},
answers AS (
    SELECT request_id, staged, count(*) AS hits, list(file_name ORDER BY score DESC, file_name)[:10] AS page
    FROM (
        SELECT request_id, staged, file_name, {SCORE_SQL} AS score
        FROM requested JOIN (
            SELECT *, false AS staged FROM cell_postings UNION ALL SELECT *, true FROM staged_cell_postings
        ) USING (term)
        GROUP BY request_id, staged, file_name, asked HAVING count(*) = asked)
    GROUP BY ALL)
SELECT request_id, coalesce(a.hits, 0) AS hits_live, coalesce(b.hits, 0) AS hits_staged,
    coalesce(len(list_intersect(a.page, b.page)), 0) AS page_kept,
    CASE WHEN a.page IS NOT DISTINCT FROM b.page THEN 'same'
        WHEN list_sort(a.page) = list_sort(b.page) THEN 'reordered' ELSE 'changed' END AS outcome
FROM (SELECT DISTINCT request_id FROM requested)
LEFT JOIN (FROM answers WHERE NOT staged) AS a USING (request_id)
LEFT JOIN (FROM answers WHERE staged) AS b USING (request_id)"""


def resume_store_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a cell store load halfway, resume it in a second attempt, and return per-load metrics."""
    index_path = table_path(data_dir, "index_lines")
    store_path = output or new_scratch_path(spark)
    load_count = (
        read_table(spark, data_dir, "index_lines").select("load_ts").distinct().count()
    )
    resume_load(spark, index_path, store_path, stop_after=load_count // 2)
    return resume_load(spark, index_path, store_path).report()


RESUME_STORE_LOAD_SQL = f"""
WITH {LINE_CTES}, {cell_ctes("line_cells")}
SELECT load_ts, if(row_number() OVER (ORDER BY load_ts) <= count(*) OVER () // 2, 1, 2) AS attempt, lines_read,
    (SELECT count(reason) FROM checked_lines c WHERE c.load_ts = loads.load_ts) AS lines_malformed,
    (SELECT count(*) FROM line_cells WHERE ts = load_ts) AS cells_written,
    (SELECT count(*) FROM cells WHERE ts = load_ts) AS cells_current
FROM (SELECT load_ts, count(*) AS lines_read FROM index_lines GROUP BY ALL) AS loads"""


def search_loaded_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
) -> DataFrame:
    """Load the index folders into a row store and search it, reading only the query terms' buckets."""
    store = load_rows(
        spark, table_path(data_dir, "index_lines"), output or new_scratch_path(spark)
    )
    return search_store(spark, store.path, terms)


SEARCH_LOADED_ROWS_SQL = default_search_sql(
    f"(SELECT term, file_name, tf::DOUBLE AS tf, df::DOUBLE AS df FROM ({LOAD_ROW_STORE_SQL}))"
)


def search_loaded_cells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
) -> DataFrame:
    """Load the index folders into a cell store and search it, reading only the query terms' buckets."""
    store = load_cells(
        spark, table_path(data_dir, "index_lines"), output or new_scratch_path(spark)
    )
    return search_store(spark, store.path, terms)


SEARCH_LOADED_CELLS_SQL = (
    f"WITH {LINE_CTES}, {cell_ctes('line_cells')} {default_search_sql('cell_postings')}"
)


def index_load_and_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
) -> DataFrame:
    """Index the corpus, load both stores from that index, and run the same query against all three."""
    return index_load_search(
        spark,
        table_path(data_dir, "corpus_files"),
        output or new_scratch_path(spark),
        terms,
    )


INDEX_LOAD_AND_SEARCH_SQL = f"""
WITH {corpus_ctes(FITTING_FILES_SQL)}
SELECT unnest(['index', 'rows', 'cells']) AS search_path, * FROM ({default_search_sql("postings")})"""
