"""Lookup and search plans for the archive's row and cell stores, for a single query or the full request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.formats import EMPTY_TERM, DF_FAMILY, TF_FAMILY
from termloom.jobs.searching import (
    answer_from_blocks,
    answer_request_log,
    postings_for_requests,
    search_store,
)
from termloom.jobs.upkeep import write_blocks
from termloom.operators.joins import merge_join
from termloom.operators.posting_lists import best_files, posting_list_lengths
from termloom.operators.requests import count_requests_by_term, find_zero_hit_requests
from termloom.operators.search import find_hits, intersect_hits, search
from termloom.operators.spelling import suggest_terms
from termloom.operators.store_content import (
    build_cell_store_content,
    build_row_store_content,
)
from termloom.plans.common import (
    CELL_CTES,
    REQUEST_TERMS_CTE,
    ROW_CTES,
    SCORE_SQL,
    DEFAULT_QUERY_TERMS,
    cell_ctes,
    default_search_sql,
)
from termloom.plans.store_upkeep import POSTING_BLOCKS_SQL
from termloom.scratch import new_scratch_path
from termloom.sources.stores import read_cell_writes, read_cells, read_store
from termloom.sources.tables import read_table, table_path

# 2024-06-01 00:00 UTC in epoch milliseconds.
JUNE_2024 = 1_717_200_000_000


def term_lookup(spark: SparkSession, data_dir: str, term: str = "zip") -> DataFrame:
    """Look up a term in the row store and return its entries and document frequency as stored."""
    return (
        read_store(spark, table_path(data_dir, "term_rows"), [term])
        .stored()
        .drop("term")
    )


TERM_LOOKUP_SQL = f"""
WITH {ROW_CTES} SELECT file_name, tf, df FROM row_entries LEFT JOIN row_dfs USING (term) WHERE term = 'zip'"""


def multi_term_lookup(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (*DEFAULT_QUERY_TERMS, EMPTY_TERM, "qqxunheard"),
) -> DataFrame:
    """Read the current tf and df cells for `terms` in a single cell store scan. Unknown terms are allowed."""
    return read_cells(
        spark, table_path(data_dir, "term_cells"), terms, [TF_FAMILY, DF_FAMILY]
    )


MULTI_TERM_LOOKUP_SQL = f"""
WITH {CELL_CTES}
SELECT * FROM cells WHERE term IN ('zip', '00', ' ', 'qqxunheard') AND col_family IN ('tf', 'df')"""


def cells_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the entire cell store to typed, weighted postings."""
    return build_cell_store_content(
        read_table(spark, data_dir, "term_cells")
    ).postings()


CELLS_TO_POSTINGS_SQL = f"WITH {CELL_CTES} SELECT term, file_name, tf, df, tf / df AS weight FROM cell_postings"


def rows_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the entire row store to typed, weighted postings."""
    return build_row_store_content(read_table(spark, data_dir, "term_rows")).postings()


ROWS_TO_POSTINGS_SQL = f"WITH {ROW_CTES} SELECT term, file_name, tf, df, tf / df AS weight FROM row_postings"


def search_row_store(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Search the row store and rank the files that contain all query terms."""
    return search_store(spark, table_path(data_dir, "term_rows"), terms)


SEARCH_ROW_STORE_SQL = f"WITH {ROW_CTES} {default_search_sql('row_postings')}"


def search_cell_store(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Search the cell store and rank the files that contain all query terms."""
    return search_store(spark, table_path(data_dir, "term_cells"), terms)


SEARCH_CELL_STORE_SQL = f"WITH {CELL_CTES} {default_search_sql('cell_postings')}"


def intersect_scores(
    spark: SparkSession, data_dir: str, first: str = "zip", second: str = "00"
) -> DataFrame:
    """Intersect two terms' hits in the row store, returning the first term's score and the combined score."""
    postings = read_store(
        spark, table_path(data_dir, "term_rows"), [first, second]
    ).postings()
    return intersect_hits(find_hits(postings, [first]), find_hits(postings, [second]))


INTERSECT_SCORES_SQL = f"""
WITH {ROW_CTES}
SELECT file_name, a.tf / a.df AS saved_score, a.tf / a.df + b.tf / b.df AS score
FROM row_postings a JOIN row_postings b USING (file_name) WHERE a.term = 'zip' AND b.term = '00'"""


def search_store_as_of(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
    as_of: int = JUNE_2024,
) -> DataFrame:
    """Run a point-in-time search of the cell store at `as_of` and add each hit's current rank."""
    writes = read_cell_writes(spark, table_path(data_dir, "term_cells"), terms)
    historical_hits = search(
        build_cell_store_content(writes.where(F.col("ts") <= as_of), terms).postings(),
        terms,
    )
    current_ranks = search(
        build_cell_store_content(writes, terms).postings(), terms
    ).select("file_name", F.col("rank").alias("rank_now"))
    return merge_join(historical_hits, current_ranks, "file_name", "left")


SEARCH_STORE_AS_OF_SQL = f"""
WITH {CELL_CTES}, {cell_ctes(f"(SELECT * FROM term_cells WHERE ts <= {JUNE_2024})", "earlier_cell")}
SELECT earlier.*, today.rank AS rank_now
FROM ({default_search_sql("earlier_cell_postings")}) AS earlier
LEFT JOIN ({default_search_sql("cell_postings")}) AS today USING (file_name)"""


def top_files_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files per term in the row store, precomputing the results of all single-term searches."""
    return best_files(rows_to_postings(spark, data_dir))


TOP_FILES_PER_TERM_SQL = f"""
WITH {ROW_CTES}
SELECT term, file_name, tf / df AS weight,
    row_number() OVER (PARTITION BY term ORDER BY weight DESC, file_name) AS rank,
    count(*) OVER (PARTITION BY term) AS files
FROM row_postings QUALIFY rank <= 10"""


def answer_search_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each request, run it against the backend it specifies, and write and return the results."""
    requests_path, rows_path, cells_path = (
        table_path(data_dir, name)
        for name in ("search_requests", "term_rows", "term_cells")
    )
    return answer_request_log(
        spark, requests_path, rows_path, cells_path, output or new_scratch_path(spark)
    )


ANSWER_SEARCH_REQUESTS_SQL = f"""
WITH {CELL_CTES}, {ROW_CTES}, {REQUEST_TERMS_CTE},
postings AS (
    SELECT 'hbase' AS backend, term, file_name, tf, df FROM row_postings
    UNION ALL SELECT 'cassandra', term, file_name, tf, df FROM cell_postings),
answers AS (
    SELECT request_id, count(*) AS hits,
        array_to_string(list(file_name ORDER BY score DESC, file_name)[:10], ' ') AS best
    FROM (
        SELECT request_id, file_name, {SCORE_SQL} AS score FROM requested JOIN postings USING (backend, term)
        GROUP BY request_id, file_name, asked HAVING count(*) = asked)
    GROUP BY request_id)
SELECT DISTINCT request_id,
    CASE WHEN coalesce(list_unique(terms), 0) = 0 THEN 'no_terms'
        WHEN backend IN ('hbase', 'cassandra') THEN 'ok' ELSE 'bad_backend' END AS status,
    if(status = 'ok', coalesce(answers.hits, 0), NULL) AS hits,
    if(status = 'ok', coalesce(best, ''), NULL) AS best_files
FROM search_requests LEFT JOIN answers USING (request_id)"""


def search_with_skip_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cell store as posting blocks and find each request's top 10 files, skipping unneeded blocks."""
    output = output or new_scratch_path(spark)
    write_blocks(spark, table_path(data_dir, "term_cells"), output)
    return answer_from_blocks(spark, output, table_path(data_dir, "search_requests"))


SEARCH_WITH_SKIP_BLOCKS_SQL = f"""
WITH {CELL_CTES}, {REQUEST_TERMS_CTE},
blocks AS MATERIALIZED (SELECT * FROM requested JOIN ({POSTING_BLOCKS_SQL}) USING (term)),
shortest AS (
    SELECT request_id, first(term ORDER BY length, term) AS term
    FROM (SELECT request_id, term, sum(postings) AS length FROM blocks GROUP BY ALL) GROUP BY request_id),
started AS MATERIALIZED (
    SELECT a.request_id, a.asked, a.term, a.block_no, a.first_file, a.last_file
    FROM (SELECT * FROM blocks SEMI JOIN shortest USING (request_id, term)) AS a JOIN blocks b
        ON a.request_id = b.request_id AND a.first_file <= b.last_file AND b.first_file <= a.last_file
    GROUP BY ALL HAVING count(DISTINCT b.term) = a.asked),
opened AS (
    SELECT request_id, term, block_no FROM started
    UNION SELECT a.request_id, b.term, b.block_no FROM started a
    JOIN cell_postings p ON p.term = a.term AND p.file_name BETWEEN a.first_file AND a.last_file
    JOIN blocks b ON b.request_id = a.request_id AND p.file_name BETWEEN b.first_file AND b.last_file
    WHERE a.asked > 1 QUALIFY count(*) OVER (PARTITION BY a.request_id, p.file_name) = a.asked),
pages AS (
    SELECT request_id, file_name, {SCORE_SQL} AS score,
        row_number() OVER (PARTITION BY request_id ORDER BY score DESC, file_name) AS rank
    FROM requested JOIN cell_postings USING (term)
    GROUP BY request_id, file_name, asked HAVING count(*) = asked QUALIFY rank <= 10),
counts AS (
    SELECT *, (SELECT count(*) FROM blocks WHERE request_id = r.request_id) AS blocks_total,
        (SELECT count(*) FROM opened WHERE request_id = r.request_id) AS examined
    FROM (SELECT DISTINCT request_id, asked FROM requested) AS r)
SELECT request_id, coalesce(rank, 0) AS rank, file_name, score, blocks_total,
    blocks_total - if(asked = 1, least(examined, 10), examined) AS blocks_skipped
FROM counts LEFT JOIN pages USING (request_id)"""


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have no hits in the cell store, with the reason for each."""
    requests = read_table(spark, data_dir, "search_requests")
    return find_zero_hit_requests(
        requests, postings_for_requests(table_path(data_dir, "term_cells"), requests)
    )


ZERO_HIT_SEARCHES_SQL = f"""
WITH {CELL_CTES}, {REQUEST_TERMS_CTE},
lengths AS (SELECT term, count(*) AS postings FROM cell_postings GROUP BY term),
answered AS (
    SELECT request_id FROM requested JOIN cell_postings USING (term)
    GROUP BY request_id, file_name, asked HAVING count(*) = asked)
SELECT request_id, if(count(postings) < count(*), 'unknown_term', 'no_common_file') AS reason,
    count(*) - count(postings) AS unknown_terms, first(term ORDER BY postings NULLS FIRST, term) AS rarest_term
FROM requested ANTI JOIN answered USING (request_id) LEFT JOIN lengths USING (term) GROUP BY request_id"""


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest cell store term by edit distance for each out-of-vocabulary query term."""
    request_counts = count_requests_by_term(
        read_table(spark, data_dir, "search_requests")
    )
    return suggest_terms(
        request_counts, posting_list_lengths(cells_to_postings(spark, data_dir))
    )


# DuckDB's levenshtein compares bytes, so each non-ASCII pair is first mapped to its own single-byte alphabet.
SUGGEST_SPELLING_SQL = f"""
WITH {CELL_CTES}, {REQUEST_TERMS_CTE},
known AS (SELECT term, count(*) AS postings, regexp_extract_all(term, '(?s).') AS b FROM cell_postings GROUP BY term),
typed AS (
    SELECT term AS typed_term, count(*) AS requests, regexp_extract_all(term, '(?s).') AS a
    FROM requested ANTI JOIN known USING (term) WHERE term <> '' GROUP BY term),
pairs AS (
    SELECT typed_term, term, postings, CASE
        WHEN strlen(typed_term) = len(a) AND strlen(term) = len(b) THEN levenshtein(typed_term, term)
        ELSE levenshtein(
            array_to_string([chr(list_position(list_sort(list_distinct(a)), c) + 1) FOR c IN a], ''),
            array_to_string([chr(coalesce(list_position(list_sort(list_distinct(a)), c), 0) + 1) FOR c IN b], ''))
        END::INT AS distance
    FROM typed JOIN known ON abs(len(a) - len(b)) <= 2)
SELECT typed_term, term AS suggestion, distance, requests
FROM typed LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (typed_term)
QUALIFY row_number() OVER (PARTITION BY typed_term ORDER BY distance, postings DESC, term) = 1"""
