"""Query plans that backfill each streaming job by replaying a table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from termloom.plans.common import (
    SEARCH_TERMS_CTE,
    CELL_CTES,
    CORPUS_CTES,
    LINE_CTES,
    REQUEST_TERMS_CTE,
    SCORE_SQL,
    cell_ctes,
    corpus_ctes,
    tokenize_sql,
)
from termloom.scratch import new_scratch_path
from termloom.sources.live_index import LiveIndex
from termloom.sources.stores import read_cells
from termloom.sources.tables import read_table, table_path
from termloom.streaming import jobs
from termloom.streaming.feeds import Feed, replay
from termloom.streaming.totals import HourlyRequestCounts, StoredDictionary


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> Feed:
    return replay(read_table(spark, data_dir, table), new_scratch_path(spark))


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of file inserts, updates and deletes to an index and return its postings."""
    output_path = new_scratch_path(spark)
    jobs.follow_changes(
        spark, _replay_table(spark, data_dir, "corpus_changes"), output_path
    ).awaitTermination()
    index = LiveIndex(spark, output_path)
    # A backfill replaces many files at once, so compact immediately to drop their stale postings.
    index.compact()
    return index.postings().select("term", "file_name", "tf", "df", "change_id")


STREAM_INDEX_UPDATES_SQL = f"""
WITH present AS (
    SELECT * FROM corpus_changes
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT deleted),
{corpus_ctes("present")}
SELECT postings.*, change_id FROM postings JOIN present USING (file_name)"""


def stream_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the term dictionary from a stream of new files and return it."""
    output_path = new_scratch_path(spark)
    jobs.follow_files(
        spark, _replay_table(spark, data_dir, "corpus_files"), output_path
    ).awaitTermination()
    return StoredDictionary(spark, output_path).current()


STREAM_TERM_STATISTICS_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, df, sum(tf)::BIGINT AS total_tf, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM postings JOIN corpus_files USING (file_name) GROUP BY term, df"""


def stream_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of index lines into a store and return its cells."""
    output_path = new_scratch_path(spark)
    jobs.follow_index_lines(
        spark, _replay_table(spark, data_dir, "index_lines"), output_path
    ).awaitTermination()
    return read_cells(spark, output_path)


STREAM_STORE_LOAD_SQL = f"""
WITH {LINE_CTES},
writes AS (
    SELECT term, 'tf' AS col_family, file_name AS qualifier, tf AS cell_value, load_ts AS ts FROM sound_entries
    UNION ALL SELECT term, 'df', 'value', df, load_ts FROM sound_lines),
{cell_ctes("writes")}
SELECT * FROM cells"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match saved searches against a stream of file versions and return the alerts."""
    output_path = new_scratch_path(spark)
    searches_path = table_path(data_dir, "saved_searches")
    jobs.raise_alerts(
        spark,
        _replay_table(spark, data_dir, "corpus_changes"),
        searches_path,
        output_path,
    ).awaitTermination()
    return jobs.alerts_table(spark, output_path).read()


STREAM_SEARCH_ALERTS_SQL = f"""
WITH {SEARCH_TERMS_CTE},
words AS (
    SELECT change_id, file_name, unnest({tokenize_sql("body")}) AS term
    FROM (SELECT DISTINCT change_id, file_name, body FROM corpus_changes WHERE NOT deleted)),
barred AS (SELECT * FROM (SELECT search_id, unnest(unwanted) AS term FROM saved_searches) JOIN words USING (term))
SELECT search_id, change_id, file_name, count(*) AS occurrences
FROM asked JOIN words USING (term) ANTI JOIN barred USING (search_id, change_id)
GROUP BY search_id, change_id, file_name, asked HAVING count(DISTINCT term) = asked"""


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files in the cell store for each streamed search request."""
    output_path = new_scratch_path(spark)
    store_path = table_path(data_dir, "term_cells")
    jobs.answer_feed(
        spark,
        _replay_table(spark, data_dir, "search_requests"),
        store_path,
        output_path,
    ).awaitTermination()
    return jobs.answers_table(spark, output_path).read()


STREAM_ANSWER_REQUESTS_SQL = f"""
WITH {CELL_CTES}, {REQUEST_TERMS_CTE}
SELECT request_id, file_name, {SCORE_SQL} AS score,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, file_name) AS rank
FROM requested JOIN cell_postings USING (term)
GROUP BY request_id, file_name, asked HAVING count(*) = asked QUALIFY rank <= 10"""


def stream_requested_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts per term from a stream of search requests."""
    output_path = new_scratch_path(spark)
    jobs.follow_demand(
        spark, _replay_table(spark, data_dir, "search_requests"), output_path
    ).awaitTermination()
    return HourlyRequestCounts(spark, output_path).current()


STREAM_REQUESTED_TERMS_SQL = """
SELECT to_timestamp(floor(epoch(asked_at) / 3600) * 3600) AS hour_start, term, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, asked_at, unnest(terms) AS term FROM search_requests) WHERE term IS NOT NULL GROUP BY ALL"""
