"""Plans that read, validate, filter, merge and search the archive's index folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.searching import search_index
from termloom.operators import index_lines
from termloom.operators.requests import get_distinct_search_terms
from termloom.operators.search import find_hits, match_query, score_files
from termloom.plans.common import LINE_CTES, SCORE_SQL, DEFAULT_QUERY_TERMS
from termloom.scratch import materialize, new_scratch_path
from termloom.sources.outputs import write_lines, write_table
from termloom.sources.tables import read_table, table_path
from termloom.sources.text_folders import read_index_lines


def _read_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_index_lines(spark, table_path(data_dir, "index_lines"))


def line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-blank line with its term key. Lines with no term are keyed by a single space."""
    return index_lines.key_lines_by_term(_read_index_lines(spark, data_dir))


LINE_KEYS_SQL = f"WITH {LINE_CTES} SELECT load_ts, raw_line, term FROM keyed_lines"


def counted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate index lines, keeping one valid line per load and term."""
    return index_lines.deduplicate_lines(
        index_lines.validate_lines(_read_index_lines(spark, data_dir))
    )


COUNTED_LINES_SQL = (
    f"WITH {LINE_CTES} SELECT load_ts, term, raw_line FROM counted_lines"
)


def query_lines(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Return all lines whose key matches a query term, including malformed lines."""
    return index_lines.lines_for_terms(_read_index_lines(spark, data_dir), terms)


QUERY_LINES_SQL = f"WITH {LINE_CTES} SELECT load_ts, raw_line FROM keyed_lines WHERE term IN {DEFAULT_QUERY_TERMS}"


def sound_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings from all distinct valid lines, including superseded lines."""
    validated_lines = index_lines.validate_lines(
        _read_index_lines(spark, data_dir).distinct()
    )
    return index_lines.explode_postings(index_lines.filter_valid_lines(validated_lines))


SOUND_POSTINGS_SQL = f"""
WITH {LINE_CTES} SELECT load_ts, term, file_name, tf::DOUBLE AS tf, df::DOUBLE AS df FROM sound_entries"""


def index_import(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Import each load as typed, weighted postings. If `strict` is set, a malformed line fails the query."""
    return index_lines.import_postings(_read_index_lines(spark, data_dir), strict)


INDEX_IMPORT_SQL = f"WITH {LINE_CTES} SELECT *, tf / df AS weight FROM line_postings"


def partial_scores(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Return the match count and score of each file that contains any query term, per load."""
    postings = index_lines.import_postings(query_lines(spark, data_dir, terms))
    return score_files(match_query(postings, terms), ["load_ts"]).drop("asked")


PARTIAL_SCORES_SQL = f"""
WITH {LINE_CTES}
SELECT load_ts, file_name, count(*) AS matched, {SCORE_SQL} AS score
FROM line_postings WHERE term IN {DEFAULT_QUERY_TERMS} GROUP BY load_ts, file_name"""


def unranked_hits(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_QUERY_TERMS
) -> DataFrame:
    """Score the files that contain all query terms, per load, without sorting them."""
    return find_hits(
        index_lines.import_postings(query_lines(spark, data_dir, terms)),
        terms,
        ["load_ts"],
    )


UNRANKED_HITS_SQL = f"""
SELECT load_ts, file_name, score FROM ({PARTIAL_SCORES_SQL}) WHERE matched = {len(DEFAULT_QUERY_TERMS)}"""


def search_index_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
) -> DataFrame:
    """Search each load independently, write its results and ranked list, and return the ranked hits."""
    output = output or new_scratch_path(spark)
    return search_index(
        spark,
        table_path(data_dir, "index_lines"),
        terms,
        f"{output}/results",
        f"{output}/answers",
    )


SEARCH_INDEX_FILES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY load_ts ORDER BY score DESC, file_name) AS rank FROM ({UNRANKED_HITS_SQL})"""


def index_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected lines and their rejection reasons to a quarantine table and return it."""
    return write_table(
        index_lines.get_rejected_lines(_read_index_lines(spark, data_dir)),
        output or new_scratch_path(spark),
    )


INDEX_REJECTS_SQL = f"""
WITH {LINE_CTES}
SELECT load_ts, raw_line, coalesce(reason, 'superseded') AS reason, count(*) AS copies
FROM checked_lines ANTI JOIN counted_lines USING (load_ts, raw_line) GROUP BY ALL"""


def index_term_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each load's deduplicated lines for all requested terms and return each line's df and posting count."""
    requested_terms = get_distinct_search_terms(
        read_table(spark, data_dir, "search_requests")
    )
    lines = index_lines.lines_for_terms(
        _read_index_lines(spark, data_dir), requested_terms
    )
    deduplicated_lines = materialize(
        index_lines.deduplicate_lines(index_lines.validate_lines(lines))
    )
    write_lines(
        deduplicated_lines, "raw_line", output or new_scratch_path(spark), ["load_ts"]
    )
    file_count = F.size("entries").cast("long").alias("files")
    return index_lines.parse_lines(deduplicated_lines).select(
        "load_ts", "term", F.col("df").cast("double"), file_count
    )


INDEX_TERM_FILTER_SQL = f"""
WITH {LINE_CTES}
SELECT load_ts, term, c.df::DOUBLE AS df, count(file_name) AS files
FROM counted_lines c LEFT JOIN line_entries USING (load_ts, term)
WHERE term IN (SELECT unnest(terms) FROM search_requests) GROUP BY ALL"""


def merge_index_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all loads, keeping each file's postings from its latest load, then write and return the index."""
    return write_table(
        index_lines.merge_loads(index_import(spark, data_dir)),
        output or new_scratch_path(spark),
    )


MERGE_INDEX_LOADS_SQL = f"""
WITH {LINE_CTES}
SELECT term, file_name, tf, count(*) OVER (PARTITION BY term) AS df, load_ts
FROM (SELECT * FROM line_postings QUALIFY load_ts = max(load_ts) OVER (PARTITION BY file_name))"""
