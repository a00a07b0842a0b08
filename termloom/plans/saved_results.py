"""Plans that import, rank, filter and export saved search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.jobs.searching import save_results, sort_saved_results
from termloom.operators.results import import_scores
from termloom.operators.search import find_hits, intersect_hits, rank_hits
from termloom.plans.common import (
    CELL_CTES,
    SCORES_CTE,
    DEFAULT_QUERY_TERMS,
    default_search_sql,
)
from termloom.scratch import new_scratch_path
from termloom.sources.stores import read_store
from termloom.sources.tables import table_path
from termloom.sources.text_folders import read_result_lines


def results_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's result lines into file names and numeric scores."""
    return import_scores(read_result_lines(spark, table_path(data_dir, "result_lines")))


RESULTS_IMPORT_SQL = f"WITH {SCORES_CTE} SELECT * FROM scores"


def results_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    terms: Sequence[str] = DEFAULT_QUERY_TERMS,
) -> DataFrame:
    """Search the cell store, write the hits to a results folder, and read them all back.

    Hits whose file names are invalid in the result line format are flagged as `quarantined` and read from
    the quarantine table next to the folder.
    """
    output = output or new_scratch_path(spark)
    hits = find_hits(
        read_store(spark, table_path(data_dir, "term_cells"), terms).postings(), terms
    )
    quarantined_hits = (
        save_results(hits, output).drop("reason").withColumn("quarantined", F.lit(True))
    )
    saved_hits = import_scores(read_result_lines(spark, output)).drop("run_id")
    return saved_hits.withColumn("quarantined", F.lit(False)).unionByName(
        quarantined_hits
    )


RESULTS_EXPORT_SQL = rf"""
WITH {CELL_CTES}
SELECT file_name, score, NOT regexp_full_match(file_name, '[^ \t\r\n\f]+') AS quarantined
FROM ({default_search_sql("cell_postings")})"""


def rank_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved hits within each run."""
    return rank_hits(results_import(spark, data_dir), ["run_id"])


RANK_RESULTS_SQL = f"""
WITH {SCORES_CTE}
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, file_name) AS rank FROM scores"""


def sort_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one line per run, listing its files by descending score."""
    results_path = table_path(data_dir, "result_lines")
    return sort_saved_results(
        spark, results_path, output or new_scratch_path(spark), folder_per_run=False
    ).answers


SORT_RESULTS_SQL = f"""
WITH {SCORES_CTE}
SELECT run_id, count(file_name) AS files, 'output' || chr(9)
    || coalesce(string_agg(file_name, ',' ORDER BY score DESC, file_name), 'Nothing relative found') AS ranked_line
FROM (SELECT DISTINCT run_id FROM result_lines) LEFT JOIN scores USING (run_id) GROUP BY run_id"""


def narrow_saved_results(
    spark: SparkSession, data_dir: str, term: str = "zip"
) -> DataFrame:
    """Intersect each run's saved hits with the cell store's hits for `term` and re-rank them."""
    hits = find_hits(
        read_store(spark, table_path(data_dir, "term_cells"), [term]).postings(), [term]
    )
    return rank_hits(
        intersect_hits(results_import(spark, data_dir), hits, "run_id"), ["run_id"]
    )


NARROW_SAVED_RESULTS_SQL = f"""
WITH {SCORES_CTE}, {CELL_CTES}
SELECT run_id, file_name, s.score AS saved_score, s.score + tf / df AS score,
    row_number() OVER (PARTITION BY run_id ORDER BY s.score + tf / df DESC, file_name) AS rank
FROM scores s JOIN cell_postings USING (file_name) WHERE term = 'zip'"""
