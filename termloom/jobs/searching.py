"""Jobs that search index directories and stores, and sort saved results."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.formats import is_single_field, format_result_line
from termloom.jobs.indexing import default_quarantine_path
from termloom.operators.block_search import search_blocks
from termloom.operators.index_lines import import_postings, lines_for_terms
from termloom.operators.joins import Lookup
from termloom.operators.requests import (
    CELL_BACKEND,
    ROW_BACKEND,
    answer_requests,
    get_distinct_search_terms,
    compare_answers,
)
from termloom.operators.results import (
    import_scores,
    count_malformed_lines,
    build_ranked_lists,
    build_ranked_list_parts,
)
from termloom.operators.saved_searches import explode_search_terms
from termloom.operators.search import (
    filter_full_matches,
    normalize_query_terms,
    rank_hits,
    score_files,
    search,
)
from termloom.operators.store_content import prefilter_by_terms
from termloom.scratch import materialize
from termloom.sources.live_index import LiveIndex
from termloom.sources.outputs import validate_paths, write_lines, write_table
from termloom.sources.stores import read_store
from termloom.sources.tables import TABLES, read_parquet
from termloom.sources.text_folders import (
    normalize_paths,
    read_index_lines,
    read_result_lines,
)

LOG = logging.getLogger(__name__)


class SortedResults(NamedTuple):
    """`answers` has columns (run_id, files, ranked_line), plus part_no after run_id if lines are split into parts."""

    answers: DataFrame
    malformed_lines: int


def search_index(
    spark: SparkSession,
    index: str | Sequence[str],
    terms: Sequence[str],
    results: str,
    answers: str,
    strict: bool = False,
    files_per_line: int | None = None,
) -> DataFrame:
    """Search each load of an index for files containing all terms; return (load_ts, file_name, score, rank).

    For each load, write the scored files as text under `results`, then a single answer line under `answers`.
    If `strict` is set, a malformed line for a query term fails the search and nothing is written.
    Set `files_per_line` to split long answers across part_no=<n> partitions.
    """
    terms = normalize_query_terms(terms)
    validate_paths(spark, normalize_paths(index), [results, answers])
    try:
        lines = read_index_lines(spark, index)
        hits = search(
            import_postings(lines_for_terms(lines, terms), strict), terms, ["load_ts"]
        )
        write_lines(
            hits, format_result_line("file_name", "score"), results, ["load_ts"]
        )
    except Exception:
        LOG.error("the search for %s in %s failed; no answer was written", terms, index)
        raise
    answer_lines, key_cols = _answers(
        hits, lines.select("load_ts").distinct(), files_per_line
    )
    write_lines(answer_lines, "ranked_line", answers, key_cols)
    return hits


def save_results(
    hits: DataFrame, output: str, quarantine: str | None = None
) -> DataFrame:
    """Write (file_name, score) rows to a results directory and return the quarantined hits.

    A hit is quarantined if its file name is empty or contains whitespace, which the results format doesn't support.
    """
    quarantine = quarantine or default_quarantine_path(output)
    validate_paths(hits.sparkSession, [], [output, quarantine])
    hits = materialize(hits)
    has_valid_name = is_single_field("file_name")
    quarantined = write_table(
        hits.where(~has_valid_name).withColumn("reason", F.lit("unfit_name")),
        quarantine,
    )
    write_lines(
        hits.where(has_valid_name), format_result_line("file_name", "score"), output
    )
    return quarantined


def sort_saved_results(
    spark: SparkSession,
    results: str | Sequence[str],
    output: str,
    folder_per_run: bool = True,
    files_per_line: int | None = None,
) -> SortedResults:
    """Write one ranked answer line per results directory to `output`/run_id=<number>, and count malformed lines.

    For a large number of runs, disable `folder_per_run` to write all answers to one directory, each prefixed with
    its run_id and a tab. Set `files_per_line` to split long answers, which adds a part_no after each run_id.
    """
    validate_paths(spark, normalize_paths(results), [output])
    lines = read_result_lines(spark, results)
    run_stats = materialize(count_malformed_lines(lines))
    malformed = run_stats.agg(F.sum("malformed")).first()[0] or 0
    LOG.log(
        logging.WARNING if malformed else logging.INFO,
        "skipped %d malformed lines in %s",
        malformed,
        results,
    )
    answers, key_cols = _answers(
        import_scores(lines), run_stats.select("run_id"), files_per_line
    )
    answers = materialize(answers)
    if folder_per_run:
        write_lines(answers, "ranked_line", output, key_cols)
    else:
        write_lines(answers, F.concat_ws("\t", *key_cols, "ranked_line"), output)
    return SortedResults(answers, malformed)


def search_store(
    spark: SparkSession, store: str, terms: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Search a row store, cell store or live index, reading only the query terms; return (file_name, score, rank)."""
    terms = normalize_query_terms(terms)
    if LiveIndex.exists(spark, store):
        return search(LiveIndex(spark, store).postings(terms), terms, limit=limit)
    return search(read_store(spark, store, terms).postings(), terms, limit=limit)


def run_saved_searches(spark: SparkSession, index: str, searches: str) -> DataFrame:
    """Run saved searches using only a live index; return (search_id, file_name, score, rank) for all hits."""
    term_lookup = Lookup(
        explode_search_terms(read_parquet(spark, searches, TABLES["saved_searches"])),
        "term",
    )
    matches = term_lookup.join(LiveIndex(spark, index).postings(term_lookup))
    return rank_hits(
        filter_full_matches(score_files(matches, ["search_id"])), ["search_id"]
    )


def answer_from_blocks(
    spark: SparkSession, blocks: str, requests: str, limit: int = 10
) -> DataFrame:
    """Return the top-ranked files for each request from a table of posting blocks, and count the skipped blocks."""
    request_log = read_parquet(spark, requests, TABLES["search_requests"])
    return search_blocks(
        request_log,
        prefilter_by_terms(
            spark.read.parquet(blocks),
            Lookup(get_distinct_search_terms(request_log), "term"),
        ),
        limit,
    )


def postings_for_requests(store: str, requests: DataFrame) -> DataFrame:
    """Read the postings for the requested terms. Other terms are filtered out at scan time, before merging."""
    return read_store(
        requests.sparkSession,
        store,
        Lookup(get_distinct_search_terms(requests), "term"),
    ).postings()


def answer_request_log(
    spark: SparkSession, requests: str, row_store: str, cell_store: str, output: str
) -> DataFrame:
    """Run each request in a table against the store it specifies; write and return the results."""
    validate_paths(spark, [requests, row_store, cell_store], [output])
    request_log = read_parquet(spark, requests, TABLES["search_requests"])
    terms = Lookup(get_distinct_search_terms(request_log), "term")
    backends = {
        ROW_BACKEND: read_store(spark, row_store, terms),
        CELL_BACKEND: read_store(spark, cell_store, terms),
    }
    return write_table(answer_requests(request_log, backends), output)


def compare_stores(
    spark: SparkSession, live: str, staged: str, requests: str, output: str
) -> DataFrame:
    """Replay a table of requests against two stores of either type; write and return the per-request differences."""
    validate_paths(spark, [live, staged, requests], [output])
    request_log = read_parquet(spark, requests, TABLES["search_requests"])
    terms = Lookup(get_distinct_search_terms(request_log), "term")
    return write_table(
        compare_answers(
            request_log,
            read_store(spark, live, terms),
            read_store(spark, staged, terms),
        ),
        output,
    )


def _answers(
    hits: DataFrame, groups: DataFrame, files_per_line: int | None
) -> tuple[DataFrame, list[str]]:
    """Return the answer lines, optionally split into parts, and their key columns."""
    if files_per_line is None:
        return build_ranked_lists(hits, groups), groups.columns
    return build_ranked_list_parts(hits, groups, files_per_line), [
        *groups.columns,
        "part_no",
    ]
