"""Recovery tests: each streaming job is stopped, crashed between a batch write and its commit, and restarted."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from termloom.cli import main
from termloom.plans import streams
from termloom.sources.live_index import LiveIndex
from termloom.sources.stores import CellStore, read_cells
from termloom.streaming import jobs
from termloom.streaming.feeds import Feed, replay
from termloom.streaming.totals import HourlyRequestCounts, StoredDictionary
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.helpers import assert_tables_equal, make_df, rows, run_sql, write_parquet


class CrashBeforeCommitFeed(Feed):
    """Feed that fails the query after writing a batch but before Spark commits it to the checkpoint."""

    def start(self, stream, process_batch):
        def process_and_crash(batch, label):
            process_batch(batch, label)
            raise RuntimeError("killed")

        return super().start(stream, process_and_crash)


@pytest.fixture
def run_with_stops(tmp_path, monkeypatch):
    """Provide a runner that takes `start_job(feed, output_dir)` through a stop, a crash and a restart.

    The runner splits an edge-case table randomly across three input files and returns the output path.
    """
    monkeypatch.setattr(jobs, "MAX_SEGMENTS", 2)

    def run(table_name, start_job):
        shuffled_rows = random.Random(3).sample(
            EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
        )
        feed_args = (f"{tmp_path}/feed", f"{tmp_path}/progress", 1)
        output_dir = f"{tmp_path}/output"
        write_parquet(tmp_path / "feed" / "0.parquet", table_name, shuffled_rows[0::3])
        start_job(Feed(*feed_args), output_dir).awaitTermination()
        for part in (1, 2):
            write_parquet(
                tmp_path / "feed" / f"{part}.parquet",
                table_name,
                shuffled_rows[part::3],
            )
        with pytest.raises(StreamingQueryException, match="killed"):
            start_job(CrashBeforeCommitFeed(*feed_args), output_dir).awaitTermination()
        start_job(Feed(*feed_args), output_dir).awaitTermination()
        return output_dir

    return run


@pytest.fixture
def assert_equals_sql(awkward_dir):
    return lambda result, sql: assert_tables_equal(
        result.toArrow(), run_sql(awkward_dir, sql)
    )


def test_index_updates(spark, run_with_stops, assert_equals_sql):
    output_dir = run_with_stops(
        "corpus_changes", lambda feed, dest: jobs.follow_changes(spark, feed, dest)
    )
    postings = (
        LiveIndex(spark, output_dir)
        .postings()
        .select("term", "file_name", "tf", "df", "change_id")
    )
    assert_equals_sql(postings, streams.STREAM_INDEX_UPDATES_SQL)


def test_term_statistics(spark, run_with_stops, assert_equals_sql):
    output_dir = run_with_stops(
        "corpus_files", lambda feed, dest: jobs.follow_files(spark, feed, dest)
    )
    assert_equals_sql(
        StoredDictionary(spark, output_dir).current(),
        streams.STREAM_TERM_STATISTICS_SQL,
    )


def test_store_load(spark, run_with_stops, assert_equals_sql):
    output_dir = run_with_stops(
        "index_lines", lambda feed, dest: jobs.follow_index_lines(spark, feed, dest)
    )
    assert_equals_sql(read_cells(spark, output_dir), streams.STREAM_STORE_LOAD_SQL)
    assert CellStore(spark, output_dir).quarantine.read().count() == 16


def test_requested_terms(spark, run_with_stops, assert_equals_sql):
    output_dir = run_with_stops(
        "search_requests", lambda feed, dest: jobs.follow_demand(spark, feed, dest)
    )
    assert_equals_sql(
        HourlyRequestCounts(spark, output_dir).current(),
        streams.STREAM_REQUESTED_TERMS_SQL,
    )


def test_answer_requests(spark, awkward_dir, run_with_stops, assert_equals_sql):
    store_path = f"{awkward_dir}/term_cells.parquet"
    output_dir = run_with_stops(
        "search_requests",
        lambda feed, dest: jobs.answer_feed(spark, feed, store_path, dest),
    )
    assert_equals_sql(
        jobs.answers_table(spark, output_dir).read(), streams.STREAM_ANSWER_REQUESTS_SQL
    )


def test_request_batch_prunes_buckets_by_term(spark, small_dir, tmp_path, monkeypatch):
    def searcher_spy(postings):
        buckets_read.append({file.split("/")[-2] for file in postings.inputFiles()})
        return original_searcher(postings)

    original_searcher = jobs.Searcher
    buckets_read = []
    monkeypatch.setattr(jobs, "Searcher", searcher_spy)
    write_parquet(
        tmp_path / "feed" / "0.parquet",
        "search_requests",
        [(1, None, None, None, ["zip", "00"])],
    )
    feed = Feed(f"{tmp_path}/feed", f"{tmp_path}/progress")
    output_dir = f"{tmp_path}/answers"
    jobs.answer_feed(
        spark, feed, f"{small_dir}/term_cells.parquet", output_dir, buckets=32
    ).awaitTermination()
    assert [len(buckets) for buckets in buckets_read] == [2] and jobs.answers_table(
        spark, output_dir
    ).read().count() == 10


def test_alerts(spark, awkward_dir, run_with_stops, assert_equals_sql):
    searches_path = f"{awkward_dir}/saved_searches.parquet"
    output_dir = run_with_stops(
        "corpus_changes",
        lambda feed, dest: jobs.raise_alerts(spark, feed, searches_path, dest),
    )
    assert_equals_sql(
        jobs.alerts_table(spark, output_dir).read(), streams.STREAM_SEARCH_ALERTS_SQL
    )


def test_replay_delivers_each_row_exactly_once_across_batches(spark, tmp_path):
    source_df = make_df(spark, "result_lines", EDGE_CASE_TABLES["result_lines"])
    feed = replay(source_df, str(tmp_path))
    batches = []
    feed.start(
        feed.read(spark, "result_lines"), lambda batch, _: batches.append(rows(batch))
    ).awaitTermination()
    assert len(batches) == 3 and sorted(
        row for batch in batches for row in batch
    ) == rows(source_df)


def test_cli_runs_streaming_job(spark, tmp_path):
    write_parquet(tmp_path / "feed" / "0.parquet", "index_lines", [(5, "zip\ta-2,1")])
    assert (
        main(
            [
                "follow-lines",
                f"{tmp_path}/feed",
                f"{tmp_path}/progress",
                f"{tmp_path}/store",
            ]
        )
        == 0
    )
    assert rows(read_cells(spark, f"{tmp_path}/store")) == [
        ("zip", "df", "value", "1", 5),
        ("zip", "tf", "a", "2", 5),
    ]
