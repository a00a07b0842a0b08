"""Streaming jobs. Each starts and returns a query on a feed; restarting with the same feed resumes it.

No job uses a watermark, because arbitrarily late rows must still be processed. Jobs that deduplicate requests
or changes therefore keep all ids in Spark's state store, for which RocksDB is the recommended provider.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termloom.operators.index_lines import (
    validate_lines,
    parse_lines,
    malformed_lines,
    filter_valid_lines,
)
from termloom.operators.joins import Lookup
from termloom.operators.requests import Searcher, get_distinct_search_terms
from termloom.operators.saved_searches import SavedSearchMatcher
from termloom.scratch import materialize, new_scratch_path
from termloom.sources.live_index import LiveIndex
from termloom.sources.segments import SegmentedTable, estimate_bucket_count
from termloom.sources.stores import CellStore, WeightedPostings, read_store
from termloom.sources.tables import TABLES, read_parquet
from termloom.streaming.feeds import Feed
from termloom.streaming.totals import HourlyRequestCounts, StoredDictionary

# Segments are merged on read, so a stream compacts its table once it reaches this many.
MAX_SEGMENTS = 256

type TakeBatch = Callable[[DataFrame, str], None]


def follow_changes(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Incrementally update a live index from a feed of corpus changes."""
    index = LiveIndex.open_or_create(spark, output)
    return feed.start(
        feed.read(spark, "corpus_changes"), _with_compaction(index, index.apply)
    )


def follow_files(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Incrementally update a stored dictionary from a feed of new corpus files."""
    dictionary = StoredDictionary.open_or_create(spark, output)
    return feed.start(
        feed.read(spark, "corpus_files"),
        _with_compaction(dictionary, dictionary.add_files),
    )


def follow_index_lines(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Upsert a feed of index lines into a cell store.

    A load may span multiple batches, so every valid line is applied, and conflicts between writes with the
    same ts are resolved by value rather than by arrival order.
    """
    store = CellStore.open_or_create(spark, output)

    def upsert_batch(lines: DataFrame, label: str) -> None:
        validated_lines = materialize(validate_lines(lines))
        store.quarantine.append(malformed_lines(validated_lines), label)
        store.upsert_rows(
            parse_lines(filter_valid_lines(validated_lines)).withColumnRenamed(
                "load_ts", "ts"
            ),
            label,
            overrides=False,
        )

    return feed.start(
        feed.read(spark, "index_lines"), _with_compaction(store, upsert_batch)
    )


def follow_demand(spark: SparkSession, feed: Feed, output: str) -> StreamingQuery:
    """Incrementally update hourly request counts per term from a feed of search requests."""
    hourly_counts = HourlyRequestCounts.open_or_create(spark, output)
    requests = feed.read(spark, "search_requests").select(
        "request_id", "asked_at", "terms"
    )
    return feed.start(
        requests.dropDuplicates(["request_id"]),
        _with_compaction(hourly_counts, hourly_counts.add_requests),
    )


def answers_table(spark: SparkSession, path: str) -> SegmentedTable:
    """Return the table that `answer_feed` appends to."""
    return SegmentedTable(
        spark, path, "request_id bigint, file_name string, score double, rank bigint"
    )


def answer_feed(
    spark: SparkSession,
    feed: Feed,
    store: str,
    output: str,
    limit: int = 10,
    buckets: int | None = None,
) -> StreamingQuery:
    """Write the top-ranked files for each distinct request in a feed, using a store snapshot taken at startup.

    The store's postings are merged, weighted, sharded and counted once. Each batch reads only the buckets for
    its search terms.
    """
    answers = answers_table(spark, output)
    postings = WeightedPostings.open_or_create(
        spark, new_scratch_path(spark), buckets or estimate_bucket_count(spark, [store])
    )
    postings.replace(read_store(spark, store).postings())

    def answer_batch(requests: DataFrame, label: str) -> None:
        search_terms = Lookup(get_distinct_search_terms(requests), "term")
        searcher = Searcher(postings.read(search_terms))
        answers.append(
            searcher.best_hits(requests, limit, postings.directory.read(search_terms)),
            label,
        )

    requests = feed.read(spark, "search_requests").select("request_id", "terms")
    return feed.start(requests.dropDuplicates(["request_id"]), answer_batch)


def alerts_table(spark: SparkSession, path: str) -> SegmentedTable:
    """Return the table that `raise_alerts` appends to."""
    return SegmentedTable(
        spark,
        path,
        "search_id bigint, change_id bigint, file_name string, occurrences bigint",
    )


def raise_alerts(
    spark: SparkSession, feed: Feed, searches: str, output: str
) -> StreamingQuery:
    """Emit one alert for each file version in a change feed that matches a saved search."""
    matcher = SavedSearchMatcher(
        read_parquet(spark, searches, TABLES["saved_searches"])
    )
    alerts = alerts_table(spark, output)

    def append_alerts(versions: DataFrame, label: str) -> None:
        alerts.append(matcher.match(versions), label)

    versions = (
        feed.read(spark, "corpus_changes")
        .where(~F.col("deleted"))
        .select("change_id", "file_name", "body")
    )
    return feed.start(versions.dropDuplicates(["change_id"]), append_alerts)


def _with_compaction(
    table: LiveIndex | CellStore | StoredDictionary | HourlyRequestCounts,
    batch_handler: TakeBatch,
) -> TakeBatch:
    def process_and_compact(batch_df: DataFrame, label: str) -> None:
        batch_handler(batch_df, label)
        if len(table.live_segments()) >= MAX_SEGMENTS:
            table.compact()

    return process_and_compact
