"""Aggregate tables that streaming jobs update incrementally.

Each batch appends partial aggregates, which are merged on read. Arbitrarily late rows are therefore counted,
and the stream holds no per-term state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.indexing import term_frequencies
from termloom.operators.requests import count_hourly_requests
from termloom.sources.segments import TermTable


class StoredDictionary(TermTable):
    """Each term's frequencies, and the earliest and latest modification times of the files containing it."""

    KIND = "dictionary"
    SCHEMA = "term string, df bigint, total_tf bigint, first_seen timestamp, last_seen timestamp"

    def add_files(self, files: DataFrame, label: str | None = None) -> None:
        """Append term statistics for `files` (body, modified_at), which must not have been counted before."""
        postings = term_frequencies(files.select("modified_at", "body"))
        per_file_stats = postings.select(
            "term", F.lit(1), "tf", "modified_at", "modified_at"
        )
        self.append(
            self._add_up(
                per_file_stats.toDF("term", "df", "total_tf", "first_seen", "last_seen")
            ),
            label,
        )

    def current(self, terms: Sequence[str] | None = None) -> DataFrame:
        return self._add_up(self.read(terms))

    def compact(self) -> None:
        self.replace(self.current())

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy("term").agg(
            F.sum("df").alias("df"),
            F.sum("total_tf").alias("total_tf"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class HourlyRequestCounts(TermTable):
    """Request counts per term and UTC hour."""

    KIND = "hourly-demand"
    SCHEMA = "hour_start timestamp, term string, requests bigint"
    SORT_BY = ("term", "hour_start")

    def add_requests(self, requests: DataFrame, label: str | None = None) -> None:
        """Append counts for deduplicated `requests` (asked_at, terms), which must not have been counted before."""
        self.append(count_hourly_requests(requests), label)

    def current(self, terms: Sequence[str] | None = None) -> DataFrame:
        return (
            self.read(terms)
            .groupBy("hour_start", "term")
            .agg(F.sum("requests").alias("requests"))
        )

    def compact(self) -> None:
        self.replace(self.current())
