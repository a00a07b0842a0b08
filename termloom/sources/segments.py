"""Append-only Parquet tables with one segment per Spark write.

Each write goes to its own subfolder, `segment=<number>-<label>`, and is committed once Spark adds the success
marker. The cost of an update therefore depends only on its own rows, an interrupted write is never visible, and
a retry with the same label is skipped. A snapshot supersedes all earlier segments, which stay on disk for active
readers and the deployment's retention policy. A table supports only one writer at a time.

As segments accumulate, they are stored in segment groups, `shelf=<number>`. A write lists only the last two groups,
and a read only those back to the latest snapshot, so listing cost does not grow with the table's history.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from termloom.operators.joins import Lookup
from termloom.operators.store_content import Terms, prefilter_by_terms
from termloom.sources.filesystem import SUCCESS_MARKER, Location
from termloom.sources.outputs import COMMIT_OPTIONS, repartition_for_write
from termloom.sources.tables import require_columns

SNAPSHOT = "snapshot"
SEGMENTS_PER_SHELF = 128
MAX_SHELVES = 2**24
MAX_DEFAULT_BUCKETS = 1024
BYTES_PER_BUCKET = 2**30


class Segment(NamedTuple):
    number: int
    label: str

    @property
    def shelf(self) -> str:
        return _segment_group_prefix(self.number // SEGMENTS_PER_SHELF)

    @property
    def folder(self) -> str:
        return f"{self.shelf}segment={self.number:08d}-{self.label}"


def estimate_bucket_count(spark: SparkSession, inputs: Sequence[str] = ()) -> int:
    """Estimate a bucket count for `inputs`: one per core or one per `BYTES_PER_BUCKET`, whichever is greater."""
    input_bytes = sum(Location(spark, path).require().size() for path in inputs)
    return max(
        min(spark.sparkContext.defaultParallelism, MAX_DEFAULT_BUCKETS),
        input_bytes // BYTES_PER_BUCKET,
    )


class SegmentedTable:
    """A segmented table with the given `schema`, empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.path = str(self.location)
        self.schema = schema

    def segments(self) -> list[Segment]:
        """Return all committed segments, oldest first."""
        return sorted(self._newest_first())

    def live_segments(self) -> list[Segment]:
        """Return the segments that make up the current table: the latest snapshot and all later segments."""
        segments = []
        for segment in self._newest_first():
            segments.append(segment)
            if segment.label == SNAPSHOT:
                break
        return segments[::-1]

    def next_number(self) -> int:
        return next((segment.number for segment in self._newest_first()), 0) + 1

    def has(self, label: str | None, lookback: int | None = None) -> bool:
        """Return whether a committed segment has `label`, checking only the last `lookback` segments if given."""
        return any(
            segment.label == label for segment in islice(self._newest_first(), lookback)
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows`, unless one of the last `SEGMENTS_PER_SHELF` segments has the same label."""
        if label is None or not self.has(label, SEGMENTS_PER_SHELF):
            self._write(rows, label or uuid.uuid4().hex)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with a snapshot of `rows`, which may be derived from this table."""
        self._write(rows, SNAPSHOT)

    def read(self) -> DataFrame:
        """Read all rows from the live segments."""
        return self._scan([segment.folder for segment in self.live_segments()])

    def _newest_first(self) -> Iterator[Segment]:
        def is_missing(group: int) -> bool:
            return not self.location.has(_segment_group_prefix(group))

        for group in reversed(
            range(
                1
                if is_missing(1)
                else bisect_left(range(MAX_SHELVES), True, 1, key=is_missing)
            )
        ):
            markers = self.location.glob(
                f"{_segment_group_prefix(group)}segment=*/{SUCCESS_MARKER}"
            )
            name_parts = (
                marker.split("/")[-2].removeprefix("segment=").split("-", 1)
                for marker in markers
            )
            yield from sorted(
                (Segment(int(number), label) for number, label in name_parts),
                reverse=True,
            )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame, label: str) -> None:
        writer = self._writer(require_columns(rows, self.schema))
        folder = Segment(self.next_number(), label).folder
        writer.mode("overwrite").options(**COMMIT_OPTIONS).parquet(
            f"{self.path}/{folder}"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write


class TermTable(SegmentedTable):
    """A segmented table optimized for lookups by term.

    Rows are hash-partitioned by term into bucket subfolders and sorted by term within each file, so a lookup
    opens one bucket per term and skips most of its row groups. The bucket of a frequent term is split across
    many tasks and files. The table type and bucket count are encoded in the name of a marker file.
    """

    KIND: ClassVar[str]
    SCHEMA: ClassVar[str]
    SORT_BY: ClassVar[Sequence[str]] = ("term",)
    BUCKET_BY: ClassVar[str] = "term"

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table."""
        super().__init__(spark, path, self.SCHEMA)
        markers = self.location.glob(f"_{self.KIND}-buckets-*")
        if not markers:
            raise FileNotFoundError(f"there is no {self.KIND} at {self.path}")
        self.buckets = int(markers[0].rsplit("-", 1)[1])

    @classmethod
    def exists(cls, spark: SparkSession, path: str) -> bool:
        return bool(Location(spark, path).glob(f"_{cls.KIND}-buckets-*"))

    @classmethod
    def open_or_create(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> Self:
        """Open the table, or create an empty one with `buckets` buckets (one per core by default)."""
        if not cls.exists(spark, path):
            location = Location(spark, path)
            if location.is_file() or location.glob("*"):
                raise FileExistsError(f"{location} is in use, but not as a {cls.KIND}")
            if buckets is None:
                buckets = estimate_bucket_count(spark)
            if buckets < 1:
                raise ValueError("a table needs at least one bucket")
            location.touch(f"_{cls.KIND}-buckets-{buckets}")
        return cls(spark, path)

    def read(self, terms: Terms = None) -> DataFrame:
        """Read the rows for at least `terms`, scanning only their buckets, or all rows if `terms` is None."""
        return prefilter_by_terms(self._read_buckets(terms), terms)

    def _read_buckets(self, terms: Terms) -> DataFrame:
        if terms is None:
            return super().read()
        if isinstance(terms, Lookup):
            buckets_df = terms.table.agg(F.collect_set(self._bucket(F.col("term"))))
        else:
            buckets_df = self.spark.sql("VALUES (0)").select(
                F.array(*(self._bucket(F.lit(term)) for term in terms))
            )
        return self._scan(self._bucket_folders(buckets_df.collect()[0][0]))

    def _bucket_folders(self, buckets: Sequence[int]) -> list[str]:
        """Return the subfolders for `buckets` in the live segments, so that scans avoid listing other buckets."""
        live_folder_to_prefix = {
            segment.folder: segment.shelf for segment in self.live_segments()
        }
        patterns = {
            f"{prefix}segment=*/bucket={bucket}"
            for prefix in live_folder_to_prefix.values()
            for bucket in buckets
        }
        folders = (
            folder for pattern in patterns for folder in self.location.glob(pattern)
        )
        return [
            folder
            for folder in folders
            if folder.rsplit("/", 1)[0] in live_folder_to_prefix
        ]

    def _bucket(self, term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(self.buckets)).cast("int")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        bucketed_df = repartition_for_write(
            rows.withColumn("bucket", self._bucket(F.expr(self.BUCKET_BY))), ["bucket"]
        )
        return bucketed_df.sortWithinPartitions(
            "bucket", *self.SORT_BY
        ).write.partitionBy("bucket")


def _segment_group_prefix(number: int) -> str:
    """Return the path prefix of a segment group. Group 0 is stored in the table's root folder."""
    return f"shelf={number}/" if number else ""
