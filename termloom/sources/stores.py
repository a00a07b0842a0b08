"""The two term-keyed stores, implemented as merge-on-read Parquet tables of writes.

Load cost therefore scales with the size of the load, not the store; `compact` drops superseded writes.
The reader functions below also accept a plain Parquet table of writes, such as a database dump.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.shards import BLOCK_SCHEMA, pack_shards, build_term_directory
from termloom.operators.store_content import (
    CELL_COLUMNS,
    CELL_KEY,
    StoreContent,
    Terms,
    build_cell_store_content,
    get_latest_cells,
    prefilter_by_terms,
    build_row_store_content,
    convert_rows_to_cells,
)
from termloom.sources.filesystem import Location
from termloom.sources.segments import SegmentedTable, TermTable
from termloom.sources.tables import TABLES, require_columns, ensure_parallelism

ENTRIES_PER_ROW = 10_000


class Store(TermTable):
    """Base class for stores that ingest index lines and quarantine the malformed ones."""

    @property
    def quarantine(self) -> SegmentedTable:
        return SegmentedTable(
            self.spark,
            f"{self.path}/quarantine",
            "load_ts bigint, raw_line string, reason string",
        )

    def upsert(
        self, writes: DataFrame, label: str | None = None, overrides: bool = True
    ) -> None:
        """Append writes as a new revision. If `overrides` is False, the revision is null and arrival order is ignored."""
        revision = self.next_number() if overrides else None
        self.append(writes.withColumn("revision", F.lit(revision).cast("int")), label)

    def upsert_rows(
        self, rows: DataFrame, label: str | None = None, overrides: bool = True
    ) -> None:
        """Convert (term, ts, df, entries) rows to the store's write format and upsert them."""
        self.upsert(self._as_writes(rows), label, overrides)

    def replace(self, rows: DataFrame) -> None:
        if "revision" not in rows.columns:
            rows = rows.withColumn("revision", F.lit(None).cast("int"))
        super().replace(rows)

    def _as_writes(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class CellStore(Store):
    """Timestamped cells. The latest ts wins, so late data never overwrites newer data; ties go to the later load."""

    KIND = "cell-store"
    SCHEMA = f"{TABLES['term_cells'].schema}, revision int"
    SORT_BY = CELL_KEY

    def compact(self) -> None:
        self.replace(get_latest_cells(self.read()))

    def _as_writes(self, rows: DataFrame) -> DataFrame:
        return convert_rows_to_cells(rows)


class RowStore(Store):
    """A df and tf entries per term. The latest load wins regardless of ts. Long posting lists span multiple rows."""

    KIND = "row-store"
    SCHEMA = f"{TABLES['term_rows'].schema}, revision int"

    def compact(self) -> None:
        content = build_row_store_content(self.read())
        # Chunk entries within each partition to avoid collecting a term's entire posting list in one task.
        sorted_entries = content.entries.sortWithinPartitions("term", "ts", "file_name")
        sorted_entries = sorted_entries.withColumn(
            "place", F.monotonically_increasing_id()
        )
        chunks = sorted_entries.groupBy(
            "term", "ts", F.expr(f"place div {ENTRIES_PER_ROW}")
        )
        chunks = chunks.agg(
            F.collect_list(F.struct("file_name", "tf")).alias("entries")
        )
        self.replace(
            chunks.select("term", "ts", "entries").unionByName(
                content.dfs, allowMissingColumns=True
            )
        )

    def _as_writes(self, rows: DataFrame) -> DataFrame:
        chunk_starts = F.sequence(
            F.lit(1),
            F.greatest(F.array_size("entries"), F.lit(1)),
            F.lit(ENTRIES_PER_ROW),
        )
        chunks = F.transform(
            chunk_starts, lambda start: F.slice("entries", start, ENTRIES_PER_ROW)
        )
        return rows.select("term", "ts", "df", F.explode(chunks).alias("entries"))


class PositionalIndex(TermTable):
    """The positions of each term in each file."""

    KIND = "positional-index"
    SCHEMA = "term string, file_name string, tf bigint, positions array<int>"
    SORT_BY = ("term", "file_name")


class PhraseIndex(TermTable):
    """Postings for collocations, with each phrase stored as a single term."""

    KIND = "phrase-index"
    SCHEMA = "term string, file_name string, tf bigint, df bigint, weight double, lift double"
    SORT_BY = ("term", "file_name")


class TermDirectory(TermTable):
    """The length of each term's posting list and the shards it spans."""

    KIND = "term-directory"
    SCHEMA = "term string, postings bigint, shards array<int>"


class WeightedPostings(TermTable):
    """A snapshot of a store's postings, merged, weighted and sharded in advance for repeated searches.

    Each row is a block: one shard's posting lists for the terms in one bucket.
    """

    KIND = "weighted-postings"
    SCHEMA = BLOCK_SCHEMA
    SORT_BY = ("shard",)
    BUCKET_BY = "terms[0]"

    @property
    def directory(self) -> TermDirectory:
        return TermDirectory.open_or_create(
            self.spark, f"{self.path}/directory", self.buckets
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the given (term, file_name, weight) postings."""
        super().replace(pack_shards(rows, self._bucket(F.col("term"))))
        self.directory.replace(build_term_directory(self.read()))

    def read(self, terms: Terms = None) -> DataFrame:
        """Read the blocks in the buckets for `terms`, or all blocks if `terms` is None."""
        return self._read_buckets(terms)


def read_cell_writes(
    spark: SparkSession, path: str, terms: Sequence[str] | None = None
) -> DataFrame:
    """Read a cell store's writes, optionally filtered by `terms`."""
    return _read_writes(spark, path, terms, CellStore, "term_cells")


def read_row_writes(
    spark: SparkSession, path: str, terms: Sequence[str] | None = None
) -> DataFrame:
    """Read a row store's writes, optionally filtered by `terms`."""
    return _read_writes(spark, path, terms, RowStore, "term_rows")


def read_cells(
    spark: SparkSession,
    path: str,
    terms: Sequence[str] | None = None,
    column_families: Sequence[str] | None = None,
) -> DataFrame:
    """Read a cell store's latest cells in a single scan, pruned by `terms` and `column_families` if given."""
    writes = read_cell_writes(spark, path, terms)
    if column_families is not None:
        writes = writes.where(F.col("col_family").isin(list(column_families)))
    return get_latest_cells(writes).select(*CELL_COLUMNS)


def read_store(spark: SparkSession, path: str, terms: Terms = None) -> StoreContent:
    """Read the content of a cell or row store. The result covers `terms` but may include other terms."""
    if CellStore.exists(spark, path):
        return build_cell_store_content(CellStore(spark, path).read(terms), terms)
    if RowStore.exists(spark, path):
        return build_row_store_content(RowStore(spark, path).read(terms), terms)
    scan_df = spark.read.parquet(str(Location(spark, path).require()))
    if "entries" in scan_df.columns:
        return build_row_store_content(
            _read_plain_table_writes(scan_df, "term_rows", terms), terms
        )
    return build_cell_store_content(
        _read_plain_table_writes(scan_df, "term_cells", terms), terms
    )


def _read_writes(
    spark: SparkSession,
    path: str,
    terms: Sequence[str] | None,
    store_cls: type[Store],
    table_name: str,
) -> DataFrame:
    if store_cls.exists(spark, path):
        return store_cls(spark, path).read(terms)
    return _read_plain_table_writes(
        spark.read.parquet(str(Location(spark, path).require())), table_name, terms
    )


def _read_plain_table_writes(
    scan_df: DataFrame, table_name: str, terms: Terms
) -> DataFrame:
    """Read writes from a plain table. An explicit term list selects too few rows to justify repartitioning."""
    writes = prefilter_by_terms(
        require_columns(scan_df, TABLES[table_name].schema), terms
    )
    return (
        writes
        if isinstance(terms, Sequence)
        else ensure_parallelism(scan_df, TABLES[table_name].spread_by, writes)
    )
