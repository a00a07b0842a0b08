"""Jobs that bulk-load index directories, or a table of index lines, into the keyed stores."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.index_lines import (
    validate_lines,
    deduplicate_lines,
    parse_lines,
    malformed_lines,
)
from termloom.operators.joins import merge_join
from termloom.scratch import materialize
from termloom.sources.outputs import validate_paths
from termloom.sources.segments import SegmentedTable, estimate_bucket_count
from termloom.sources.stores import CellStore, RowStore, Store
from termloom.sources.text_folders import normalize_paths, read_index_lines


def load_rows(
    spark: SparkSession,
    index: str | Sequence[str],
    store: str,
    buckets: int | None = None,
) -> RowStore:
    """Upsert an index into a new or existing row store. Each line overwrites its term's df and its files' tf."""
    return _load_store(spark, RowStore, index, store, buckets)


def load_cells(
    spark: SparkSession,
    index: str | Sequence[str],
    store: str,
    buckets: int | None = None,
) -> CellStore:
    """Upsert an index into a new or existing cell store. Cells are versioned by load timestamp; the latest wins."""
    return _load_store(spark, CellStore, index, store, buckets)


def load_lines(
    lines: DataFrame, stores: Sequence[Store], label: str | None = None
) -> None:
    """Validate lines once, quarantine malformed ones, then deduplicate and upsert the rest in one write per store."""
    validated = materialize(validate_lines(lines))
    for store in stores:
        store.quarantine.append(malformed_lines(validated), label)
        store.upsert_rows(
            parse_lines(deduplicate_lines(validated)).withColumnRenamed(
                "load_ts", "ts"
            ),
            label,
        )


def _load_store[S: Store](
    spark: SparkSession,
    store_cls: type[S],
    index: str | Sequence[str],
    path: str,
    buckets: int | None,
) -> S:
    validate_paths(spark, normalize_paths(index), [path])
    lines = read_index_lines(spark, index)
    store = store_cls.open_or_create(
        spark,
        path,
        (
            estimate_bucket_count(spark, normalize_paths(index))
            if buckets is None
            else buckets
        ),
    )
    load_lines(lines, [store])
    return store


class CommitLog:
    """Durable log of the loads committed to a store, kept alongside its cells.

    Each batch of loads is logged first, then written to the store under the same label. A log entry is
    committed only once the store has that label, so the entry and its cells become visible atomically.
    """

    SCHEMA = "load_ts bigint, attempt int, lines_read bigint, lines_malformed bigint, cells_written bigint, label string"

    def __init__(self, store: CellStore):
        self.store = store
        self.records = SegmentedTable(store.spark, f"{store.path}/ledger", self.SCHEMA)

    def start_attempt(self) -> int:
        """Record the start of an attempt and return its number. Attempts count even if they commit nothing."""
        attempt = len(self.records.location.glob("_attempt-*")) + 1
        self.records.location.touch(f"_attempt-{attempt}")
        return attempt

    def finished(self) -> DataFrame:
        labels = [segment.label for segment in self.store.segments()]
        return self.records.read().where(F.col("label").isin(labels)).drop("label")

    def report(self) -> DataFrame:
        """Return each committed load with `cells_current`, the number of its cells not yet overwritten."""
        latest_writes = (
            self.store.read()
            .groupBy("term", "col_family", "qualifier")
            .agg(F.max("ts").alias("load_ts"))
        )
        current_counts = latest_writes.groupBy("load_ts").agg(
            F.count("*").alias("cells_current")
        )
        return merge_join(self.finished(), current_counts, "load_ts", "left").fillna(
            0, "cells_current"
        )

    def apply(self, lines: DataFrame, attempt: int) -> None:
        """Atomically commit a batch of loads to the store."""
        label = uuid.uuid4().hex
        validated = materialize(validate_lines(lines))
        malformed = malformed_lines(validated)
        rows = materialize(parse_lines(deduplicate_lines(validated)))
        cell_count = F.size("entries") + 1
        counts = (
            lines.select("load_ts", F.lit(1).alias("lines_read"))
            .unionByName(
                malformed.select("load_ts", F.lit(1).alias("lines_malformed")),
                allowMissingColumns=True,
            )
            .unionByName(
                rows.select("load_ts", cell_count.alias("cells_written")),
                allowMissingColumns=True,
            )
        )
        metrics = (
            counts.fillna(0)
            .groupBy("load_ts")
            .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        )
        self.records.append(
            metrics.withColumns({"attempt": F.lit(attempt), "label": F.lit(label)}),
            label,
        )
        self.store.quarantine.append(malformed, label)
        self.store.upsert_rows(rows.withColumnRenamed("load_ts", "ts"), label)


def resume_load(
    spark: SparkSession,
    index: str | Sequence[str],
    store: str,
    stop_after: int | None = None,
    loads_per_write: int = 64,
) -> CommitLog:
    """Apply each load missing from a cell store's commit log exactly once, oldest first.

    An interruption loses at most the current batch of `loads_per_write` loads. `stop_after` limits the number
    of loads committed in this attempt, so that it fits a maintenance window.
    """
    validate_paths(spark, normalize_paths(index), [store])
    lines = read_index_lines(spark, index)
    commit_log = CommitLog(CellStore.open_or_create(spark, store))
    attempt = commit_log.start_attempt()
    pending = materialize(
        merge_join(
            lines.select("load_ts").distinct(),
            commit_log.finished(),
            "load_ts",
            "left_anti",
        )
    )
    total = pending.count() if stop_after is None else min(stop_after, pending.count())
    for offset in range(0, total, loads_per_write):
        batch = [
            row.load_ts
            for row in pending.orderBy("load_ts").take(
                min(loads_per_write, total - offset)
            )
        ]
        commit_log.apply(lines.where(F.col("load_ts").isin(batch)), attempt)
        pending = materialize(pending.where(F.col("load_ts") > batch[-1]))
    return commit_log
