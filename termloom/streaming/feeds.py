"""Feeds: streaming sources that read Parquet files arriving in a directory and pass micro-batches to a job.

Spark retries uncommitted batches, so each batch has a label that jobs use when writing to segmented tables.
The tables skip labels they already contain, which makes writes idempotent: no row is lost or duplicated.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.scratch import scratch_copy
from termloom.sources.outputs import write_table
from termloom.sources.tables import TABLES, ensure_parallelism


@dataclass(frozen=True)
class Feed:
    """A streaming source directory and the checkpoint location of the job that reads it.

    With a trigger `interval`, such as '1 minute', the job keeps running. Otherwise it processes the available
    data and stops; the next run resumes from the checkpoint.
    """

    path: str
    progress: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the schema registered for `table_name` in `TABLES`."""
        reader = spark.readStream.schema(TABLES[table_name].schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark ignores a file that is a week older than the newest one, which would lose late data.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler(df, label)` for each micro-batch of a stream read from this feed."""
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # A batch must be computed exactly once for Spark to commit its state. Reading a copy back in the
            # caller's session gives a regular DataFrame that the job can reuse, with adaptive query execution.
            with scratch_copy(batch_df, spark) as materialized_df:
                batch_handler(
                    ensure_parallelism(materialized_df), f"{query_id}-{batch_id}"
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.progress
        )
        return writer.trigger(**trigger).start()


def replay(df: DataFrame, base_dir: str, num_batches: int = 3) -> Feed:
    """Create a feed under `base_dir` that replays `df` unchanged in `num_batches` batches, to backfill a job."""
    files_per_batch = max(1, math.ceil(df.rdd.getNumPartitions() / num_batches))
    write_table(df.repartition(num_batches * files_per_batch), f"{base_dir}/feed")
    return Feed(f"{base_dir}/feed", f"{base_dir}/progress", files_per_batch)
