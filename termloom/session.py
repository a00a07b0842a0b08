"""Spark session setup tuned for this library. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Tokenization expands the data, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative jobs checkpoint at every step, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse plans, whose compiled code the default 100-entry cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state retains every id seen, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    title: str = "termloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding the defaults in `SETTINGS`."""
    return (
        SparkSession.builder.appName(title)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def job_title(spark: SparkSession, title: str) -> Iterator[None]:
    """Set the description of Spark jobs started inside the block, so that they can be found in the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(title)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
