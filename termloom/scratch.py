"""Persist intermediate results to the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_ESTIMATED_BYTES = 2**128


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`, or else the context's current checkpoint directory.

    If neither is set, a local session falls back to a temporary folder; any other session raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="termloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/termloom-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


@contextmanager
def scratch_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of `rows` bound to the session `spark`, and delete it on exit."""
    path = new_scratch_path(spark)
    rows.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint so that repeated reads do not recompute it.

    A checkpoint inherits Spark's size estimate, and a join multiplies the estimates of its inputs. In a loop the
    estimate soon has millions of digits and stalls the planner, so it is discarded above `MAX_ESTIMATED_BYTES`.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    if get_estimated_bytes(checkpointed_df) <= MAX_ESTIMATED_BYTES:
        return checkpointed_df
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def get_estimated_bytes(checkpointed_df: DataFrame) -> int:
    """Return the planner's size estimate for a checkpoint, in bytes."""
    return checkpointed_df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def materialize_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, int]:
    """Return `materialize(rows)` and the value of `agg_expr`, observed during the write to avoid an extra job."""
    observed_df = rows.observe("measured", agg_expr.cast("long"))
    checkpointed_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("measured")
    # Spark reports no metrics for a plan it finds to be empty, so verify a missing or zero value on the checkpoint.
    return (
        checkpointed_df,
        (metrics.isDefined() and metrics.get().get(0))
        or checkpointed_df.agg(agg_expr).first()[0]
        or 0,
    )


def stage_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but stage a large intermediate result as Parquet so that readers can prune columns.

    Spark removes the step's shuffle files as soon as the write completes, so a long chain of staged steps only
    needs enough local disk for its largest shuffle.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup(spark):
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
