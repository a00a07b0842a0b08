"""Read a (file_name, body) corpus from a folder of text files or a table, and write one to a folder."""

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.joins import repartition_for_compute
from termloom.scratch import materialize_with_metric
from termloom.sources.filesystem import Location
from termloom.sources.tables import TableSpec, is_parquet, read_parquet

CORPUS_TABLE = TableSpec("file_name string, body string", ["file_name"])
MAX_NAME_BYTES = 255
BATCH_BYTES = 8 * 2**20


def as_corpus(source_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Convert a table of unique ids and texts to a corpus. Ids keep their type, which preserves their sort order."""
    return source_df.select(
        F.col(id_column).alias("file_name"), F.col(text_column).alias("body")
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus at `path`, either a Parquet table with file_name and body or a folder of text files."""
    if is_parquet(spark, path):
        return read_parquet(spark, path, CORPUS_TABLE)
    return read_corpus_folder(spark, path).select("file_name", "body")


def read_corpus_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return (file_name, body, n_bytes) for every non-empty, non-hidden file under `path`.

    file_name is the path relative to the folder. Files are read as raw bytes, so their content is preserved
    regardless of extension; only invalid UTF-8 bytes are replaced.

    Executors use PyArrow to list the folders breadth-first and to read the files. Spark's built-in file source
    would hold the entire listing on the driver and skip some valid file names.
    """
    folder = Location(spark, path).require()
    if folder.is_file():
        raise NotADirectoryError(f"{folder} is not a folder")
    uri = folder.arrow_uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with filesystem.open_input_stream(root + name, compression=None) as stream:
                buffer.append({"file_name": name[1:], "content": stream.read()})
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    files_df = repartition_for_compute(_list_files(spark, uri), "name").mapInArrow(
        read_files, "file_name string, content binary"
    )
    body = F.make_valid_utf8(F.col("content").cast("string")).alias("body")
    return files_df.select(
        "file_name", body, F.octet_length("content").cast("long").alias("n_bytes")
    )


def write_corpus_folder(corpus_df: DataFrame, path: str) -> None:
    """Write one UTF-8 file per row from the executors, skipping rows with an invalid file name.

    Each file is written to a temporary path and renamed when complete, so task retries and reruns are idempotent.
    Spark can't set output file names, so the files are written with PyArrow, which needs access to the file system.
    """
    folder = Location(corpus_df.sparkSession, path)
    folder.make_folder()
    uri = folder.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"].to_pylist()
            ):
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body or b"")
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    name = F.col("file_name")
    is_valid_name = (
        name.rlike(r"\A[^/:\x00]+\z")
        & (F.octet_length(name) <= MAX_NAME_BYTES)
        & ~name.isin(".", "..")
    )
    files_df = corpus_df.where(is_valid_name).select(
        "file_name", F.col("body").cast("binary")
    )
    files_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List non-empty, non-hidden files recursively, as a `name` column of relative paths with a leading slash."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        for parent in (name for batch in batches for name in batch["name"].to_pylist()):
            children = [
                {"name": f"{parent}/{child.base_name}", "is_folder": not child.is_file}
                for child in filesystem.get_file_info(
                    pyarrow.fs.FileSelector(root + parent)
                )
                if (child.size or child.type == pyarrow.fs.FileType.Directory)
                and child.base_name[0] not in "_."
            ]
            if children:
                yield pa.RecordBatch.from_pylist(children)

    folders_df = spark.range(0, 1, 1, 1).select(F.lit("").alias("name"))
    file_dfs = []
    while True:
        listing_df = folders_df.mapInArrow(
            list_folders, "name string, is_folder boolean"
        )
        entries_df, subfolder_count = materialize_with_metric(
            listing_df, F.count_if("is_folder")
        )
        file_dfs.append(entries_df.where(~F.col("is_folder")).select("name"))
        if not subfolder_count:
            return reduce(DataFrame.union, file_dfs)
        folders_df = repartition_for_compute(entries_df.where("is_folder"), "name")
