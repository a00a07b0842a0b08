"""Store a corpus as one stream of token ids, ordered by doc_id and split across byte-plane files (see `plane_file`).

    folder/ids/<name>.tok   written by the tasks, with file names unique to each task attempt
    folder/manifest         a Parquet table: file_no, file, first_token, n_tokens, n_docs, n_bytes

The manifest is written last, and readers ignore files it does not list. A lost executor or an aborted run can
therefore leave orphaned files, but never missing or duplicate documents.
"""

import json
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termloom.llm.batches import (
    SLICE_BYTES,
    WorkerCache,
    sizes_to_offsets,
    lists_from_offsets,
    run_starts,
    iter_slices,
    strings_from_buffers,
)
from termloom.llm.documents import text_or_empty
from termloom.llm.plane_file import DOCUMENT_DTYPE, ID_DTYPE, PlaneReader, PlaneWriter
from termloom.llm.pretokens import (
    BYTE_TO_UNICODE,
    ids_by_pieces,
    is_single_word,
    read_vocabulary,
    uses_gpt2_pretokenizer,
)
from termloom.operators.joins import repartition_for_compute
from termloom.sources.filesystem import Location
from termloom.sources.outputs import write_table

WRITE_RESULT_SCHEMA = "task bigint, place bigint, file string, n_tokens bigint, n_docs bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    chunk_tokens: int = 2**16,
    file_tokens: int = 2**28,
) -> DataFrame:
    """Encode each text with a tokenizer.json, append `end_id`, write the token ids and return the manifest.

    Rows are sorted by doc_id, nulls first, with ties broken by text hash. A null or empty text produces only
    `end_id`. Files roll over at a document boundary after reaching `file_tokens`. Texts are shuffled before
    encoding so that Spark's sampling pass for range partitioning does not trigger tokenization.
    """
    if min(chunk_tokens, file_tokens) < 1:
        raise ValueError("chunks and files must hold at least one id")
    spark = docs.sparkSession
    tokenizer_json = read_vocabulary(tokenizer_path)
    memo = (
        WorkerCache(spark, pa.large_binary())
        if uses_gpt2_pretokenizer(json.loads(tokenizer_json))
        else None
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    output_dir = Location(spark, f"{folder}/ids")
    output_dir.make_folder()
    uri = output_dir.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded_slices = _encode_batches(
            batches, _build_library_encoder(tokenizer_broadcast.value, memo), end_id
        )
        for file_index, first_slice in enumerate(encoded_slices):
            name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.tok"
            with filesystem.open_output_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                writer = PlaneWriter(stream, chunk_tokens)
                for documents, ids in chain([first_slice], encoded_slices):
                    writer.add(documents, ids)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
                stats = {
                    "n_tokens": writer.n_tokens,
                    "n_docs": writer.n_docs,
                    "n_bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "place": file_index, "file": name, **stats}]
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    files = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_files, WRITE_RESULT_SCHEMA)
    )
    # An unpartitioned window is safe here: at one row per file, even a petabyte yields only a few million rows.
    file_window = Window.orderBy("task", "place")
    first_token = F.sum("n_tokens").over(file_window) - F.col("n_tokens")
    file_no = F.row_number().over(file_window).alias("file_no")
    manifest = files.select(
        file_no,
        "file",
        first_token.alias("first_token"),
        "n_tokens",
        "n_docs",
        "n_bytes",
    )
    return write_table(manifest, f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each stored document, where `start` is its global token offset.

    `ids` is an array of int or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
    """
    uri = Location(spark, f"{folder}/ids").require().arrow_uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as stream:
                yield from _read_document_batches(
                    PlaneReader(stream), entry["first_token"], packed
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return repartition_for_compute(manifest).mapInArrow(read_files, schema)


def _build_library_encoder(
    tokenizer_json: str, memo: WorkerCache | None
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts with the `tokenizers` library.

    When it is safe to do so, each distinct pre-token is encoded once and plain words go directly to the model.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode_pretoken(pretoken: str) -> bytes:
        if is_single_word(pretoken):
            ids = [
                token.id
                for token in model.tokenize(
                    pretoken.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]
        else:
            ids = tokenizer.encode(pretoken, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    return (
        partial(ids_by_pieces, encode=partial(map, encode_pretoken), memo=memo)
        if memo
        else encode_texts
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            slice_doc_ids = doc_ids[: len(texts)]
            doc_ids = doc_ids[len(texts) :]
            ids = encode(texts)
            sizes = ids.value_lengths().to_numpy()
            fields = [
                slice_doc_ids.fill_null(0).to_numpy(),
                slice_doc_ids.is_valid().to_numpy(zero_copy_only=False),
                sizes + 1,
            ]
            terminated_ids = np.insert(
                ids.flatten().to_numpy().astype(ID_DTYPE), np.cumsum(sizes), end_id
            )
            yield np.rec.fromarrays(fields, DOCUMENT_DTYPE), terminated_ids


def _read_document_batches(
    reader: PlaneReader, first_token: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    starts = sizes_to_offsets(reader.documents["n_tokens"])
    for first, end in pairwise(
        [*run_starts(starts[:-1] // SLICE_BYTES), len(reader.documents)]
    ):
        documents = reader.documents[first:end]
        flat_ids = reader.read(starts[first], starts[end])
        offsets = starts[first : end + 1] - starts[first]
        if packed:
            ids = strings_from_buffers(
                flat_ids, (ID_DTYPE.itemsize * offsets).astype(np.int32), pa.binary()
            )
        else:
            ids = lists_from_offsets(flat_ids.astype(np.int32), offsets)
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        columns = [doc_ids, first_token + starts[first:end], np.diff(offsets), ids]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
