"""Build index shards, each with all postings of a subset of files, and search one for many term sets at once.

A shard is sorted once and packed into a few blocks, so a search processes one row per block, not per posting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.settings import HOT_KEY_ROWS

# The binary columns are serialized Arrow tables. `lists`, (file_no, weight), concatenates the posting lists of `terms`,
# each sorted by file_no; `files` maps file_no to file_name. Within a shard, file_no is assigned in file name order.
BLOCK_SCHEMA = (
    "shard int, terms array<string>, lengths array<int>, lists binary, files binary"
)
SHARD_HITS_SCHEMA = "set_no bigint, file_name string, score double, hits bigint"
# Approximate number of postings per shard, as a multiple of `HOT_KEY_ROWS`.
SHARD_FACTOR = 8
# Approximate number of (term set, file) candidate pairs evaluated per batch.
PAIRS_PER_STEP = 2**19


def pack_shards(postings: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Pack (term, file_name, weight) into one `BLOCK_SCHEMA` row per shard and `bucket`, a number derived from the term.

    Each task splits its files into shards in hash order and uses a shard's first hash as its id. This bounds
    the shard size without counting the postings, and a retried task produces the same blocks.
    """
    shard_size = max(SHARD_FACTOR * HOT_KEY_ROWS.get(postings.sparkSession), 1)
    file_hash = F.hash(F.xxhash64("file_name"))
    partitioned = (
        postings.select("term", "file_name", "weight")
        .where(F.col("term").isNotNull())
        .repartition(file_hash)
    )
    bucketed = partitioned.withColumns(
        {"hash": file_hash, "bucket": F.lit(0) if bucket is None else bucket}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _split_at_file_boundaries(batches, shard_size):
            yield from _build_shard_blocks(shard)

    return bucketed.sortWithinPartitions("hash").mapInArrow(
        pack_partition, BLOCK_SCHEMA
    )


def get_term_locations(blocks: DataFrame) -> DataFrame:
    """Return (term, postings, shards): one row per term and block, with the posting list length in that block."""
    block_terms = blocks.select("shard", F.inline(F.arrays_zip("terms", "lengths")))
    return block_terms.selectExpr(
        "terms AS term", "bigint(lengths) AS postings", "array(shard) AS shards"
    )


def build_term_directory(blocks: DataFrame) -> DataFrame:
    """Aggregate `get_term_locations` into one row per term."""
    by_term = get_term_locations(blocks).repartition("term").groupBy("term")
    return by_term.agg(
        F.sum("postings").alias("postings"),
        F.expr("sort_array(collect_list(shards[0])) AS shards"),
    )


def search_shard(term_sets: pa.Table, blocks: pa.Table, limit: int) -> pa.Table:
    """Return the top `limit` hits in one shard's `BLOCK_SCHEMA` rows for each of `term_sets`, (set_no, terms, rarest).

    The result follows `SHARD_HITS_SCHEMA`. `hits` is a set's total hit count on its top row, and 0 on the others.
    """
    terms = pc.list_flatten(blocks["terms"]).combine_chunks()
    postings = _deserialize_tables(blocks["lists"])
    file_table = _deserialize_tables(blocks["files"])
    file_nos = postings["file_no"].to_numpy()
    weights = postings["weight"].to_numpy()
    row_by_file_no = np.zeros(file_nos.max() + 1, np.int64)
    row_by_file_no[file_table["file_no"].to_numpy()] = np.arange(len(file_table))
    posting_keys = (
        np.arange(len(terms), dtype=np.int64).repeat(
            pc.list_flatten(blocks["lengths"]).to_numpy()
        )
        << 32
        | file_nos
    )

    def get_base_keys(query_terms: pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(query_terms, terms).fill_null(-1).to_numpy().astype(np.int64)
            << 32
        )

    query_keys = get_base_keys(pc.list_flatten(term_sets["terms"]))
    rarest_keys = get_base_keys(term_sets["rarest"])
    set_sizes = pc.list_value_length(term_sets["terms"]).to_numpy()
    set_offsets = set_sizes.cumsum() - set_sizes
    rarest_offsets = posting_keys.searchsorted(rarest_keys)
    candidate_counts = posting_keys.searchsorted(rarest_keys + 2**32) - rarest_offsets

    def find_top_hits(batch_indices: np.ndarray) -> pa.Table:
        set_indices = batch_indices.repeat(candidate_counts[batch_indices])
        candidates = rarest_offsets[set_indices] + _positions_within_groups(set_indices)
        scores = np.zeros(len(set_indices))
        is_hit = np.ones(len(set_indices), bool)
        pending, slot = np.arange(len(set_indices)), 0
        while len(pending):
            probe_keys = (
                query_keys[set_offsets[set_indices[pending]] + slot]
                | file_nos[candidates[pending]]
            )
            positions = np.minimum(
                posting_keys.searchsorted(probe_keys), len(posting_keys) - 1
            )
            slot = slot + 1
            is_hit[pending] = posting_keys[positions] == probe_keys
            scores[pending] += weights[positions]
            pending = pending[
                is_hit[pending] & (slot < set_sizes[set_indices[pending]])
            ]
        hit_indices = np.flatnonzero(is_hit)
        # Ties break by file name: the sort is stable, and each set's candidates are already in name order.
        hit_indices = hit_indices[
            np.lexsort((-scores[hit_indices], set_indices[hit_indices]))
        ]
        ranks = _positions_within_groups(set_indices[hit_indices])
        hit_counts = np.where(
            ranks == 0,
            np.bincount(set_indices[hit_indices])[set_indices[hit_indices]],
            0,
        )
        top_indices = hit_indices[ranks < limit]
        set_nos = term_sets["set_no"].take(set_indices[top_indices])
        file_names = file_table["file_name"].take(
            row_by_file_no[file_nos[candidates[top_indices]]]
        )
        return pa.table(
            {
                "set_no": set_nos,
                "file_name": file_names,
                "score": scores[top_indices],
                "hits": hit_counts[ranks < limit],
            }
        )

    split_points = (
        np.flatnonzero(np.diff(candidate_counts.cumsum() // PAIRS_PER_STEP)) + 1
    )
    return pa.concat_tables(
        map(find_top_hits, np.split(np.arange(len(term_sets)), split_points))
    )


def _split_at_file_boundaries(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.Table]:
    """Split rows sorted by `hash` into tables of `shard_size` rows, extending each to keep equal hashes together."""
    pending_batches = []
    for batch in batches:
        buffered = pa.Table.from_batches([*pending_batches, batch])
        while (
            len(buffered) > shard_size
            and buffered["hash"][shard_size - 1] != buffered["hash"][-1]
        ):
            hashes = buffered["hash"].to_numpy()
            end = hashes.searchsorted(hashes[shard_size - 1], "right")
            yield buffered.slice(0, end)
            buffered = buffered.slice(end)
        pending_batches = buffered.to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _build_shard_blocks(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    shard = shard.combine_chunks()
    buckets = shard["bucket"].to_numpy()
    term_nos = _ranks(shard["term"])
    file_nos = _ranks(shard["file_name"])
    order = (term_nos.astype(np.int64) << 32 | file_nos).argsort()
    order = order[buckets[order].argsort(kind="stable")]
    for rows in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        term_offsets = np.flatnonzero(np.diff(term_nos[rows], prepend=0))
        row_by_file_no = np.full(file_nos.max() + 1, -1)
        row_by_file_no[file_nos[rows]] = rows
        block_file_nos = np.flatnonzero(row_by_file_no >= 0).astype(np.int32)
        block = {
            "shard": shard["hash"].chunk(0)[:1],
            "terms": pa.ListArray.from_arrays(
                [0, len(term_offsets)],
                shard["term"].take(rows[term_offsets]).combine_chunks(),
            ),
            "lengths": pa.array(
                [np.diff(term_offsets, append=len(rows)).astype(np.int32)]
            ),
            "lists": _serialize_columns(
                file_no=file_nos[rows], weight=shard["weight"].take(rows)
            ),
            "files": _serialize_columns(
                file_no=block_file_nos,
                file_name=shard["file_name"].take(row_by_file_no[block_file_nos]),
            ),
        }
        yield pa.record_batch(block)


def _serialize_columns(**columns: np.ndarray | pa.ChunkedArray) -> pa.Array:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return pa.array([sink.getvalue().to_pybytes()])


def _deserialize_tables(tables: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(table.as_buffer()).read_all() for table in tables
    ).combine_chunks()


def _ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return 1-based dense ranks, e.g. `[b, a, b]` gives `[2, 1, 2]`. Only the distinct values are sorted."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int32)[encoded.indices.to_numpy()]
    )


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position among equal keys, e.g. `[a, a, b]` gives `[0, 1, 0]`."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)
