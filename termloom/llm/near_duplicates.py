"""Near-duplicate detection and removal using an exact Jaccard similarity self-join on word shingles.

Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its distinct n-grams of
`width` words, or a single shingle of all its words if it is shorter. Shingles are compared by their 64-bit hashes.

The R-trees in `set_join` find the similar pairs (links). Three exact reductions are applied first, in order:

1. Prune documents with too many unique shingles to have a link. Sampling a fixed hash range identifies most of them.
2. Deduplicate identical texts into a single set.
3. Replace shingles that occur in only one set with a count. Sets that become identical, such as one form letter
   sent to a million recipients, are merged into a single node.
"""

import math
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from termloom.llm.batches import (
    sizes_to_offsets,
    pack_buckets,
    unpack_bucket,
    lists_from_offsets,
    map_arrow_batches,
    offsets_to_group_ids,
    run_starts,
    iter_slices,
)
from termloom.llm.count_tree import is_similar
from termloom.llm.documents import (
    select_one_per_key,
    row_key,
    exclude_by_keys,
    text_or_empty,
)
from termloom.llm.set_join import PAGE_SETS, min_overlap, cluster_similar_sets
from termloom.llm.words import (
    NON_WHITESPACE_CLASSES,
    combine_hashes,
    split_words,
    window_hashes,
)
from termloom.operators.joins import Lookup, merge_join
from termloom.scratch import materialize, stage_table

# Fraction of the hash range sampled in step 1, as a multiple of the unique-shingle fraction that rules out a link.
PROOF_MARGIN = 1.5
# Step 1 partitions the shingles of this many slices at a time, into buckets that each cover this many bytes of text.
SLICES_PER_DEAL, BUCKET_BYTES = 8, 2**22
# Target number of shingles per bucket in step 3.
BUCKET_SHINGLES = 2**19


def jaccard_components(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    page_sets: int = PAGE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least `percent`. component_id is the
    minimum doc_id in the row's connected component, and is null only if every id in it is null. n_links counts the
    other rows linked to this one, including identical texts and duplicate rows. Null or wordless texts have no links.

    If `count_links` is False, n_links is omitted and the same components are found without comparing the members of
    a large component with each other.
    """
    singletons, clustered = _cluster_documents(
        docs, percent, width, page_sets, count_links
    )
    singleton_rows = singletons.select(
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component_id"),
        F.lit(0).alias("n_links"),
    )
    component_id = F.col("leader.doc_id").alias("component_id")
    components = clustered.select(
        "row_key.doc_id", "n_shingles", component_id, "n_links"
    ).unionByName(singleton_rows)
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, page_sets: int = PAGE_SETS
) -> DataFrame:
    """Return the row with the lowest doc_id (nulls last) from each component of `jaccard_components`, unchanged."""
    linked = _cluster_documents(docs, percent, width, page_sets, count_links=False)[
        1
    ].where(F.col("n_links") > 0)
    representatives = linked.select(F.col("leader").alias("row_key")).distinct()
    return exclude_by_keys(docs, linked).union(
        select_one_per_key(docs, representatives)
    )


def shingle_set(width: int, fraction: float = 1.0) -> Column:
    """Return (n_shingles, shingles): the text's shingle set size and its hashes in the first `fraction` of the range."""
    return map_arrow_batches(
        text_or_empty(),
        "n_shingles bigint, shingles array<bigint>",
        lambda texts: _hash_shingles(texts, width, fraction),
    )


def _hash_shingles(
    texts: pa.Array, width: int, fraction: float
) -> tuple[list[int], pa.ListArray]:
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))
    words = split_words(pc.ascii_lower(texts), NON_WHITESPACE_CLASSES)
    hashes = words.hashes()
    window_starts = words.windows(width)
    shingles_by_text = np.split(
        window_hashes(hashes, window_starts, range(width)),
        window_starts.searchsorted(words.bounds[1:-1]),
    )
    sizes, samples = [], []
    for shingles, (start, end) in zip(
        shingles_by_text, pairwise(words.bounds.tolist())
    ):
        shingles = (
            combine_hashes(*hashes[start:end, None])
            if 0 < end - start < width
            else np.sort(shingles)
        )
        shingles = shingles[run_starts(shingles)]
        sizes.append(len(shingles))
        samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
    return sizes, lists_from_offsets(
        np.concatenate(samples).view(np.int64),
        sizes_to_offsets([len(sample) for sample in samples]),
    )


def _cluster_documents(
    docs: DataFrame, percent: int, width: int, page_sets: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return pruned singletons as (doc_id, n_shingles) and all other rows as (row_key, n_shingles, n_links, leader)."""
    if not 0 < percent <= 100 or min(width, page_sets) < 1:
        raise ValueError("percent must be 1 to 100, and width and page_sets positive")
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    singletons = Lookup(stage_table(_find_singletons(docs, percent, width)), "doc_id")
    text_key = F.unhex(F.sha2("text", 256)).alias("text_key")
    candidates = stage_table(
        singletons.join(docs, "left_anti", salt_by=None).select(
            row_key(), text_key, "text"
        )
    )
    distinct_texts = candidates.groupBy("text_key", "text").agg(
        F.count("*").alias("copies")
    )
    sets = distinct_texts.select("text_key", "copies", shingle_set(width).alias("set"))
    sets = stage_table(
        sets.select(
            F.monotonically_increasing_id().alias("set_no"),
            "text_key",
            "copies",
            "set.*",
        )
    )

    cluster_lookup = Lookup(
        _cluster_sets(sets, percent, page_sets, count_links), "text_key"
    )
    key_counts = sets.select("text_key", F.col("copies").alias("count"))
    clustered = materialize(
        cluster_lookup.join(
            candidates.drop("text"), salt_by="row_key", key_counts=key_counts
        )
    )
    min_row_key = F.min(F.struct(F.col("row_key.doc_id").isNull(), "row_key"))[
        "row_key"
    ].alias("leader")
    representatives = Lookup(
        clustered.where(F.col("n_links") > 0).groupBy("cluster").agg(min_row_key),
        "cluster",
    )
    labeled = representatives.join(clustered, "left", salt_by="row_key")
    return singletons.table, labeled.select(
        "row_key",
        "n_shingles",
        "n_links",
        F.coalesce("leader", "row_key").alias("leader"),
    )


def _find_singletons(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Find documents with too many unique shingles to have a near duplicate.

    Every document samples the same hash range, so a shingle seen once in the sample is unique in the corpus.
    """
    docs = docs.withColumn("id", F.xxhash64("doc_id"))
    unique_counts = _count_unique_shingles(
        docs.select("id", "text"), width, PROOF_MARGIN * (100 - percent) / 100
    )
    singletons = unique_counts.where(
        F.col("n_shingles") - F.col("own") < min_overlap(F.col("n_shingles"), percent)
    )
    id_counts = docs.groupBy("id").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("doc_id")
    )
    return merge_join(
        singletons, id_counts.where("rows = 1 AND doc_id IS NOT NULL"), "id"
    ).select("doc_id", "n_shingles")


def _count_unique_shingles(docs: DataFrame, width: int, fraction: float) -> DataFrame:
    """Return (id, n_shingles, own), where `own` counts shingles unique to the row in the first `fraction` of the hash range.

    Data is shuffled by shingle hash and then by id, both times packed into arrays, since one row per shingle would cost
    several times the actual computation. A size of 0 marks a shared shingle, so a common shingle is shuffled only once
    per batch of slices.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = math.ceil(text_bytes * min(fraction, 1) / BUCKET_BYTES) or 1

    def iter_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            offset = 0
            for texts in iter_slices(batch["text"]):
                ids = batch["id"].slice(offset, len(texts)).to_numpy()
                offset = offset + len(texts)
                sizes, sets = _hash_shingles(texts, width, fraction)
                counts = sets.value_lengths().to_numpy()
                yield sets.values.to_numpy(), ids.repeat(counts), np.array(
                    sizes, np.int32
                ).repeat(counts)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slices in batched(iter_shingles(batches), SLICES_PER_DEAL):
            shingles, ids, sizes = _deduplicate_shingles(
                *map(np.concatenate, zip(*slices))
            )
            yield from pack_buckets(
                n_buckets, shingles=shingles, ids=ids, sizes=sizes
            ).to_batches()

    def count_unique(bucket: pa.Table) -> pa.Table:
        _, ids, sizes = _deduplicate_shingles(*unpack_bucket(bucket))
        ids, first_indices, counts = np.unique(
            ids[sizes > 0], return_index=True, return_counts=True
        )
        return pack_buckets(
            n_buckets,
            ids=ids,
            sizes=sizes[sizes > 0][first_indices],
            own=counts.astype(np.int32),
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        grouped = pa.table(unpack_bucket(bucket), ["id", "size", "own"]).group_by(
            "id", use_threads=False
        )
        totals = grouped.aggregate([("size", "min"), ("own", "sum")])
        return pa.table(
            {
                "id": totals["id"],
                "n_shingles": totals["size_min"].cast("int64"),
                "own": totals["own_sum"],
            }
        )

    common_fields = "ids array<bigint>, sizes array<int>"
    shingles = docs.mapInArrow(
        partition_shingles, f"bucket bigint, shingles array<bigint>, {common_fields}"
    )
    partial_counts = shingles.groupBy("bucket").applyInArrow(
        count_unique, f"bucket bigint, {common_fields}, own array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "id bigint, n_shingles bigint, own bigint"
    )


def _deduplicate_shingles(
    shingles: np.ndarray, ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep one entry per shingle, in input order, setting its size to 0 if the shingle had duplicates."""
    order = shingles.argsort()
    starts = run_starts(shingles[order])
    counts = np.zeros(len(order), np.int32)
    counts[order[starts]] = np.diff(starts, append=len(order))
    keep_mask = counts > 0
    return shingles[keep_mask], ids[keep_mask], (sizes * (counts == 1))[keep_mask]


def _build_candidate_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets with enough shared shingles to have a link, with those shingles (rarest first) and a `twin_key`.

    Sets are hash-partitioned into bounded groups. Each group emits partial shingle counts and receives the global
    counts of its shared shingles, so a very frequent shingle is shuffled only once per group.
    """
    n_buckets = math.ceil(
        (sets.agg(F.sum("n_shingles")).first()[0] or 1) / BUCKET_SHINGLES
    )

    def count_shingles(group: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            pc.list_flatten(group["shingles"]).to_numpy(), return_counts=True
        )
        group_ids = np.full(len(shingles), group["group"][0].as_py(), np.int32)
        return pack_buckets(
            n_buckets, shingles=shingles, askers=group_ids, counts=counts
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        shingles, group_ids, counts = unpack_bucket(bucket)
        codes = pc.dictionary_encode(pa.array(shingles)).indices.to_numpy()
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
        return pack_buckets(
            n_buckets,
            askers=group_ids[totals > 1],
            shingles=shingles[totals > 1],
            totals=totals[totals > 1],
        )

    def select_shared_shingles(group: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles, totals = unpack_bucket(shared_counts)
        by_frequency = shingles[np.lexsort((shingles, totals))]
        group_shingles = group["shingles"].combine_chunks()
        ranks = (
            pc.index_in(group_shingles.flatten(), pa.array(by_frequency))
            .fill_null(-1)
            .to_numpy()
        )
        set_indices = offsets_to_group_ids(
            sizes_to_offsets(group_shingles.value_lengths().to_numpy())
        )[ranks >= 0]
        sorted_shingles = by_frequency[
            np.sort(set_indices << 32 | ranks[ranks >= 0]).astype(np.uint32)
        ]
        shared_shingles = lists_from_offsets(
            sorted_shingles,
            sizes_to_offsets(np.bincount(set_indices, minlength=len(group))),
        )
        columns = {
            "set_no": group["set_no"],
            "copies": group["copies"],
            "size": group["n_shingles"],
            "core": shared_shingles,
        }
        return pa.table(columns).filter(pc.field("size") > 0)

    def group_sets(*columns: str) -> GroupedData:
        return sets.select(
            F.pmod(F.xxhash64("set_no"), F.lit(n_buckets)).alias("group"), *columns
        ).groupBy("group")

    partial_counts = group_sets("shingles").applyInArrow(
        count_shingles,
        "bucket bigint, shingles array<bigint>, askers array<int>, counts array<bigint>",
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts,
        "bucket bigint, askers array<int>, shingles array<bigint>, totals array<bigint>",
    )
    cogrouped = group_sets("set_no", "copies", "n_shingles", "shingles").cogroup(
        global_counts.drop("askers").groupBy("bucket")
    )
    reduced_sets = cogrouped.applyInArrow(
        select_shared_shingles,
        "set_no bigint, copies bigint, size bigint, core array<bigint>",
    )
    fingerprint = F.unhex(
        F.sha2(F.concat_ws(" ", "size", F.col("core").cast("string")), 256)
    )
    return reduced_sets.where(
        F.size("core") >= min_overlap(F.col("size"), percent)
    ).withColumn("twin_key", fingerprint)


def _cluster_sets(
    sets: DataFrame, percent: int, page_sets: int, count_links: bool
) -> DataFrame:
    """Return (text_key, n_shingles, n_links, cluster) for every distinct text."""
    candidates = stage_table(_build_candidate_sets(sets, percent))
    nodes = candidates.groupBy("twin_key", "size", "core").agg(
        F.min("set_no").alias("node"), F.sum("copies").alias("rows")
    )
    members_are_similar = is_similar(
        F.size("core").cast("long"), F.col("size"), F.col("size"), percent
    )
    nodes = stage_table(nodes.withColumn("twins_link", members_are_similar))
    clustered_nodes = merge_join(
        nodes.drop("size", "core"),
        cluster_similar_sets(nodes, percent, page_sets, count_links),
        "node",
        "left",
    )
    members = Lookup(clustered_nodes, "twin_key").join(
        candidates.select("set_no", "twin_key"), salt_by="set_no"
    )

    intra_node_links = (
        F.when(F.col("twins_link"), F.col("rows")).otherwise(F.col("copies")) - 1
    )
    n_links = F.when(
        F.col("n_shingles") > 0, intra_node_links + F.coalesce("linked_rows", F.lit(0))
    ).otherwise(0)
    fallback_node = (
        F.when(F.col("twins_link"), F.col("node"))
        .otherwise(F.col("set_no"))
        .alias("node")
    )
    cluster = F.coalesce(
        "cluster", F.struct(F.lit(None).cast("long").alias("component"), fallback_node)
    )
    joined = merge_join(sets.drop("shingles"), members, "set_no", "left")
    return joined.select(
        "text_key", "n_shingles", n_links.alias("n_links"), cluster.alias("cluster")
    )
