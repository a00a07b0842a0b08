"""Shards of bounded size by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard is all rows whose hash starts with certain bits. It is split on the next bit only while it is over the
limit, so when the corpus grows, rows never move between existing shards. Everything here is built-in expressions.

A bucket is numbered as in a binary heap: a 1 followed by its bits. The root is 1, and bucket b splits into 2b and
2b + 1. A row's address is its bucket at the greatest depth, and a shift to the right gives any bucket above it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.documents import text_or_empty
from termloom.operators.joins import Lookup
from termloom.scratch import materialize
from termloom.sources.outputs import write_table

SHARD_BYTES = 64 * 2**20
MAX_DEPTH = 62
# The directory starts this many bits deeper than even shards would need, and grows by as many where that is too few.
SPARE_BITS = 6


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """`docs` with the columns n_bytes (of the text, in UTF-8), shard, depth and shard_bytes added or replaced.

    Every shard has at most `max_bytes` of text, unless no bit can split it: a single longer text, or repeats of one
    doc_id with one text, get a shard of their own. A null text has 0 bytes, and a null id is hashed like any other.
    Sources, languages and copies play no part in the hash, so they can't skew the shards.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    address = (
        F.shiftrightunsigned(F.xxhash64("doc_id", text_or_empty()), 64 - MAX_DEPTH)
        + 2**MAX_DEPTH
    ).alias("address")
    docs = docs.drop("n_bytes", "shard", "depth", "shard_bytes")
    rows = docs.select(
        F.struct("*").alias("row"), n_bytes, address, F.lit(None).alias("home")
    )
    for depth, level in _build_shard_directory(
        materialize(rows.select("address", "n_bytes")), max_bytes
    ):
        found = level.join(
            rows.withColumn("cell", _bucket_at(depth)), "left", salt_by=None
        )
        rows = found.select(
            "row", "n_bytes", "address", F.coalesce("home", "target").alias("home")
        )
    return rows.select("row.*", "n_bytes", "home.*")


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard of `assign_shards` as one Parquet file in `folder`/shard=N. Returns the rows as read back."""
    return write_table(
        assign_shards(docs, max_bytes).repartition("shard"),
        folder,
        ["shard"],
        arranged=True,
    )


def _build_shard_directory(
    sizes: DataFrame, max_bytes: int
) -> list[tuple[int, Lookup]]:
    """Levels of (cell, target), each with its depth. A cell without a target is refined by the next level.

    Only cells that hold rows are listed. There is one level unless some texts are about as large as a shard.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    top = 0
    depth = math.ceil(math.log2(max(total / max_bytes, 1)))
    levels = []
    while True:
        depth = min(depth + SPARE_BITS, MAX_DEPTH)
        level = Lookup(_resolve_cells(sizes, top, depth, max_bytes), "cell")
        levels.append((depth, level))
        if level.table.where(F.col("target").isNull()).isEmpty():
            return levels
        found = level.join(sizes.withColumn("cell", _bucket_at(depth)), salt_by=None)
        sizes = materialize(
            found.where(F.col("target").isNull()).select("address", "n_bytes")
        )
        top = depth + 1


def _resolve_cells(sizes: DataFrame, top: int, depth: int, max_bytes: int) -> DataFrame:
    """Each bucket at `depth`, with the shallowest bucket above it, from depth `top` on, that needs no split."""
    totals = [
        F.sum("n_bytes").alias("n_bytes"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    placed = sizes.withColumns(
        {
            "cell": _bucket_at(depth),
            "least": F.col("address"),
            "greatest": F.col("address"),
        }
    )
    above = [
        F.struct(
            F.shiftright("cell", depth - level).alias("shard"),
            F.lit(level).alias("depth"),
        )
        for level in range(top, depth + 1)
    ]
    paths = placed.groupBy("cell").agg(*totals).select("*", F.inline(F.array(*above)))
    buckets = paths.groupBy("shard").agg(*totals)
    whole = buckets.where(
        (F.col("n_bytes") <= max_bytes) | (F.col("least") == F.col("greatest"))
    )
    options = Lookup(
        whole.select("shard", F.col("n_bytes").alias("shard_bytes")), "shard"
    ).join(paths, "left", "cell")
    option = F.when(
        F.col("shard_bytes").isNotNull(), F.struct("shard", "depth", "shard_bytes")
    )
    return options.groupBy("cell").agg(F.min(option).alias("target"))


def _bucket_at(depth: int) -> Column:
    return F.shiftright("address", MAX_DEPTH - depth)
