"""Test shard assignment against a reference implementation that recursively splits the same hashes."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termloom.llm import queries
from termloom.llm.sharding import assign_shards, write_shards
from tests.helpers import make_df, get_executed_plan, rows
from tests.llm.samples import DOCS_SCHEMA, collect_by_id, documents, read_table_rows


def split_recursively(records, max_bytes, shard=1, depth=0):
    total_bytes = sum(size for _, size, _ in records)
    if total_bytes <= max_bytes or len({row_hash for *_, row_hash in records}) == 1:
        return [
            (doc_id, size, shard, depth, total_bytes) for doc_id, size, _ in records
        ]
    buckets = [
        [record for record in records if record[2] >> (63 - depth) & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit in (0, 1)
        for row in split_recursively(
            buckets[bit], max_bytes, 2 * shard + bit, depth + 1
        )
    ]


@pytest.mark.parametrize("limit", [1, 700, 20_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    rng = random.Random(0)
    input_rows = [
        (doc_id, "é" * int(rng.paretovariate(1.2) * 10)) for doc_id in range(1500)
    ]
    input_rows += [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, "long " * 300_000),
        *[(7, "repeated row")] * 100,
    ]
    docs = make_df(spark, DOCS_SCHEMA, input_rows)
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", F.octet_length(text), F.xxhash64("doc_id", text))
    expected = split_recursively(hashed.collect(), limit)
    assert Counter(rows(assign_shards(docs, limit).drop("text"))) == Counter(expected)


def test_builds_deep_hash_directory_without_broadcasts(spark_at_scale):
    docs = documents(spark_at_scale, ["x" * 1000, *["y"] * 300])
    actual = collect_by_id(assign_shards(docs, 1000))
    assert (
        max(row.shard_bytes for row in actual.values()) == 1000 and actual[0].depth > 7
    )


def test_appending_rows_splits_shards_without_rebalancing(spark):
    texts = ["some text"] * 900
    before, after = (
        collect_by_id(assign_shards(documents(spark, texts[:count]), 500))
        for count in (600, 900)
    )
    assert all(
        after[i].shard >> (after[i].depth - row.depth) == row.shard
        for i, row in before.items()
    )
    assert any(after[i].depth > row.depth for i, row in before.items())


def test_writes_one_file_per_shard_without_python_udfs(spark, tmp_path):
    docs = documents(spark, ["some text"] * 200).withColumn("shard", F.lit("stale"))
    written = write_shards(docs, str(tmp_path), 300)
    assert rows(written) == rows(assign_shards(docs, 300))
    partition_dirs = sorted(path.parent.name for path in tmp_path.glob("*/*.parquet"))
    assert partition_dirs == sorted({f"shard={row.shard}" for row in written.collect()})
    assert not any(
        keyword in get_executed_plan(assign_shards(docs, 300))
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_shards_query_assigns_every_document(spark, small_dir):
    sizes = sorted(
        (row["doc_id"], len(row["text"].encode()))
        for row in read_table_rows(small_dir, "documents")
    )
    assert rows(queries.document_shards(spark, small_dir), "doc_id", "n_bytes") == sizes
