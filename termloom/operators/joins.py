"""Skew-aware joins for data in which one term accounts for a large share of the rows.

Spark's size estimates are far too low after text has been exploded into terms, and its own skew handling
doesn't apply when one side is an aggregate. Every join in the library therefore sets an explicit strategy: `Lookup`
where one side may be small or a key may be hot, `merge_join` where both are large and the keys are evenly distributed.
"""

import copy
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from termloom.scratch import materialize, materialize_with_metric
from termloom.settings import BROADCAST_BYTES, HOT_KEY_ROWS

HOT_KEYS_PER_TASK = 4
# Bloom filter sizing: table bytes per 64-bit word, and the minimum number of words.
BYTES_PER_FILTER_WORD = 256
LEAST_FILTER_WORDS = 4096


class Lookup:
    """A reusable lookup table for joining to larger DataFrames on the join keys `on`.

    The table is materialized once and its size estimated. It is broadcast if smaller than the `BROADCAST_BYTES` setting.
    Otherwise both sides are shuffled, and hot keys are salted to distribute their rows across tasks.
    """

    def __init__(self, table: DataFrame, on: str | Sequence[str]):
        self.on = [on] if isinstance(on, str) else list(on)
        self.table, self.size = materialize_with_metric(
            table, _estimate_table_bytes(table)
        )
        self.is_small = self.size < BROADCAST_BYTES.get(table.sparkSession)

    def by(self, *on: str) -> "Lookup":
        """Return a copy with different join keys, reusing the materialized table and its size estimate."""
        rekeyed = copy.copy(self)
        rekeyed.on = list(on)
        return rekeyed

    def where(self, condition: Column) -> "Lookup":
        """Return a filtered copy, keeping the original size estimate as an upper bound."""
        filtered = copy.copy(self)
        filtered.table = self.table.where(condition)
        return filtered

    def split(self, count_col: str) -> tuple["Lookup", "Lookup"]:
        """Split the table into a small lookup of the most frequent keys and a lookup of the rest.

        `count_col` holds the row count for each key. The first lookup is broadcast both to join its rows and to
        anti-join the others, so it is capped at a quarter of `BROADCAST_BYTES`.
        """
        count_bucket = F.length(F.bin(count_col))
        remaining_bytes = BROADCAST_BYTES.get(self.table.sparkSession) // 4
        cutoff = 0
        for bucket, bucket_bytes in sorted(
            self.table.groupBy(count_bucket)
            .agg(_estimate_table_bytes(self.table))
            .collect(),
            reverse=True,
        ):
            if (remaining_bytes := remaining_bytes - bucket_bytes) < 0:
                cutoff = bucket
                break
        frequent = self.where(count_bucket > cutoff)
        frequent.is_small = True
        return frequent, self.where(count_bucket <= cutoff)

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        salt_by: str | None = "file_name",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table; `how` is inner, left, left_semi or left_anti.

        `salt_by` is a column of `df` that varies within a key, or None if no key can be hot.
        `key_counts` holds the join keys and an approximate row `count` for each. It saves a pass
        over `df` when the caller has a cheaper source for the counts.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        if salt_by is None:
            return merge_join(df, self.table, self.on, how)
        counts = df.groupBy(*self.on).count() if key_counts is None else key_counts
        hot_keys = F.broadcast(self._hot_keys(counts))
        num_salts = F.coalesce("_salts", F.lit(1))
        salted = df.join(hot_keys, self.on, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
        )
        replicated = self.table.join(hot_keys, self.on, "left")
        replicated = replicated.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
        )
        return merge_join(
            salted.drop("_salts"), replicated.drop("_salts"), [*self.on, "_salt"], how
        ).drop("_salt")

    def screen(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to rows that may match the lookup table, without shuffling it.

        If the table is too large to broadcast, a Bloom filter is broadcast instead. All matching rows are kept,
        possibly along with a few false positives.
        """
        if self.is_small:
            return self.join(df, "left_semi")
        num_words = min(
            self.size // BYTES_PER_FILTER_WORD,
            BROADCAST_BYTES.get(df.sparkSession) // 16,
        )
        word_index = F.pmod(
            F.xxhash64(*self.on), F.lit(max(num_words, LEAST_FILTER_WORDS))
        )
        hash_bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(F.lit(seed), *self.on)
            )
            for seed in range(3)
        )
        bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
        bloom_filter = self.table.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def _hot_keys(self, key_counts: DataFrame) -> DataFrame:
        """Return the keys that produce the most join output, with the number of salt values for each.

        The result is capped at `HOT_KEYS_PER_TASK` keys per task. Any key beyond the cap produces less than
        1 / `HOT_KEYS_PER_TASK` of an average task's output, so it needs no salting.
        """
        num_partitions = _shuffle_partition_count(key_counts)
        lookup_counts = self.table.groupBy(*self.on).agg(
            F.count("*").alias("_partners")
        )
        output_rows = F.col("count").cast("double") * F.coalesce("_partners", F.lit(1))
        num_salts = F.least(
            F.ceil(output_rows / HOT_KEY_ROWS.get(key_counts.sparkSession)),
            "count",
            F.lit(num_partitions),
        )
        hot_keys = merge_join(key_counts, lookup_counts, self.on, "left").where(
            num_salts > 1
        )
        top_hot_keys = hot_keys.orderBy(output_rows.desc()).limit(
            HOT_KEYS_PER_TASK * num_partitions
        )
        return materialize(top_hot_keys.select(*self.on, num_salts.alias("_salts")))


def merge_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames. Use when both grow with the data and no join key is hot."""
    return left.join(right.hint("merge"), on if isinstance(on, str) else list(on), how)


def repartition_for_compute(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Use all shuffle partitions for small but compute-heavy data, which adaptive execution would coalesce by size."""
    return df.repartition(_shuffle_partition_count(df), *partition_cols)


def _shuffle_partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_table_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the table's size in bytes."""
    return F.sum(
        sum(
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's row format."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = slot_bytes * F.array_size(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        payload_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return slot_bytes
    return slot_bytes + F.coalesce(payload_bytes, F.lit(0))
