"""Approximate statistics from mergeable sketches. Tasks shuffle small sketches instead of rows, regardless of skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import terms_of
from termloom.operators.joins import Lookup
from termloom.operators.saved_searches import MISSING_FACET_VALUE
from termloom.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Sketches are merged in this many groups first, so that no task has to merge one from every input split.
MERGE_GROUPS = 64
# Six bits per term, with an average of three terms per 64-bit word, give a false positive rate of 0.2%.
FILTER_BITS_PER_TERM = 6
FILTER_TERMS_PER_WORD = 3


def estimate_vocabulary_sizes(corpus: DataFrame) -> DataFrame:
    """Return (row_kind, origin, files, occurrences, distinct_terms) per origin and overall, using HyperLogLog."""
    origin = F.coalesce("origin", F.lit(MISSING_FACET_VALUE)).alias("origin")
    occurrences = corpus.select(
        origin, F.posexplode_outer(terms_of("body")).alias("position", "term")
    )
    origin_stats = materialize(
        occurrences.groupBy("origin").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("files"),
            F.count("term").alias("occurrences"),
            F.hll_sketch_agg("term", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("files", "occurrences")
    )
    overall_stats = origin_stats.agg(
        F.lit("all").alias("origin"),
        *totals,
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    combined = origin_stats.select(F.lit("origin").alias("row_kind"), "*").union(
        overall_stats.select(F.lit("all"), "*")
    )
    return combined.withColumn("distinct_terms", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def find_frequent_terms(
    writes: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Return (term, estimated_rows, total_rows) for all terms with at least `min_share` of the rows.

    No term below `min_share - max_error` is returned. Each group of input splits builds a frequent-items sketch
    and reports its top terms. The sketch error and the error from omitting a term from that list are each at
    most a quarter of `max_error` times the group's row count.
    """
    top_terms = F.expr(
        f"approx_top_k(term, {math.ceil(4 / max_error)}, {math.ceil(12 / max_error)})"
    )
    groups = writes.groupBy(F.spark_partition_id() % MERGE_GROUPS)
    groups = materialize(
        groups.agg(top_terms.alias("leading"), F.count("*").alias("rows"))
    )
    total_rows = groups.agg(F.sum("rows")).first()[0] or 0
    terms = groups.select(F.inline("leading").alias("term", "count")).groupBy("term")
    terms = terms.agg(
        F.sum("count").alias("estimated_rows"),
        F.lit(total_rows).cast("long").alias("total_rows"),
    )
    return terms.where(
        F.col("estimated_rows") >= (min_share - max_error / 2) * total_rows
    )


def estimate_weight_quantiles(
    postings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return (load_ts, pct, postings, weight): per-load percentiles with relative rank error at most 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        "weight", [pct / 100 for pct in percentiles], accuracy
    )
    load_stats = postings.groupBy("load_ts").agg(
        F.count("*").alias("postings"), quantiles.alias("weight")
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "weight")
    )
    return load_stats.select("load_ts", "postings", percentile_rows).select(
        "load_ts", "pct", "postings", "weight"
    )


def build_bloom_filters(load_terms: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of each load's terms, with one (load_ts, words, word_no, bits) row per word.

    All bits of a term fall in one word, and all filters have the same number of words, so probing them is
    an equi-join and no filter has to fit in one task. Words with no bits set are omitted.
    """
    hashes = materialize(
        load_terms.select("load_ts", F.xxhash64("term").alias("hash")).distinct()
    )
    max_terms = hashes.groupBy("load_ts").count().agg(F.max("count")).first()[0] or 1
    with_num_words = hashes.withColumn(
        "words", F.lit(math.ceil(max_terms / FILTER_TERMS_PER_WORD)).cast("long")
    )
    return (
        _with_filter_bits(with_num_words)
        .groupBy("load_ts", "words", "word_no")
        .agg(F.bit_or("mask").alias("bits"))
    )


def route_terms(terms: DataFrame, filters: DataFrame) -> DataFrame:
    """Return (term, load_ts) for each load whose Bloom filter may contain the term. There are no false negatives."""
    num_words = filters.agg(F.max("words")).first()[0] or 1
    probes = _with_filter_bits(
        terms.select(
            "term", F.xxhash64("term").alias("hash"), F.lit(num_words).alias("words")
        )
    )
    joined = Lookup(probes.select("term", "word_no", "mask"), "word_no").join(
        filters, salt_by="load_ts"
    )
    return joined.where(
        F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
    ).select("term", "load_ts")


def _with_filter_bits(hashes: DataFrame) -> DataFrame:
    def make_bit_mask(seed: int) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.pmod(F.hash("hash", F.lit(seed)), F.lit(64)),
        )

    mask = reduce(
        lambda acc, seed: acc.bitwiseOR(make_bit_mask(seed)),
        range(1, FILTER_BITS_PER_TERM),
        make_bit_mask(0),
    )
    return hashes.withColumns({"word_no": F.pmod("hash", "words"), "mask": mask})
