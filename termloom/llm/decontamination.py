"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002), tolerant of word substitutions.

Words are lower-cased runs of letters and digits, so matching ignores case, spacing and punctuation. A document
overlaps an item if some alignment of `WINDOW` consecutive words has at most `SUBSTITUTIONS` mismatches.

A seed is a hash of the words at the 1 positions of a mask. For any pattern of substitutions, some placement of some
mask avoids them all, so joining on seeds has no false negatives. Each seed includes its context words, which are enough
to verify the joined rows. A fixed-size Bloom filter drops non-matching corpus seeds before they leave their tasks.
"""

from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bind_once
from termloom.llm.batches import sizes_to_offsets, lists_from_offsets, map_arrow_batches
from termloom.llm.documents import row_key, exclude_by_keys, text_or_empty
from termloom.llm.words import (
    WORD_CLASSES,
    replace_unicode_punctuation,
    split_words,
    window_hashes,
)
from termloom.operators.joins import Lookup
from termloom.scratch import stage_table

WINDOW, SUBSTITUTIONS = 16, 3
MASKS = ("1110111", "110010000111")
# Shorter items, such as "yes" or "all of the above", occur in any corpus and are not evidence of contamination.
MIN_ITEM_WORDS = 8
FILTER_BITS = 2**27

# Word offsets, relative to a seed's first word, that cover every window that can contain the seed.
AROUND = np.arange(min(map(len, MASKS)) - WINDOW, WINDOW)
SEEDS = "n_words bigint, seeds array<struct<seed bigint, at bigint, around array<int>>>"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Return (doc_id, item_id, first_word, last_word, equal_words) for each overlapping document and item.

    first_word and last_word are 0-based document positions spanning all verified windows. equal_words is the match
    count of the best window. Duplicate rows in either table yield one row. An item shorter than `WINDOW` must match
    as a whole, with as many substitutions as `words_needed` allows. Null items and items under `MIN_ITEM_WORDS` words
    never match. Setting `filter_bits` too low for a large benchmark slows the job but doesn't affect results.
    """
    overlaps = _compute_overlaps(docs, benchmark, filter_bits)
    return overlaps.select(
        "row_key.doc_id", "item_id", "first_word", "last_word", "equal_words"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, overlap_words) per row; overlap_words is the longest overlap's span.

    Null or empty text is never flagged, and an empty benchmark flags nothing.
    """
    max_span = F.max(F.col("last_word") - F.col("first_word") + 1).alias(
        "overlap_words"
    )
    overlap_stats = (
        _compute_overlaps(docs, benchmark, filter_bits)
        .groupBy("row_key")
        .agg(F.count("*").alias("n_items"), max_span)
    )
    joined = (
        Lookup(overlap_stats, "row_key")
        .join(docs.select(row_key()), "left", salt_by=None)
        .fillna(0)
    )
    return joined.select(
        "row_key.doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "overlap_words",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Return the rows that overlap no benchmark item, with all columns unchanged.

    Item ids aren't needed here, so a prompt shared by thousands of items is deduplicated and verified once.
    """
    benchmark_texts = benchmark.select(F.lit(0).alias("item_id"), "text")
    return exclude_by_keys(docs, _compute_overlaps(docs, benchmark_texts, filter_bits))


@cache
def words_needed(length: int) -> int:
    """Return a window's required match count: `length` minus the most substitutions that `MASKS` always tolerate."""
    placements = [
        int(mask, 2) << shift
        for mask in MASKS
        for shift in range(length - len(mask) + 1)
    ]

    def is_hit_guaranteed(substitutions: int) -> bool:
        patterns = (
            sum(1 << pos for pos in positions)
            for positions in combinations(range(length), substitutions)
        )
        return all(
            any(not placement & pattern for placement in placements)
            for pattern in patterns
        )

    return length - max(filter(is_hit_guaranteed, range(SUBSTITUTIONS + 1)))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, filter_bits: int
) -> DataFrame:
    if filter_bits.bit_count() != 1 or not 64 <= filter_bits <= 2**32:
        raise ValueError("filter_bits must be a power of two from 64 to 2**32")
    item_seeds = Lookup(_item_seeds(benchmark), "seed")
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds.table, filter_bits)
    )
    candidate_seeds = _extract_seeds(
        lambda seeds: _probe_bloom_filter(bloom.value, seeds)
    )["seeds"]
    probes = docs.select(row_key(), candidate_seeds.alias("seeds")).select(
        "row_key", F.inline("seeds")
    )
    # Salting skewed seeds (from widely copied items) counts the probes, so stage them to avoid rehashing the corpus.
    hits = item_seeds.join(
        probes if item_seeds.is_small else stage_table(probes), salt_by="row_key"
    )
    # A failed check yields an empty array, so inline drops the row without Catalyst repeating the check in a filter.
    verified = F.filter(
        F.array(_best_window()), lambda window: window["equal_words"] >= F.col("needed")
    )
    windows = hits.select(
        "row_key",
        "item_id",
        (F.col("at") + int(AROUND[0])).alias("origin"),
        F.inline(verified),
    )
    return windows.groupBy("row_key", "item_id").agg(
        F.min(F.col("origin") + F.col("first")).alias("first_word"),
        F.max(F.col("origin") + F.col("last")).alias("last_word"),
        F.max("equal_words").alias("equal_words"),
    )


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        "item_id", _extract_seeds(lambda seeds: np.arange(len(seeds))).alias("found")
    )
    thresholds = F.lit(
        [words_needed(length) for length in range(MIN_ITEM_WORDS, WINDOW + 1)]
    )
    threshold = F.get(
        thresholds,
        (F.least("found.n_words", F.lit(WINDOW)) - MIN_ITEM_WORDS).cast("int"),
    )
    seeds = items.select(
        "item_id", threshold.alias("needed"), F.inline("found.seeds")
    ).where(F.col("needed").isNotNull())
    return seeds.select(
        "seed", "item_id", "needed", F.col("around").alias("item_around")
    ).distinct()


def _extract_seeds(select_indices: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a `SEEDS` struct per text. `select_indices` takes an array of seeds and returns the indices to keep."""

    def extract_batch(texts: pa.Array) -> list:
        words = split_words(replace_unicode_punctuation(texts), WORD_CLASSES)
        word_hashes = words._replace(
            vocabulary=pc.utf8_lower(words.vocabulary)
        ).hashes()
        seeds, positions = [], []
        for mask_index, mask in enumerate(MASKS):
            starts = words.windows(len(mask))
            seed_hashes = (
                window_hashes(
                    word_hashes, starts, [i for i, bit in enumerate(mask) if bit == "1"]
                )
                + mask_index
            )
            selected = select_indices(seed_hashes)
            seeds.append(seed_hashes[selected].view(np.int64))
            positions.append(starts[selected])
        order = np.argsort(np.concatenate(positions))
        seeds = np.concatenate(seeds)[order]
        positions = np.concatenate(positions)[order]
        text_ids = words.bounds.searchsorted(positions, "right") - 1
        context_pos = positions[:, None] + AROUND
        out_of_bounds = (context_pos < words.bounds[text_ids, None]) | (
            context_pos >= words.bounds[text_ids + 1, None]
        )
        context = pa.array(
            word_hashes[np.where(out_of_bounds, 0, context_pos)]
            .astype(np.int32)
            .ravel(),
            mask=out_of_bounds.ravel(),
        )
        fields = [
            seeds,
            positions - words.bounds[text_ids],
            lists_from_offsets(context, len(AROUND) * np.arange(len(positions) + 1)),
        ]
        seed_structs = pa.StructArray.from_arrays(fields, ["seed", "at", "around"])
        return [
            np.diff(words.bounds),
            lists_from_offsets(
                seed_structs,
                sizes_to_offsets(np.bincount(text_ids, minlength=len(texts))),
            ),
        ]

    return map_arrow_batches(text_or_empty(), SEEDS, extract_batch)


def _best_window() -> Column:
    """Return the top match count among a hit's windows, and the first and last match position in the best ones."""
    match_bits = [
        F.when(F.col("around")[i] == F.col("item_around")[i], 1 << i).otherwise(0)
        for i in range(len(AROUND))
    ]
    window_masks = F.lit(
        [(2**WINDOW - 1) << shift for shift in range(len(AROUND) - WINDOW + 1)]
    )

    def summarize_windows(windows: Column) -> Column:
        max_matches = F.array_max(F.transform(windows, F.bit_count))
        best_windows = bind_once(
            max_matches,
            lambda count: F.filter(
                windows, lambda window: F.bit_count(window) == count
            ),
        )
        combined_bits = F.aggregate(
            best_windows, F.lit(0), lambda acc, window: acc.bitwiseOR(window)
        )
        return bind_once(
            combined_bits,
            lambda matches: F.struct(
                max_matches.alias("equal_words"),
                (F.length(F.bin(matches.bitwiseAND(-matches))) - 1).alias("first"),
                (F.length(F.bin(matches)) - 1).alias("last"),
            ),
        )

    return bind_once(
        bind_once(
            sum(match_bits),
            lambda matches: F.transform(
                window_masks, lambda mask: mask.bitwiseAND(matches)
            ),
        ),
        summarize_windows,
    )


def _build_bloom_filter(seeds: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter with one bit per 32-bit half of each seed. Collects at most `n_bits` / 64 rows."""
    halves = F.array(F.col("seed"), F.shiftrightunsigned("seed", 32))
    positions = seeds.select(F.explode(halves).alias("half")).select(
        F.col("half").bitwiseAND(n_bits - 1).alias("place")
    )
    bitmask = F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("ones")
    nonzero_words = (
        positions.groupBy(F.shiftright("place", 6).alias("word")).agg(bitmask).toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def find_hits(hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & (8 * len(bloom) - 1)
        return np.flatnonzero(
            bloom[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
        )

    candidates = find_hits(seeds)
    return candidates[find_hits(seeds[candidates] >> 32)]
