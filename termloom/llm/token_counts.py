"""Exact token counts for a byte-level BPE tokenizer.json, by rank-synchronous merging of ragged arrays.

All uncached pre-tokens in a batch of texts are concatenated into one array. At each step, every pre-token merges its
own lowest-ranked pair, so a step takes a few vectorized operations regardless of the number of pre-tokens. Token id
sequences are never assembled.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    map_arrow_batches,
    offsets_to_group_ids,
    run_starts,
    sum_by_group,
)
from termloom.llm.documents import text_or_empty
from termloom.llm.pretokens import (
    BYTE_TO_UNICODE,
    PairRanks,
    PreTokenizer,
    split_pieces,
    read_vocabulary,
    uses_gpt2_pretokenizer,
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 512
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit) for every row; a null or empty text has 0 bytes and 0 tokens.

    No tokens are added, and there is no truncation or padding. A literal special token in a text counts as one token.
    """
    counter = TokenCounter(json.loads(read_vocabulary(tokenizer_path)))
    cache = WorkerCache(docs.sparkSession, pa.int64())

    def count_batch(texts: pa.Array) -> list:
        pieces, offsets = split_pieces(texts)
        return [sum_by_group(cache.apply(counter.count, pieces).to_numpy(), offsets)]

    n_tokens = map_arrow_batches(text_or_empty(), "n_tokens bigint", count_batch)[
        "n_tokens"
    ]
    counts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


class TokenCounter:
    """Counts tokens using the merge rules of a parsed tokenizer.json, stored as sorted arrays."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            model.get("type") != "BPE"
            or any(map(model.get, unsupported_options))
            or not uses_gpt2_pretokenizer(tokenizer)
        ):
            raise ValueError("token counts need a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).T
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[self._merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "token counts need each merge to be listed after those that make its parts"
            )
        self._ranks = PairRanks(
            left, right, np.arange(len(merges)), max(len(rank_by_token), len(merges))
        )
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE])
        special_tokens = sorted(
            (token["content"] for token in tokenizer.get("added_tokens") or []),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pre_tokens = PreTokenizer()

    def count(self, pieces: list[str]) -> list[int]:
        """Return the number of tokens in each piece of text."""
        pre_tokens, offsets, special_counts = [], [0], []
        for piece in pieces:
            segments = self._specials.split(piece)
            for segment in segments:
                pre_tokens += self._pre_tokens(segment)
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        return (
            sum_by_group(self.survivors(pre_tokens), np.array(offsets)) + special_counts
        ).tolist()

    def survivors(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all possible merges."""
        counts = np.array([len(pre_token) for pre_token in pre_tokens], np.int64)
        symbols = self._byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        group_ids = offsets_to_group_ids(sizes_to_offsets(counts))
        ranks = self._pair_ranks(symbols, group_ids, np.arange(len(symbols)))
        while len(symbols):
            group_starts = run_starts(group_ids)
            group_sizes = np.diff(group_starts, append=len(group_ids))
            counts[group_ids[group_starts]] = group_sizes
            min_ranks = np.repeat(np.minimum.reduceat(ranks, group_starts), group_sizes)
            keep_mask = min_ranks != self._ranks.none
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_positions] = True
            symbols = symbols[keep_mask]
            group_ids = group_ids[keep_mask]
            ranks = ranks[keep_mask]
            new_positions = np.flatnonzero(is_new[keep_mask])
            stale_positions = np.concatenate(
                [new_positions, np.maximum(new_positions - 1, 0)]
            )
            ranks[stale_positions] = self._pair_ranks(
                symbols, group_ids, stale_positions
            )
        return counts

    def _pair_ranks(
        self, symbols: np.ndarray, group_ids: np.ndarray, left_positions: np.ndarray
    ) -> np.ndarray:
        right_positions = np.minimum(left_positions + 1, len(symbols) - 1)
        is_adjacent = (group_ids[left_positions] == group_ids[right_positions]) & (
            left_positions < right_positions
        )
        return self._ranks(
            symbols[left_positions],
            np.where(is_adjacent, symbols[right_positions], self._ranks.none),
        )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, from the left: in `aaa`, only the first two symbols merge."""
    starts = run_starts(positions - np.arange(len(positions)))
    return positions[
        (
            positions
            - np.repeat(positions[starts], np.diff(starts, append=len(positions)))
        )
        % 2
        == 0
    ]
