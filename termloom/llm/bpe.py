"""Byte-level BPE encoding and decoding from a ranks file, using a segment tree over byte positions.

Both operations are row-wise and need no shuffle. Encoding a pre-token of n bytes takes O(n log n), so even a megabyte
without whitespace is safe. Short pre-tokens are batched: their trees share one array and their merges are vectorized.
"""

import base64
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    WorkerCache,
    sizes_to_offsets,
    strings_to_buffers,
    map_arrow_batches,
    strings_from_buffers,
)
from termloom.llm.documents import text_or_empty
from termloom.llm.pretokens import (
    PairRanks,
    PreTokenizer,
    ids_by_pieces,
    read_vocabulary,
)

NO_PAIR = sys.maxsize
# Leaf counts of the batched segment trees. Longer pre-tokens are rare and are encoded individually.
SEGMENT_TREE_WIDTHS = (8, 16, 32, 64)
PACKED_ID = np.dtype("<u4")


def encode(
    docs: DataFrame, ranks_path: str, packed: bool = False, verify: bool = False
) -> DataFrame:
    """Tokenize each row into (doc_id, n_tokens, ids), without special tokens. Null or empty text yields no ids.

    `ids` is an array of int or, if `packed`, binary: little-endian unsigned 32-bit integers, as trainers expect.
    With `verify`, each task runs a round-trip check and fails the job if any ids don't decode to the original bytes.
    """
    ranks = read_ranks(ranks_path)
    encoder = Encoder(ranks)
    decoder = Decoder(ranks)
    cache = WorkerCache(docs.sparkSession, pa.large_binary())

    def encode_texts(texts: pa.Array) -> list:
        ids = ids_by_pieces(texts, encoder.encode_pieces, cache)
        if verify and not decoder(ids).equals(texts.cast(pa.large_binary())):
            raise ValueError(f"the ids from {ranks_path} don't decode to their text")
        return [ids.value_lengths(), _pack_ids(ids) if packed else ids]

    encoded = map_arrow_batches(
        text_or_empty(),
        f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
        encode_texts,
    )
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the `ids` column, packed or unpacked, into a `decoded` column, replacing any existing one.

    The output is binary because a sequence of ids may end mid-character. Null `ids` decode to empty bytes.
    Out-of-vocabulary ids and null elements decode to the replacement character U+FFFD.
    """
    decoder = Decoder(read_ranks(ranks_path))
    empty_ids = F.lit(b"") if dict(encoded.dtypes)["ids"] == "binary" else F.array()
    decoded = map_arrow_batches(
        F.coalesce("ids", empty_ids), "decoded binary", lambda ids: [decoder(ids)]
    )
    return encoded.withColumn("decoded", decoded["decoded"])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file in which each line holds a Base64 token and its rank, which is also its id."""
    lines = map(str.split, read_vocabulary(path).strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: it lacks some single bytes")
    return ranks


class Decoder:
    """BPE decoder backed by an id-to-bytes lookup table, with a final U+FFFD entry for out-of-vocabulary ids."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            tokens_by_rank.get(rank, "\ufffd".encode())
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def __call__(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids, packed or unpacked, to bytes."""
        flat_ids, id_offsets = _unpack_ids(ids)
        data, byte_offsets = strings_to_buffers(
            self._spellings.take(np.minimum(flat_ids, len(self._spellings) - 1))
        )
        return strings_from_buffers(data, byte_offsets[id_offsets], pa.large_binary())


class Encoder:
    """BPE encoder backed by token ranks and a merge table of the token pairs that concatenate to another token."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        self._pairs = PairRanks(
            *np.array(merges, np.int64).reshape(-1, 3).T, max(ranks.values()) + 1
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._ranks = ranks
        self._pre_tokens = PreTokenizer()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode each piece of text to token ids, serialized as 32-bit integers."""
        pre_tokenized = list(map(self._pre_tokens, pieces))
        pending = {word for words in pre_tokenized for word in words}
        ids = {}
        for width in SEGMENT_TREE_WIDTHS:
            batch = [
                word
                for word in pending
                if len(word) <= width and word not in self._ranks
            ]
            ids.update(zip(batch, self._merge_forest(batch, width)))
            pending.difference_update(batch)
        ids.update(
            (word, np.array(merge_bytes(word, self._ranks), np.int32).tobytes())
            for word in pending
        )
        return [b"".join([ids[word] for word in words]) for words in pre_tokenized]

    def _merge_forest(self, words: list[bytes], width: int) -> np.ndarray:
        """Run a vectorized `merge_bytes` over a batch of pre-tokens, with one array row per pre-token."""
        sentinel = self._pairs.none
        positions = np.arange(width + 1)
        rows = np.arange(len(words))
        symbols = np.full((len(words), width + 1), sentinel)
        sizes = np.fromiter(map(len, words), np.int64)
        symbols[positions < sizes[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(words), np.uint8)
        ]
        next_pos = np.tile(positions + 1, (len(words), 1))
        prev_pos = np.tile(np.maximum(positions - 1, 0), (len(words), 1))
        tree = np.tile(
            self._pairs(symbols[:, :-1], symbols[:, 1:]) * width + positions[:-1], 2
        )
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        while len(rows := rows[tree[rows, 1] < sentinel * width]):
            merged, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            end = next_pos[rows, left] = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right], prev_pos[rows, end] = (
                merged,
                sentinel,
                left,
            )
            for pos in (right, left, prev_pos[rows, left]):
                node = width + pos
                min_key = (
                    self._pairs(symbols[rows, pos], symbols[rows, next_pos[rows, pos]])
                    * width
                    + pos
                )
                for _ in range(width.bit_length()):
                    tree[rows, node] = min_key
                    min_key = np.minimum(min_key, tree[rows, node ^ 1])
                    node = node >> 1
        is_token = symbols != sentinel
        ids = strings_from_buffers(
            symbols[is_token].astype(np.int32),
            4 * sizes_to_offsets(is_token.sum(axis=1)),
            pa.large_binary(),
        )
        return ids.to_numpy(zero_copy_only=False)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    Leaf i of the segment tree holds `rank * size + i` for the pair starting at byte i. Each internal node holds the
    minimum of its children, so the root identifies the next merge. A merge updates three leaves: those of the two
    merged symbols and of their left neighbour. `next_pos` and `prev_pos` form a linked list of the remaining symbols.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    tree = [NO_PAIR] * (2 * size)

    def update_leaf(pos: int, end: int) -> None:
        rank = ranks.get(word[pos:end]) if end <= size else None
        node = size + pos
        min_key = NO_PAIR if rank is None else rank * size + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    for pos in range(size - 1):
        update_leaf(pos, pos + 2)
    while tree[1] != NO_PAIR:
        left = tree[1] % size
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        update_leaf(right, size + 1)
        update_leaf(left, next_pos[end])
        if left:
            update_leaf(prev_pos[left], end)

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[word[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = PACKED_ID.itemsize * sizes_to_offsets(ids.value_lengths().to_numpy())
    return strings_from_buffers(
        ids.flatten().to_numpy().astype(PACKED_ID), offsets, pa.large_binary()
    )


def _unpack_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(ids, pa.ListArray):
        return ids.flatten().fill_null(-1).to_numpy().astype(
            np.uint64
        ), sizes_to_offsets(ids.value_lengths().to_numpy())
    data, offsets = strings_to_buffers(ids)
    if (offsets % PACKED_ID.itemsize).any():
        raise ValueError(f"packed ids must take {PACKED_ID.itemsize} bytes each")
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize
