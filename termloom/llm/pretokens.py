"""Shared utilities for the byte-level tokenizers: vocabulary loading and pre-tokenization."""

import os
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from termloom.llm.batches import (
    WorkerCache,
    strings_to_buffers,
    lists_from_offsets,
    strings_from_buffers,
)

# Pre-tokenization regex used by GPT-2's byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level tokenizer.json. The rest map to consecutive code points from 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_FALLBACK_CODE_POINTS = iter(range(256, 512))
BYTE_TO_UNICODE = "".join(
    chr(byte if byte in PRINTABLE_BYTES else next(_FALLBACK_CODE_POINTS))
    for byte in range(256)
)

# Ranges of lead bytes that never start a whitespace character, keyed by UTF-8 sequence length.
VISIBLE_LEAD_BYTE_RANGES = {1: (0x21, 0x7E), 2: (0xC3, 0xDF), 3: (0xE4, 0xEF)}

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 * 2**20


def vocabulary_path(filename: str) -> str:
    """Return the path to `filename` in the directory set by the TOKENIZER_DIR environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file, checking that it is small enough to ship to every executor. Executors need no local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return Path(path).read_text("utf-8")


def uses_gpt2_pretokenizer(config: dict) -> bool:
    """Return whether a parsed tokenizer.json splits unmodified text on `SPLIT_PATTERN`, making `split_pieces` safe to use."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    pieces, _ = split_pieces(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(is_single_word(token["content"]) for token in added_tokens)
        and len(pieces) == len(added_tokens)
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into word-sized pieces, returning the pieces and each text's offsets into them.

    Pieces repeat, so only the distinct ones need to be tokenized. Splits occur only where `SPLIT_PATTERN` starts a
    match regardless of context: before whitespace that follows a visible character, after a single line break, and
    before a comma or period that follows a letter. Tokenizing the pieces is therefore equivalent to tokenizing the text.
    """
    data, text_offsets = strings_to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    padded = np.append(data, np.zeros(3, np.uint8))

    def is_visible_lead_byte(positions: np.ndarray, size: int) -> np.ndarray:
        return _in_range(padded[positions], *VISIBLE_LEAD_BYTE_RANGES[size])

    spaces = np.flatnonzero((data == 0x20) | _in_range(data, 0x09, 0x0D))
    is_boundary[spaces] |= np.any(
        [
            is_visible_lead_byte(spaces - size, size)
            for size in VISIBLE_LEAD_BYTE_RANGES
        ],
        axis=0,
    )
    after_breaks = spaces[is_boundary[spaces] & (data[spaces] != 0x20)] + 1
    is_boundary[after_breaks] |= np.any(
        [is_visible_lead_byte(after_breaks, size) for size in VISIBLE_LEAD_BYTE_RANGES],
        axis=0,
    )
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation] |= _in_range(padded[punctuation - 1], ord("a"), ord("z"))
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffers(data, boundaries), boundaries.searchsorted(text_offsets)


def is_single_word(piece: str) -> bool:
    """Check for the common fast path: a word with an optional leading space, which is a single pre-token."""
    return piece.removeprefix(" ").isalpha()


def ids_by_pieces(
    texts: pa.Array, encode: Callable[[list[str]], Iterable[bytes]], memo: WorkerCache
) -> pa.ListArray:
    """Return each text's token ids by concatenating those of its pieces, which `encode` returns as packed int32 bytes."""
    pieces, text_offsets = split_pieces(texts)
    data, byte_offsets = strings_to_buffers(memo.apply(encode, pieces))
    return lists_from_offsets(data.view(np.int32), byte_offsets[text_offsets] // 4)


class PairRanks:
    """Vectorized merge rank lookup for token id pairs. Unknown pairs and pairs with the id `none` get the rank `none`."""

    def __init__(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        ranks: np.ndarray,
        sentinel: int,
    ):
        self.none = sentinel
        self._pairs, first_indices = np.unique(
            np.append(left_ids, sentinel) << 32 | np.append(right_ids, sentinel),
            return_index=True,
        )
        self._ranks = np.append(ranks, sentinel)[first_indices]

    def __call__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], self.none)


class PreTokenizer:
    """Applies `SPLIT_PATTERN` using only the letters and numbers that the tokenizer libraries recognize.

    Python's `regex` may use a newer Unicode version. The libraries treat letters added since their version as symbols.
    """

    def __init__(self) -> None:
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
        all_chars = code_points.tobytes().decode("utf-32-le")
        alnum_pattern = r"[\p{L}\p{N}]"
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        probe = tiktoken.Encoding(
            "probe",
            pat_str=alnum_pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        known_chars = bytes(probe.encode_ordinary(all_chars)).decode()
        self._newer = dict.fromkeys(
            map(ord, set(regex.findall(alnum_pattern, all_chars)) - set(known_chars)),
            "\ufffd",
        )
        self._pattern = regex.compile(SPLIT_PATTERN)

    def __call__(self, text: str) -> list[bytes]:
        """Split `text` into UTF-8 encoded pre-tokens."""
        if is_single_word(text):
            return [text.encode()]
        if text.isascii():
            return [match.encode() for match in self._pattern.findall(text)]
        return [
            text[slice(*match.span())].encode()
            for match in self._pattern.finditer(text.translate(self._newer))
        ]


def _in_range(values: np.ndarray, lower: int, upper: int) -> np.ndarray:
    return (values >= lower) & (values <= upper)
