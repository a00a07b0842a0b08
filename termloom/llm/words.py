"""Vectorized word splitting and n-gram hashing over a slice of texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termloom.llm.batches import (
    strings_to_buffers,
    offsets_to_group_ids,
    strings_from_buffers,
)

WHITE_SPACE = b" \t\n\v\f\r"
LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_classes(*classes: bytes) -> bytes:
    """Build a lookup table for `split_words` mapping each byte to its first class. Unlisted bytes are delimiters."""
    return bytes(
        next(
            (
                class_id
                for class_id, members in enumerate(classes, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    )


_NON_WHITESPACE = bytes(range(256)).translate(None, WHITE_SPACE)
NON_WHITESPACE_CLASSES = byte_classes(_NON_WHITESPACE)
WORD_CLASSES = byte_classes(LETTERS_AND_DIGITS)
WORD_AND_PUNCTUATION_CLASSES = byte_classes(LETTERS_AND_DIGITS, _NON_WHITESPACE)


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of several texts. Text `i` spans `bounds[i]` to `bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of `width` words that lies within a single text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(width, len(text_ends) + width) <= text_ends)


def split_words(texts: pa.Array, classes: bytes) -> Words:
    """Split texts into maximal runs of same-class bytes, with byte offsets into `strings_to_buffers(texts)`."""
    data, text_offsets = strings_to_buffers(texts)
    class_ids = np.frombuffer(data.tobytes().translate(classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    encoded = pc.dictionary_encode(
        strings_from_buffers(data, boundaries).take(word_runs)
    )
    starts = boundaries[word_runs]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(text_offsets),
        starts,
        boundaries[word_runs + 1],
    )


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace no-break spaces, guillemets and general punctuation with spaces so they are not treated as letters."""
    return pc.replace_substring_regex(texts, "[\u00a0\u00ab\u00bb\u2000-\u206f]", " ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = hashes[0]
    for next_hashes in hashes[1:]:
        combined = combined * _STEP + next_hashes
    combined = (combined ^ (combined >> np.uint64(32))) * _MIX
    return combined ^ (combined >> np.uint64(29))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, offsets: Sequence[int]
) -> np.ndarray:
    """Return a combined hash of the words at `offsets` from each index in `starts`."""
    n_windows = max(len(hashes) - max(offsets), 0)
    return combine_hashes(*(hashes[offset : offset + n_windows] for offset in offsets))[
        starts
    ]
