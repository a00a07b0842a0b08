"""Token file format: fixed-size chunks of token ids, each stored as Zstandard-compressed byte planes.

    chunk 0: plane 0 .. plane 3 | chunk 1 | ... | chunk index | document index | trailer

Plane k holds byte k of every id in its chunk. High bytes vary little or not at all, so they compress much better
when stored separately from the low bytes. The chunk index stores the start offset of every plane and the end offset
of the last, allowing random access to any range of ids. All numbers are little-endian. This module does not depend
on Spark, so training code can use it on its own to read the files.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"TLPLANE1"
ID_DTYPE = np.dtype("<u4")
OFFSET_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
# Trailer fields: tokens per chunk, total tokens, chunk index offset, document index offset, MAGIC.
TRAILER_FORMAT = "<4q8s"
TRAILER_BYTES = struct.calcsize(TRAILER_FORMAT)


class PlaneWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: BinaryIO, chunk_tokens: int):
        self.n_tokens = self.n_docs = 0
        self._stream = stream
        self._chunk_tokens = chunk_tokens
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, ID_DTYPE)
        self._offsets = [0]
        self._documents = bytearray()

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append `documents`, an array of `DOCUMENT_DTYPE`, and their concatenated `token_ids`."""
        self._documents += documents.tobytes()
        self.n_docs += len(documents)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids.astype(ID_DTYPE)])
        while len(self._waiting) >= self._chunk_tokens:
            self._write_chunk()

    def finish(self) -> None:
        """Flush any partial chunk, then write both indexes and the trailer."""
        if len(self._waiting):
            self._write_chunk()
        index = np.array(self._offsets, OFFSET_DTYPE).tobytes()
        index_offset = self._offsets[-1]
        trailer = struct.pack(
            TRAILER_FORMAT,
            self._chunk_tokens,
            self.n_tokens,
            index_offset,
            index_offset + len(index),
            MAGIC,
        )
        self._stream.write(index + self._documents + trailer)

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._chunk_tokens])
        for plane in chunk.view(np.uint8).reshape(-1, ID_DTYPE.itemsize).T:
            frame = self._compressor.compress(plane.tobytes())
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader for a token file. Raises ValueError for a truncated file and ZstdError for a corrupt plane."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(0, 2)
        trailer_offset = stream.tell() - TRAILER_BYTES
        trailer = (
            self._fetch(trailer_offset, trailer_offset + TRAILER_BYTES)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.chunk_tokens, self.n_tokens, index_offset, documents_offset, _ = (
            struct.unpack(TRAILER_FORMAT, trailer)
        )
        self._offsets = np.frombuffer(
            self._fetch(index_offset, documents_offset), OFFSET_DTYPE
        )
        self.documents = np.frombuffer(
            self._fetch(documents_offset, trailer_offset), DOCUMENT_DTYPE
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range [start, end), reading only the chunks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {end} are not within the file's {self.n_tokens}"
            )
        start_chunk, offset = divmod(start, self.chunk_tokens)
        chunks = self._chunks(start_chunk, -(-end // self.chunk_tokens))
        return np.concatenate([np.empty(0, ID_DTYPE), *chunks])[
            offset : offset + end - start
        ]

    def _chunks(self, start_chunk: int, end_chunk: int) -> Iterator[np.ndarray]:
        for chunk in range(start_chunk, end_chunk):
            offsets = self._offsets[
                chunk * ID_DTYPE.itemsize : (chunk + 1) * ID_DTYPE.itemsize + 1
            ]
            frames = self._fetch(offsets[0], offsets[-1])
            planes = [
                self._decompressor.decompress(frames[start:end])
                for start, end in pairwise(offsets - offsets[0])
            ]
            yield np.stack(
                [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
            ).view(ID_DTYPE).ravel()

    def _fetch(self, start: int, end: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
