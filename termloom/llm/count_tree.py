"""Set similarity join using an R-tree over count vectors (Zhang, Li, Wang, Zhang, Xing and Yuan, 2017).

Hashing a set's elements into `GROUPS` groups gives its count vector. Within a group, two sets can share at most the
smaller of their counts, so the sum of the element-wise minima is an upper bound on their overlap. The same sum against
the upper corner of a bounding box bounds the overlap with every set inside that box.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.batches import sizes_to_offsets, offsets_to_group_ids

GROUPS = 64
FANOUT = 8
# Maximum number of array cells processed per join batch.
STEP_CELLS = 2**22


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check for Jaccard similarity >= `threshold_pct` in integer arithmetic. Accepts scalars, arrays and columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountTree:
    """A packed R-tree. Each level stores the upper corner and minimum set size of each bounding box."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (probe, indexed set) pairs that are not pruned by the overlap bound."""
        probes = np.arange(len(points))
        boxes = np.zeros(len(points), np.int64)
        for corners, min_sizes in self._levels:
            probes = np.repeat(probes, FANOUT)
            boxes = (FANOUT * boxes[:, None] + np.arange(FANOUT)).ravel()
            probes = probes[boxes < len(min_sizes)]
            boxes = boxes[boxes < len(min_sizes)]
            max_overlap = np.minimum(points[probes], corners[boxes]).sum(axis=1)
            is_candidate = is_similar(
                max_overlap, sizes[probes], min_sizes[boxes], threshold_pct
            )
            probes = probes[is_candidate]
            boxes = boxes[is_candidate]
        return probes, self._order[boxes]


def find_similar_pairs(
    sets: pa.ListArray,
    sizes: np.ndarray,
    n_indexed: int,
    first_probe: int,
    threshold_pct: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs (a, b) with `a >= first_probe`, `b < n_indexed` and `b < a`, in bounded batches.

    `sets` holds hashes. Elements unique to one set may be omitted, but must still be counted in `sizes`.
    Candidates from the tree are verified exactly, using bitmaps over the indexed sets' elements.
    """
    elements = sets.flatten()
    offsets = sizes_to_offsets(sets.value_lengths().to_numpy())
    set_ids = offsets_to_group_ids(offsets)
    points = np.bincount(
        set_ids * GROUPS + elements.to_numpy() % GROUPS, minlength=len(sets) * GROUPS
    )
    points = points.reshape(-1, GROUPS).astype(np.int32)
    codes = pc.dictionary_encode(elements).indices.to_numpy()
    bitmap_width = int(codes[: offsets[n_indexed]].max()) // 64 + 1

    def build_bitmaps(start: int, end: int) -> np.ndarray:
        indices = offsets[start] + np.flatnonzero(
            codes[offsets[start] : offsets[end]] < 64 * bitmap_width
        )
        bits = np.zeros((end - start, bitmap_width), np.uint64)
        np.add.at(
            bits,
            (set_ids[indices] - start, codes[indices] // 64),
            1 << (codes[indices] % 64).astype(np.uint64),
        )
        return bits

    tree = CountTree(points[:n_indexed], sizes[:n_indexed])
    indexed_bitmaps = build_bitmaps(0, n_indexed)
    batch_size = max(STEP_CELLS // (n_indexed * max(bitmap_width, GROUPS)), 1)
    for start in range(first_probe, len(sets), batch_size):
        end = min(start + batch_size, len(sets))
        probes, candidates = tree.search(
            points[start:end], sizes[start:end], threshold_pct
        )
        probes, candidates = (
            probes[candidates < start + probes],
            candidates[candidates < start + probes],
        )
        overlap = np.bitwise_count(
            build_bitmaps(start, end)[probes] & indexed_bitmaps[candidates]
        ).sum(axis=1, dtype=np.int64)
        is_match = is_similar(
            overlap, sizes[start + probes], sizes[candidates], threshold_pct
        )
        yield start + probes[is_match], candidates[is_match]


def _bulk_load(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order `indices` for top-down bulk loading: sort along the widest axis, split into full subtrees and recurse."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    indices = indices[
        points[indices, np.ptp(points[indices], axis=0).argmax()].argsort()
    ]
    return np.concatenate(
        [
            _bulk_load(points, indices[i : i + subtree_size])
            for i in range(0, len(indices), subtree_size)
        ]
    )
