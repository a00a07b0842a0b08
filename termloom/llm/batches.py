"""Helpers for running vectorized Arrow and NumPy code over a column in memory-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Kernels allocate tens of bytes per byte of text, so the slice size bounds Python worker memory.
SLICE_BYTES = 2**20
# Limits the cache to about 100 MB of words and their token ids.
CACHED_VALUES, CACHED_LENGTH = 650_000, 32


def map_arrow_batches(
    values: Column, schema_ddl: str, kernel: Callable[[pa.Array], Sequence]
) -> Column:
    """Apply `kernel` to a column as an Arrow UDF, returning a struct column with schema `schema_ddl`.

    `kernel` takes a slice of values and returns one array per field. `values` must not contain nulls.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(kernel(chunk), arrow_fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Kernels are deterministic. The flag only stops Catalyst from duplicating the UDF call in pushed-down filters.
    return F.arrow_udf(apply_kernel, schema).asNondeterministic()(values)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `SLICE_BYTES` from a string or list array, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if isinstance(values, pa.ListArray)
        else pc.binary_length(values)
    )
    starts = run_starts(sizes_to_offsets(sizes.to_numpy())[:-1] // SLICE_BYTES)
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, which run from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Zero-copy inverse of `strings_to_buffers`."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Split `values` into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_buckets(n_buckets: int, **columns: np.ndarray) -> pa.Table:
    """Pack integer columns into one row of lists per `bucket` (first column mod `n_buckets`) to cut shuffle cost."""
    bucket = (next(iter(columns.values())) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = bucket.argsort(kind="stable")
    starts = run_starts(bucket[order])
    lists = {
        name: lists_from_offsets(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.table({"bucket": bucket[order[starts]].astype(np.int64), **lists})


def unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    """Flatten one bucket's shuffled rows into an array per column. Inverse of `pack_buckets`."""
    return [
        pc.list_flatten(column).to_numpy()
        for column in bucket.drop_columns("bucket").columns
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to offsets: `[2, 3]` gives `[0, 2, 5]`."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element: `[0, 2, 5]` gives `[0, 0, 1, 1, 1]`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer `values` within each group delimited by `offsets`."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class WorkerCache:
    """Per-worker cache that memoizes one expensive string function across tasks.

    Entries are stored in the Python worker's copy of an initially empty broadcast, so Spark releases them with the
    job. Above `CACHED_VALUES` entries, the newest quarter is evicted, since strings seen first tend to be the most
    frequent. Eviction never affects results.
    """

    def __init__(self, spark: SparkSession, result_type: pa.DataType):
        self._answers = spark.sparkContext.broadcast({})
        self._answer_type = result_type

    def apply(
        self, compute: Callable[[list[str]], Iterable], strings: pa.Array
    ) -> pa.Array:
        """Return the result for each string, calling `compute` only on the distinct cache misses."""
        cache = self._answers.value
        encoded = pc.dictionary_encode(strings)
        if len(cache) > CACHED_VALUES:
            for _ in range(len(cache) - CACHED_VALUES * 3 // 4):
                cache.popitem()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = list(map(cache.get, distinct))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        misses = distinct[miss_indices].tolist()
        for index, string, result in zip(
            miss_indices, misses, compute(misses), strict=True
        ):
            results[index] = result
            if len(string) <= CACHED_LENGTH:
                cache[string] = result
        return pa.array(results, self._answer_type).take(encoded.indices)
