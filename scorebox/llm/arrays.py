"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MAX_SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return the first `count` values of a deterministic sequence of pseudorandom odd 64-bit integers."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row_indices, np.arange(row_count + 1)), pa.int32()),
        values,
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_texts_by_size(
    texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES
) -> list[slice]:
    """Return row slices of about `target_bytes` each to limit task memory usage. Individual texts are never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller batches with about `target_bytes` of `text` each."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], target_bytes):
            yield batch[row_slice]
        # Arrow's allocator retains freed memory, and Python workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to aligned slices of a text column and any additional columns."""

    def apply_in_slices(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        columns = (texts, *extra_columns)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slice_texts_by_size(texts)
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
