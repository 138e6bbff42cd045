"""Executor-side Arrow batch utilities: size-bounded slicing, and lists stored as flat values with offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are tens of times larger than the input text. At this size they still fit in the CPU cache.
SLICE_BYTES = 2**18


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text, or of each struct of texts."""
    if pa.types.is_struct(texts.type):
        return sum(map(text_bytes, texts.flatten()))
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_with_memory_release[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield the batches unchanged, releasing unused memory to the OS before each one and after the last.

    Spark reuses Python workers across tasks, so their allocators would otherwise stay at peak memory usage.
    """

    def release_memory() -> None:
        pa.default_memory_pool().release_unused()
        # The system pool wraps the C allocator, which NumPy also uses.
        pa.system_memory_pool().release_unused()

    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``limit`` bytes in the ``text`` column. A single text is never split."""
    return (
        batch[chunk]
        for batch in iter_with_memory_release(batches)
        for chunk in slice_by_size(text_bytes(batch["text"]), limit)
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    texts: Column,
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to a text column, ``limit`` bytes at a time."""

    @arrow_udf(result_type)
    def map_slices(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (
            function(array[chunk])
            for array, _ in iter_with_memory_release(arrays)
            for chunk in slice_by_size(text_bytes(array), limit)
        )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and process every text twice.
    # Spark inlines a computed column referenced only once, and may then fail to run a Python UDF over its lambdas.
    # Passing the column twice prevents inlining, and the data is still sent only once.
    return map_slices.asNondeterministic()(texts, texts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, yielding each batch with its group offsets."""
    remainder = None
    for batch in filter(len, iter_with_memory_release(batches)):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = run_starts(rows[key].to_numpy(zero_copy_only=False))
        remainder = rows[offsets[-1] :]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lookup_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_values``, or -1. Queries are searched in order for cache locality."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    encoded = pc.dictionary_encode(pa.array(queries))
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    positions = np.empty(len(distinct), np.int64)
    positions[order] = np.searchsorted(sorted_values[:-1], distinct[order])
    return np.where(sorted_values[positions] == distinct, positions, -1)[
        encoded.indices.to_numpy()
    ]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of each value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], names=list(fields)
    )
