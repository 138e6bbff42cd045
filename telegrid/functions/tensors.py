"""Conversions between Arrow nested lists and NumPy arrays, for code that runs on executors."""

import math

import numpy as np
import pyarrow as pa


def to_tensor(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equally shaped nested lists to a single float64 array. Nulls become NaN."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type):
        flattened = values.flatten()
        shape.append(len(flattened) // max(len(values), 1))
        values = flattened
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(shape)


def from_tensor(tensor: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Invert ``to_tensor``. Values marked in ``null_mask`` (NaNs by default) become null."""
    values = pa.array(
        tensor.ravel(),
        mask=(np.isnan(tensor) if null_mask is None else null_mask).ravel(),
    )
    for axis in range(tensor.ndim - 1, 0, -1):
        offsets = (
            np.arange(math.prod(tensor.shape[:axis]) + 1, dtype=np.int32)
            * tensor.shape[axis]
        )
        values = pa.ListArray.from_arrays(offsets, values)
    return values
