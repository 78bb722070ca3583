"""Zero-copy views between Arrow binary/list arrays and NumPy byte matrices.

The hashing steps receive Arrow arrays from Spark; reading their buffers directly avoids creating
one Python object per value, which dominates the cost at millions of hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WIDTH = 32


def _flat(arr):
    return arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr


def binary_parts(arr: pa.Array):
    """(data bytes, offsets, lengths, valid) of a binary array; offsets index into ``data``."""
    arr = _flat(arr)
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[arr.offset: arr.offset + n + 1] if n else np.zeros(1, np.int32)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if len(bufs) > 2 and bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return data, offsets, np.diff(offsets), valid


def gather(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Rows ``data[starts[i] : starts[i] + width]`` as an (m, width) matrix."""
    if len(starts) == 0:
        return np.zeros((0, width), dtype=np.uint8)
    return data[starts.astype(np.int64)[:, None] + np.arange(width)]


def matrix_to_binary(mat: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """An Arrow binary array whose i-th value is row i of ``mat`` (NULL where ``valid`` is false)."""
    n, width = mat.shape
    offsets = np.arange(0, width * (n + 1), width, dtype=np.int32)
    validity = None
    null_count = 0
    if valid is not None and not valid.all():
        validity = pa.array(valid, type=pa.bool_()).buffers()[1]
        null_count = int((~valid).sum())
    return pa.Array.from_buffers(pa.binary(), n, [validity, pa.py_buffer(offsets),
                                                  pa.py_buffer(np.ascontiguousarray(mat).tobytes())],
                                 null_count=null_count)


def list_of_binary(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """A list<binary> array with ``counts[i]`` fixed-width entries per row, taken in order from
    the (total, width) matrix ``values``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), matrix_to_binary(values))
