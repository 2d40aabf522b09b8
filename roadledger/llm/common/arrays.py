"""NumPy and Arrow helpers for the code that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given consecutive segment ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given consecutive segment ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy, copying only if its memory layout requires it."""
    return values.to_numpy(zero_copy_only=False)


def build_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at the byte ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def longest(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the maximum vector length, or 0 if there are no vectors."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``. No vector may be longer than ``width``."""
    sizes = to_numpy(pc.list_value_length(vectors))
    values = to_numpy(pc.list_flatten(vectors))
    if len(values) == len(sizes) * width:
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[sizes_to_segment_ids(sizes), sizes_to_positions(sizes)] = values
    return matrix
