"""NumPy and Arrow helpers for runs of equal values and list arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 64-bit golden ratio constant: an odd multiplier that propagates low bits into the high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that similar inputs produce unrelated outputs."""
    mixed = values.view(np.uint64) * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return (
        sorted_values[starts],
        np.append(starts[1:], len(sorted_values))[: len(starts)] - starts,
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buf, data_buf = values.buffers()
    return (
        np.frombuffer(
            data_buf,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buf, np.int32)[values.offset],
        ),
        offsets,
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
