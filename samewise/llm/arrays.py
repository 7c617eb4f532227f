"""Helpers for ragged arrays (flat values plus offsets), which tasks use to process batches of text."""

import numpy as np
import pyarrow as pa

# The shifts and multipliers of the SplitMix64 mixing function.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values.copy()
    for shift, multiplier in MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        if multiplier != 1:
            mixed *= np.uint64(multiplier)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_list(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. Booleans are summed as 0 or 1."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_start_mask(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct codes in ascending order, and their offsets. Codes must be below 2**32."""
    keys = np.sort(parent_indices(offsets) << 32 | codes)
    keys = keys[run_starts(keys)]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(offsets)) << 32)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_strings(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def from_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of fixed-width values into one binary value, so Spark copies it in bulk, not per element."""
    return as_strings(values.view(np.uint8), offsets * values.itemsize, pa.binary())


def from_bytes(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_strings(packed.cast(pa.binary()).view(pa.string()))
    return data.view(dtype), offsets // dtype.itemsize


def as_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as varints (seven bits per byte), so small values take one byte."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, side="right")
    byte_offsets = sizes_to_offsets(widths)
    data = (np.repeat(values, widths) >> 7 * positions_in_list(byte_offsets)).astype(
        np.uint8
    ) | 0x80
    data[byte_offsets[1:] - 1] &= 0x7F
    return as_strings(data, byte_offsets[offsets], pa.binary())


def from_varints(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(encoded < 0x80) + 1)
    return list_sums(
        (encoded & 0x7F).astype(np.int64) << 7 * positions_in_list(byte_offsets),
        byte_offsets,
    )


def as_struct(**columns: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()
