"""Ragged arrays stored as flat NumPy values plus row offsets, with zero-copy Arrow conversion."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_DTYPE = np.dtype("<u4")


def to_flat(
    values: pa.Array, dtype: np.dtype = np.dtype("u1")
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a flat item array and its row offsets."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offset_buffer, data = values.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    items = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return items, (byte_offsets - byte_offsets[0]) // dtype.itemsize


def from_flat(
    items: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_binary()
) -> pa.Array:
    """Build an Arrow ``large_binary`` or ``large_string`` array from flat items and row offsets."""
    byte_offsets = np.multiply(offsets, items.itemsize, dtype=np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def item_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def item_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each item within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def row_sums(items: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Sum the items in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(items, offsets[nonempty_rows], dtype=dtype)
    return sums


def run_offsets(items: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal items."""
    is_boundary = np.ones(len(items) + 1, bool)
    is_boundary[1:-1] = items[1:] != items[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, a bijective bit mixer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunk_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each. An oversized value gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        end = max(start + 1, int(max_end))
        yield slice(start, end)
        start = end
