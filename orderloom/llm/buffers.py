"""Helpers for vectorized NumPy processing of texts stored in one contiguous byte buffer."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
# Per-row overhead in bytes. This also caps the number of rows per chunk.
ROW_BYTES = 64
# Number of bytes to search for a split point in a long text.
SPLIT_SEARCH_BYTES = 1 << 12

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Group consecutive rows into slices that exceed `size` bytes by less than their last row."""
    starts = flatten_bytes(values)[1][:-1] + ROW_BYTES * np.arange(len(values))
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(starts // size).tolist(), len(values)])
    ]


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying `chunk_slices` to `column`."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], size):
            yield batch[row_slice]


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a chunk of texts in bounded-size slices to limit memory use on very long texts.

    Each slice has one row per text, holding the part of that text within the slice. Only the last
    text in a chunk can be long. It is split at a line boundary if possible, else a word boundary.
    """
    data, offsets = flatten_bytes(texts)
    split_points = [0]
    for limit in range(offsets[-2] + CHUNK_BYTES, len(data), CHUNK_BYTES):
        search_window = data[limit - SPLIT_SEARCH_BYTES : limit]
        split_scores = (search_window & 0xC0 != 0x80)[1:] + 2 * (
            search_window == ord(" ")
        )[:-1]
        split_points.append(
            limit
            - SPLIT_SEARCH_BYTES
            + 1
            + np.argmax(split_scores + 4 * (search_window == ord("\n"))[:-1])
        )
    for start, end in pairwise([*split_points, len(data)]):
        yield binary_array(data[start:end], np.clip(offsets, start, end) - start).view(
            pa.string()
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group.

    Both `starts` and `ends` must be in ascending order within a group. Returns the first row index
    and the end offset of each merged span.
    """
    span_ids = np.cumsum(starts > np.roll(ends, 1))
    first_indices = run_starts(span_ids, *group_keys)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including the end, with zero padding."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of a buffer. Slices must be non-empty."""
    word_counts = (lengths + 7) >> 3
    word_offsets = concat_ranges(0, word_counts) << 3
    remaining_bytes = np.repeat(lengths, word_counts) - word_offsets
    words = (
        sliding_uint64(data)[np.repeat(starts, word_counts) + word_offsets]
        & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    )
    word_hashes = mix64(words + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)
    return np.diff(
        np.cumsum(word_hashes)[np.cumsum(word_counts) - 1], prepend=np.uint64(0)
    )
