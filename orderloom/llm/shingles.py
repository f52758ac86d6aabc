"""Convert texts to sets of hashed word shingles and compute exact intersection sizes."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from orderloom.llm.buffers import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    flatten_bytes,
    hash_slices,
    mix64,
    group_indices,
    concat_ranges,
    run_starts,
    iter_text_slices,
)
from orderloom.llm.words import split_words

# Number of 64-bit bitset words compared per batch.
STEP_WORDS = 1 << 18


class ShingleSets(NamedTuple):
    """Sorted, non-empty sets of 64-bit hashes. Set i is `members[bounds[i]:bounds[i + 1]]`."""

    members: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of members in each set."""
        return np.diff(self.bounds)

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> Self:
        """Build shingle sets from an `array<long>` column."""
        return cls(
            list_array.flatten().to_numpy().view(np.uint64),
            lengths_to_bounds(list_array.value_lengths()),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array; the inverse of `from_arrow`."""
        return pa.ListArray.from_arrays(self.bounds, self.members.view(np.int64))


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Compute the set of hashed `width`-word shingles for each text.

    In scripts without spaces, each character counts as a word. A text with fewer than `width` words
    produces one shingle containing all of them. A text with no words (null, empty or punctuation
    only) produces one shingle derived from its raw bytes, so it matches only identical text.
    """
    word_counts = np.zeros(len(texts), np.int64)
    word_hashes = []
    for chunk in iter_text_slices(texts):
        words = split_words(chunk, split_unspaced=True)
        word_counts += words.per_text
        word_hashes.append(hash_slices(words.data, words.starts, words.lengths))
    # Zero-pad each text to at least the shingle width.
    padded_bounds = lengths_to_bounds(np.maximum(word_counts, width))
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    hashes[concat_ranges(padded_bounds[:-1], word_counts)] = np.concatenate(word_hashes)
    data, byte_bounds = flatten_bytes(texts)
    wordless = np.flatnonzero((word_counts == 0) & (np.diff(byte_bounds) > 0))
    hashes[padded_bounds[wordless]] = hash_slices(
        data, byte_bounds[wordless], np.diff(byte_bounds)[wordless]
    )

    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + hashes[offset : offset + len(rolling_hashes)]
        )
    sizes = np.diff(padded_bounds) - width + 1
    members = mix64(rolling_hashes[concat_ranges(padded_bounds[:-1], sizes)])
    bounds = lengths_to_bounds(sizes)
    for text_shingles in np.split(members, bounds[1:-1]):
        text_shingles.sort()
    unique_indices = run_starts(members, group_indices(sizes))
    return ShingleSets(members[unique_indices], np.searchsorted(unique_indices, bounds))


def intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitsets. Self-pairs are not supported."""
    _, columns, frequencies = np.unique(
        sets.members, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[columns]
    columns = (np.cumsum(frequencies > 1) - 1)[columns[is_shared]]
    bitsets = np.zeros((len(sets.sizes), columns.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (group_indices(sets.sizes)[is_shared], columns >> 6),
        1 << (columns & 63).view(np.uint64),
    )
    counts = np.zeros(len(left), np.int64)
    batch_size = STEP_WORDS // bitsets.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        counts[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return counts
