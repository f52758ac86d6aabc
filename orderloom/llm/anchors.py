"""Anchors: short substrings used as keys to match identical text windows across partitions.

Each window's anchor depends only on its content, so identical windows get identical anchors.
Adjacent windows usually share an anchor and are grouped into a segment. Selection uses the
mod-minimizer of Groot Koerkamp and Pibiri (WABI 2024), which allows anchors of over half a window.
"""

from typing import NamedTuple

import numpy as np

from orderloom.llm.buffers import (
    GOLDEN_GAMMA,
    hash_slices,
    sliding_uint64,
    concat_ranges,
    run_starts,
)

SEED_BYTES = 7
# An anchor that occurs more often than this in a single buffer indicates periodic text.
MAX_PERIODIC_DUPLICATES = 16


class Segments(NamedTuple):
    """Runs of windows that share an anchor: text index, buffer byte range and anchor hash."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def anchor_bytes(window: int) -> int:
    """Choose a large anchor size that still lets about `window / 3` windows share each anchor."""
    return min(window, (window + 1 + SEED_BYTES) // 2)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> Segments:
    """Group each text's sliding windows into segments. Texts must be at least `window` bytes."""
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    anchor_starts = window_starts
    if anchor < window:
        minimizer_starts = _find_minimizers(data, window - SEED_BYTES + 1)[
            window_starts
        ]
        anchor_starts = (
            window_starts
            + (np.arange(window) % (window - anchor + 1))[
                minimizer_starts - window_starts
            ]
        )
    first_indices = run_starts(anchor_starts)
    starts = window_starts[first_indices]
    ends = starts + np.diff(first_indices, append=len(window_starts)) + window - 1
    hashes = hash_slices(
        data, anchor_starts[first_indices], np.full(len(first_indices), anchor)
    )
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return Segments(text_indices, starts, ends, hashes.view(np.int64))


def find_periodic_duplicates(data: np.ndarray, segments: Segments) -> np.ndarray:
    """Flag segments of periodic text that exactly duplicate an earlier segment of the same text.

    Periodic text can produce up to one segment per byte, so deduplicate it before any shuffle.
    """
    sorted_anchors = np.sort(segments.anchors)
    frequent_anchors = sorted_anchors[MAX_PERIODIC_DUPLICATES:][
        sorted_anchors[MAX_PERIODIC_DUPLICATES:]
        == sorted_anchors[:-MAX_PERIODIC_DUPLICATES]
    ]
    candidates = np.flatnonzero(np.isin(segments.anchors, np.unique(frequent_anchors)))
    content, first_seen = data.tobytes(), {}
    is_duplicate = np.zeros(len(sorted_anchors), bool)
    is_duplicate[candidates] = [
        first_seen.setdefault((text_index, content[start:end]), start) < start
        for text_index, start, end in zip(
            *(column[candidates].tolist() for column in segments[:3])
        )
    ]
    return is_duplicate


def _find_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash seed in each window of `width` seeds."""
    hashes = (sliding_uint64(data)[:-1] << 8 * (8 - SEED_BYTES) | 1) * GOLDEN_GAMMA
    packed_minima = hashes >> 32 << 32 | np.arange(len(data), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return packed_minima.astype(np.uint32)
