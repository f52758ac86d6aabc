"""A piecewise linear learned index from ranks to sorted offsets, with one-byte residuals.

Segments are fitted with the shrinking cone algorithm from FITing-Tree (Galakatos et al., SIGMOD
2019), which bounds the prediction error. Each offset's residual is stored, as in the LA-vector
(Boffa, Ferragina and Vinciguerra, ALENEX 2021), so lookups are exact.
"""

from typing import NamedTuple, Self

import numpy as np

MAX_ERROR = np.iinfo(np.int8).max
# Initial search window for fitting a segment. The window doubles each time all its offsets fit.
INITIAL_SEARCH_LENGTH = 512


class RankIndex(NamedTuple):
    """Stores the start rank, start offset and slope per segment, and a residual per rank."""

    firsts: np.ndarray
    origins: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR) -> Self:
        """Build the index in linear time. `offsets` may be empty."""
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"max_error must be from 0 to {MAX_ERROR}")
        starts = [0]
        slopes = []
        residuals = np.empty(len(offsets), np.int8)
        while (start := starts[-1]) < len(offsets):
            length, slope = _fit_linear_segment(offsets[start:], max_error)
            segment = slice(start, start + length)
            rank_deltas = np.arange(length)
            residuals[segment] = offsets[segment] - _predict_offsets(
                offsets[start], slope, rank_deltas
            )
            starts.append(segment.stop)
            slopes.append(slope)
        starts = np.array(starts[:-1], np.int64)
        return cls(starts, offsets[starts], np.array(slopes), residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate the offsets for `ranks`, within the fitted error bound."""
        segments = np.searchsorted(self.firsts, ranks, side="right") - 1
        rank_deltas = ranks - self.firsts[segments]
        return _predict_offsets(
            self.origins[segments], self.slopes[segments], rank_deltas
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offsets for `ranks`."""
        return self.predict(ranks) + self.residuals[ranks]


def _predict_offsets(
    intercept: np.ndarray, slope: np.ndarray | float, rank_deltas: np.ndarray
) -> np.ndarray:
    return intercept + np.rint(slope * rank_deltas).astype(np.int64)


def _fit_linear_segment(offsets: np.ndarray, max_error: int) -> tuple[int, float]:
    """Return the length and slope of the longest segment anchored at the first offset.

    Each offset constrains the slope to an interval. The segment ends when the intersection of those
    intervals becomes empty.
    """
    length, min_slope, max_slope = 1, 0.0, np.inf
    while length < len(offsets):
        offset_deltas = (
            offsets[length : 2 * length + INITIAL_SEARCH_LENGTH] - offsets[0]
        )
        rank_deltas = np.arange(length, length + len(offset_deltas))
        lower = np.maximum.accumulate(
            np.maximum((offset_deltas - max_error) / rank_deltas, min_slope)
        )
        upper = np.minimum.accumulate(
            np.minimum((offset_deltas + max_error) / rank_deltas, max_slope)
        )
        num_valid = np.count_nonzero(lower <= upper)
        if num_valid:
            length = length + num_valid
            min_slope = lower[num_valid - 1]
            max_slope = upper[num_valid - 1]
        if num_valid < len(offset_deltas):
            break
    return length, (min_slope + max_slope) / 2 if length > 1 else 0.0
