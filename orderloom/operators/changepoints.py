"""Changepoint detection: split series into constant-mean segments at minimum cost.

Uses optimal partitioning with PELT pruning (Killick, Fearnhead and Eckley, JASA 2012). The cost is
the sum of squared deviations from each segment's mean, plus a penalty per changepoint.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import shuffle_partitions

PERIODS_SCHEMA = "array<struct<first long, last long, level double, shift double>>"


def segment_series(
    points: DataFrame,
    key: str,
    series_length: int,
    min_length: int,
    penalty_factor: float,
) -> DataFrame:
    """Return (key, first, last, level, shift) per segment; a series' first `shift` is null.

    `points` has one `value` per `key` and `step` from 0 to `series_length` - 1, and missing steps
    count as 0. Segments span at least `min_length` steps; shorter series and constant series are
    not split. Each series is collected into one row of at most `series_length` values, regardless
    of how many fact rows it aggregates.
    """
    find_boundaries = make_changepoint_detector(min_length, penalty_factor)

    def build_segments(steps: pa.ListScalar, values: pa.ListScalar) -> list[dict]:
        series = np.bincount(
            steps.values.to_numpy(), values.values.to_numpy(), series_length
        )
        boundaries = find_boundaries(series)
        means = np.add.reduceat(series, boundaries[:-1]) / np.diff(boundaries)
        segments = zip(boundaries, boundaries[1:] - 1, means, [None, *np.diff(means)])
        return [
            dict(zip(("first", "last", "level", "shift"), segment))
            for segment in segments
        ]

    @F.arrow_udf(PERIODS_SCHEMA)
    def segment_udf(steps: pa.Array, values: pa.Array) -> pa.Array:
        segment_type = pa.struct(
            {"first": "int64", "last": "int64", "level": "f8", "shift": "f8"}
        )
        return pa.array(map(build_segments, steps, values), pa.list_(segment_type))

    point = F.struct("step", F.col("value").cast("double").alias("value"))
    # Series are small but slow to segment, so fix the partition count to prevent AQE coalescing.
    repartitioned = points.repartition(shuffle_partitions(points.sparkSession), key)
    series = repartitioned.groupBy(key).agg(F.collect_list(point).alias("points"))
    segmented = series.select(
        key, segment_udf("points.step", "points.value").alias("periods")
    )
    return segmented.select(key, F.inline_outer("periods"))


def make_changepoint_detector(
    min_length: int, penalty_factor: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns a series' optimal segment boundaries, from 0 to its length n.

    The penalty per changepoint is `penalty_factor` * ln(n) * the series' variance.
    """
    if min_length < 1 or penalty_factor < 0:
        raise ValueError(
            "periods last at least one step, and cuts have no negative price"
        )

    def find_boundaries(series: np.ndarray) -> np.ndarray:
        size = len(series)
        centred = series - np.median(series)
        if size < 2 * min_length or not centred.any():
            return np.array([0, size])
        penalty = penalty_factor * np.log(size) * centred.var()
        prefix_sums = np.append(0, np.cumsum(centred))
        # The sum of squares is the same for every segmentation, so it is omitted from the costs.
        costs = np.zeros(size + 1)
        backpointers = np.zeros(size + 1, int)
        starts = np.array([0])
        # No segment both starts and ends within a batch of `min_length` endpoints, so each batch
        # can be solved at once.
        for batch_start in range(min_length, size + 1, min_length):
            ends = np.arange(batch_start, min(batch_start + min_length, size + 1))
            lengths = np.subtract.outer(ends, starts, dtype=float)
            total_costs = (
                costs[starts]
                - np.subtract.outer(prefix_sums[ends], prefix_sums[starts]) ** 2
                / lengths
            )
            best_idx = np.where(lengths >= min_length, total_costs, np.inf).argmin(
                axis=1
            )
            costs[ends], backpointers[ends] = (
                total_costs[ends - batch_start, best_idx] + penalty,
                starts[best_idx],
            )
            # Prune starts no better than a changepoint at `batch_start`; they cannot win later.
            starts = np.append(starts[total_costs[0] < costs[batch_start]], ends)
        boundaries = [size]
        while boundaries[-1]:
            boundaries.append(backpointers[boundaries[-1]])
        return np.array(boundaries[::-1])

    return find_boundaries
