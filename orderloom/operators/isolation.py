"""Anomaly scores from an isolation forest (Liu, Ting and Zhou, ICDM 2008).

Outliers take fewer random splits to isolate than points in dense regions. As in the paper, each
tree is fitted on a sample of a few hundred rows. Every row then traverses every tree, and each
leaf's path length is adjusted by the expected number of extra splits for its actual row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.workspace import materialize_with_metrics

# Path lengths are summed as integer multiples of this unit, so scores do not depend on row order.
PATH_UNIT = 1e-6
# A split threshold may fall outside a node's sample range by up to this fraction of the range.
# This isolates rows whose values are common individually but rare in combination.
OVERSAMPLING_MARGIN = 0.5


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest. At most `trees * tree_rows` sample rows are collected to the driver."""

    trees: int = 64
    tree_rows: int = 256
    depth: int = 10
    seed: int = 0

    def grow(self, sample: np.ndarray) -> pa.Table:
        """Fit each `_tree` as node-indexed arrays. The root is 1; i has children 2i and 2i + 1."""
        rng = np.random.default_rng(self.seed)
        fitted_trees = [
            self._tree(rng.permutation(sample)[: self.tree_rows], rng)
            for _ in range(self.trees)
        ]
        features, thresholds = zip(*fitted_trees)
        return pa.table(
            {"_tree": range(self.trees), "_features": features, "_cuts": thresholds}
        )

    def _tree(
        self, points: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        features = np.zeros(2**self.depth, np.int32)
        thresholds = np.full(2**self.depth, np.inf)
        queue = [(1, points)]
        for node, samples in queue:
            if node < len(thresholds) and len(
                splittable := np.flatnonzero((samples != samples[:1]).any(axis=0))
            ):
                features[node] = splittable[rng.integers(len(splittable))]
                values = samples[:, features[node]]
                margin = OVERSAMPLING_MARGIN * np.ptp(values)
                thresholds[node] = rng.uniform(
                    values.min() - margin, values.max() + margin
                )
                right_mask = values > thresholds[node]
                queue += [
                    (2 * node, samples[~right_mask]),
                    (2 * node + 1, samples[right_mask]),
                ]
        return features, thresholds


def add_isolation_scores(
    rows: DataFrame,
    key: str,
    features: Sequence[Column],
    forest: IsolationForest = IsolationForest(),
) -> DataFrame:
    """Add an anomaly `score` from 0 to 1, where about 0.5 is normal and higher is more anomalous.

    `key` must be unique, and features must be finite and non-null. Rows with identical features
    get identical scores; the key only determines which rows are sampled to fit the trees.
    """
    feature_vector = F.array(*[feature.cast("double") for feature in features])
    points, metrics = materialize_with_metrics(
        rows.withColumn("_point", feature_vector), rows=F.count("*")
    )
    sampled_rows = points.orderBy(F.xxhash64(key), key).limit(
        forest.trees * forest.tree_rows
    )
    sample = (
        sampled_rows.select(key, "_point")
        .toArrow()
        .sort_by(key)["_point"]
        .combine_chunks()
    )
    trees = forest.grow(sample.flatten().to_numpy().reshape(-1, len(features)))

    leaves = (
        points.withColumn(
            "_tree", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
        )
        .join(F.broadcast(rows.sparkSession.createDataFrame(trees)), "_tree")
        .withColumns({"_node": F.lit(1), "_path": F.lit(0)})
    )
    threshold = F.get("_cuts", "_node")
    value = F.get("_point", F.get("_features", "_node"))
    # Keep `_node` non-nullable, or Spark would inline the whole traversal into a null check.
    traversal_step = {
        "_node": 2 * F.col("_node") + F.when(value > threshold, 1).otherwise(0),
        "_path": F.col("_path") + (threshold < np.inf).cast("int"),
    }
    for _ in range(forest.depth):
        leaves = leaves.withColumns(traversal_step)
    path_length = F.round(
        (F.max("_path") + _average_path_length(F.count("*"))) / PATH_UNIT
    ).cast("long")
    path_lengths = leaves.groupBy("_tree", "_node").agg(path_length.alias("_length"))
    expected_length = F.greatest(
        _average_path_length(F.lit(metrics["rows"])), F.lit(1.0)
    )
    return (
        leaves.join(F.broadcast(path_lengths), ["_tree", "_node"])
        .groupBy(rows.columns)
        .agg(
            F.pow(
                0.5, F.sum("_length") * PATH_UNIT / forest.trees / expected_length
            ).alias("score")
        )
    )


def _average_path_length(row_count: Column) -> Column:
    """Return the expected number of random splits needed to isolate one of `row_count` rows."""
    approximation = 2 * (
        F.log(row_count - 1) + np.euler_gamma - (row_count - 1) / row_count
    )
    return F.when(row_count > 2, approximation).otherwise(row_count - 1)
