"""Histogram-based gradient-boosted decision trees for binary classification.

As in LightGBM (Ke et al., NIPS 2017), each feature is binned once, and a node's best split is
found from its per-bin gradient sums. Histograms are built for only one child of each node; the
sibling's are obtained by subtraction from the parent's.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: tree count, depth, bin count, learning rate and regularization.

    `ridge` is an L2 penalty that shrinks the values of small leaves toward zero. A split's gain
    must exceed `min_gain`.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    ridge: float = 1.0
    min_gain: float = 4.0

    def __post_init__(self):
        if (
            min(self.trees, self.depth, self.bins - 1) < 1
            or min(self.rate, self.ridge) <= 0
        ):
            raise ValueError(
                "need a tree, a level, two bins, and a positive rate and ridge"
            )


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees as arrays with a row per tree; node i has children 2i + 1 and 2i + 2.

    A sample goes right if its value for the node's feature exceeds the threshold, which is infinite
    for unsplit nodes. `values` holds each leaf's increment to the `base` logit, and `covers` holds
    the number of training samples in each leaf.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    covers: np.ndarray

    @classmethod
    def from_plain(cls, serialized: dict) -> Self:
        """Deserialize trees from the output of `to_plain`."""
        arrays = {
            name: np.array(serialized[name])
            for name in ("features", "values", "covers")
        }
        thresholds = np.array(serialized["thresholds"], float)
        thresholds[np.isnan(thresholds)] = np.inf
        return cls(serialized["base"], thresholds=thresholds, **arrays)

    def to_plain(self) -> dict:
        """Serialize losslessly to a JSON-compatible dict. Infinite thresholds become None."""
        thresholds = np.where(np.isinf(self.thresholds), None, self.thresholds)
        fields = vars(self) | {"thresholds": thresholds}
        return {name: np.asarray(value).tolist() for name, value in fields.items()}

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities. Traversal is vectorized over samples and trees."""
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        *_, leaves = self._descent(samples)
        return _sigmoid(
            self.base
            + self.values[tree_indices, leaves - num_internal_nodes].sum(axis=1)
        )

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Compute feature contributions to each sample's logit, relative to the training mean.

        At each split on the decision path, the change in mean leaf value is attributed to the split
        feature. A sample's contributions therefore sum exactly to its deviation from the mean logit.
        """
        tree_indices = np.arange(len(self.features))
        node_means = self._mean_values()
        attributions = np.zeros(samples.shape)
        sample_indices = np.arange(len(samples))[:, None]
        for nodes, children in pairwise(self._descent(samples)):
            deltas = (
                node_means[tree_indices, children] - node_means[tree_indices, nodes]
            )
            np.add.at(
                attributions,
                (sample_indices, self.features[tree_indices, nodes]),
                deltas,
            )
        return attributions

    def _descent(self, samples: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each sample's node index in each tree, level by level from root to leaf."""
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int32)
        yield nodes
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes + 1 + (feature_values > self.thresholds[tree_indices, nodes])
            )
            yield nodes

    def _mean_values(self) -> np.ndarray:
        """Compute the cover-weighted mean leaf value under each node of each tree."""
        leaf_stats = np.array([self.values * self.covers, self.covers])
        means = []
        for level in range(self.values.shape[1].bit_length()):
            sums, covers = leaf_stats.reshape(2, len(self.values), 2**level, -1).sum(
                axis=-1
            )
            means.append(sums / np.maximum(covers, 1))
        return np.hstack(means)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> FlatTrees:
    """Minimize logistic loss with one Newton step per tree. With no data, the model predicts 0.5."""
    edges = np.array([_bin_edges(values, config.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(*edges_and_values)
            for edges_and_values in zip(edges, samples.T)
        ]
    )
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), base_logit)
    trees = []
    for _ in range(config.trees):
        probabilities = _sigmoid(logits)
        grad_hess = np.array(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        features, split_bins, leaves = _grow_tree(binned, grad_hess, config)
        gradient, hessian = (
            np.bincount(leaves, weights, 2**config.depth) for weights in grad_hess
        )
        values = -config.rate * gradient / (hessian + config.ridge)
        logits += values[leaves]
        covers = np.bincount(leaves, minlength=len(values))
        trees.append((features, edges[features, split_bins], values, covers))
    return FlatTrees(base_logit, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges at midpoints between adjacent values, padded with infinity.

    Most edges are at quantiles. A few go in the widest gaps, which may separate rare groups.
    """
    unique_values, counts = np.unique(values.astype(np.float64), return_counts=True)
    split_indices = np.arange(len(unique_values) - 1)
    if len(unique_values) > num_bins:
        widest_gaps = np.argsort(-np.diff(unique_values), kind="stable")[
            : num_bins // 8
        ]
        quantiles = np.linspace(
            0, len(values), num_bins - len(widest_gaps), endpoint=False
        )[1:]
        split_indices = np.intersect1d(
            split_indices,
            [*widest_gaps, *np.searchsorted(np.cumsum(counts), quantiles)],
        )
    edges = (unique_values[split_indices] + unique_values[split_indices + 1]) / 2
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, grad_hess: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a single tree level by level.

    Returns each internal node's feature and split bin (the last bin that goes left), and each
    sample's leaf index.
    """
    sample_indices = np.arange(binned.shape[1])
    nodes = np.zeros_like(sample_indices)
    features = []
    split_bins = []
    histograms = _histograms(binned, grad_hess, nodes, 1, config.bins)
    for level in range(config.depth):
        if level:
            right_indices = np.flatnonzero(nodes & 1)
            right_histograms = _histograms(
                binned[:, right_indices],
                grad_hess[:, right_indices],
                nodes[right_indices] >> 1,
                len(histograms),
                config.bins,
            )
            histograms = np.stack(
                [histograms - right_histograms, right_histograms], axis=1
            ).reshape(-1, *histograms.shape[1:])
        feature, split_bin = _best_splits(histograms, config)
        nodes = 2 * nodes + (binned[feature[nodes], sample_indices] > split_bin[nodes])
        features.append(feature)
        split_bins.append(split_bin)
    return np.concatenate(features), np.concatenate(split_bins), nodes


def _histograms(
    binned: np.ndarray,
    grad_hess: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Build gradient and Hessian histograms of shape (nodes, 2, features, bins)."""
    flat_bins = binned + nodes * num_bins
    sums = np.array(
        [
            [
                np.bincount(feature_bins, weights, num_nodes * num_bins)
                for feature_bins in flat_bins
            ]
            for weights in grad_hess
        ]
    )
    return sums.reshape(2, len(binned), num_nodes, num_bins).transpose(2, 0, 1, 3)


def _best_splits(
    histograms: np.ndarray, config: BoostingConfig
) -> tuple[np.ndarray, np.ndarray]:
    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[:, 0] ** 2 / (sums[:, 1] + config.ridge)

    left = np.cumsum(histograms, axis=-1)
    parent = left[..., -1:]
    gains = (score_leaf(left) + score_leaf(parent - left) - score_leaf(parent)).reshape(
        len(histograms), -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), config.bins)
    return feature, np.where(
        gains.max(axis=1) > config.min_gain, split_bin, config.bins - 1
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
