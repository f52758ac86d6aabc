"""An LSH forest (Bawa, Condie and Ganesan, WWW 2005): prefix tries of MinHash signatures.

In each tree a set has a label of DEPTH one-byte MinHash values. The sorted labels form an implicit
trie: a node at depth d is a run of labels with a common d-byte prefix. Two sets with Jaccard
similarity s share such a node with probability s ** d, so moving towards the root increases recall
at the cost of more false positives.
"""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.buffers import GOLDEN_GAMMA, mix64
from orderloom.llm.shingles import ShingleSets

DEPTH = 8


@dataclass(frozen=True)
class ForestConfig:
    """The number of `trees`, and the target `recall` for pairs at or above the threshold."""

    trees: int = 32
    recall: float = 0.9999

    def labels(self, sets: ShingleSets) -> np.ndarray:
        """Compute each set's label in each tree, as a byte array of shape (sets, trees, DEPTH)."""
        seeds = np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64) * GOLDEN_GAMMA
        shingle_hashes = (sets.members >> 32).astype(np.uint32)
        minhashes = np.empty((len(seeds), len(sets.sizes)), np.uint32)
        for minhash_row, multiplier in zip(
            minhashes, mix64(seeds).astype(np.uint32) | 1
        ):
            np.minimum.reduceat(
                shingle_hashes * multiplier, sets.bounds[:-1], out=minhash_row
            )
        label_bytes = (mix64(minhashes.T + seeds) >> 56).astype(np.uint8, order="C")
        return label_bytes.reshape(-1, self.trees, DEPTH)

    def miss_chance(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair this similar collides in no tree at this depth."""
        return (1 - similarity**depth) ** self.trees

    def meeting_depth(self, threshold: float) -> int:
        """Return the longest prefix length that meets the target recall at the threshold."""
        for depth in range(DEPTH, 0, -1):
            if self.miss_chance(threshold, depth) <= 1 - self.recall:
                return depth
        raise ValueError(
            f"{self.trees} trees are too few for this recall at {threshold}"
        )

    def climb(
        self,
        left: np.ndarray,
        right: np.ndarray,
        eligible: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return a mask of the candidates among the `eligible[left, right]` pairs of labelled sets.

        Each set starts at its leaves and shortens its prefix in all trees at once. It stops when
        the probability of missing any match among its remaining pairs is at most 1 - recall. A set
        with no remaining pairs stops immediately, and one with many ascends furthest.
        """
        labels = np.concatenate([left, right]).view(">u8")[:, :, 0].T.astype(np.uint64)
        order = np.argsort(labels, axis=1)
        tries = np.take_along_axis(labels, order, axis=1)
        adjacent_xor = tries ^ np.roll(tries, 1, axis=1)
        candidates = np.zeros_like(eligible)
        active = eligible
        nodes = np.empty(labels.shape, np.min_scalar_type(labels.shape[1]))
        for depth in range(DEPTH, -1, -1):
            is_node_start = adjacent_xor >> 8 * (DEPTH - depth) != 0
            np.put_along_axis(nodes, order, np.cumsum(is_node_start, axis=1), axis=1)
            candidates |= active & _share_a_node(
                nodes[:, : len(left)], nodes[:, len(left) :]
            )
            remaining = eligible & ~candidates
            miss_probability = self.miss_chance(threshold, depth)
            n_remaining = np.maximum(
                remaining.sum(axis=1, keepdims=True), remaining.sum(axis=0)
            )
            active = remaining & (n_remaining * miss_probability > 1 - self.recall)
            if not active.any():
                break
        return candidates


def _share_a_node(
    left: np.ndarray, right: np.ndarray, batch_size: int = 64
) -> np.ndarray:
    batches = (
        left[:, start : start + batch_size, None]
        for start in range(0, left.shape[1], batch_size)
    )
    return np.concatenate(
        [(batch == right[:, None, :]).any(axis=0) for batch in batches]
    )
