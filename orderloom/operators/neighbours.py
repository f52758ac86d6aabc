"""Approximate cosine nearest neighbours for sparse vectors, linear in the number of vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.ranking import top_k
from orderloom.session import shuffle_partitions

# Number of top features that make up a vector's sort key in each ordering.
SIGNATURE_LENGTH = 8

# Each ordering scales each feature by a random factor from exp(-WEIGHT_BIAS) to exp(WEIGHT_BIAS).
WEIGHT_BIAS = 0.5


def find_cosine_neighbours(
    entries: DataFrame, k: int, *, orderings: int = 3, block_rows: int = 256
) -> DataFrame:
    """Return (id, rank, neighbour, similarity) for each vector's `k` approximate neighbours.

    `entries` has one (id, feature, weight) row per positive coordinate. Vectors are sorted by their
    highest-weighted features so that similar ones are adjacent, then split into blocks of
    `block_rows` to `2 * block_rows` rows. One matrix product per block finds each vector's best
    matches within it. Each of the `orderings` weights features differently, recovering neighbours
    that block boundaries separate in the others.

    Blocks are assigned by position, so large runs of identical vectors are split like any others.
    Similarities are exact; only the choice of neighbours is approximate.
    """
    coordinate = F.struct(F.xxhash64("feature").alias("feature"), "weight")
    vectors = entries.groupBy("id").agg(F.collect_list(coordinate).alias("vector"))

    def build_sort_key(entry: Column) -> Column:
        feature_hash = F.xxhash64("ordering", entry["feature"])
        scale = F.exp(feature_hash / 2.0**63 * WEIGHT_BIAS)
        return F.struct(
            (-entry["weight"] * scale).alias("strength"), feature_hash.alias("luck")
        )

    signature = F.slice(
        F.sort_array(F.transform("vector", build_sort_key)), 1, SIGNATURE_LENGTH
    )["luck"]
    with_signatures = vectors.withColumn(
        "ordering", F.explode(F.lit(list(range(orderings))))
    ).select(
        "ordering",
        "id",
        F.col("vector.feature").alias("features"),
        F.col("vector.weight").alias("weights"),
        signature.alias("signature"),
    )
    block_rows = max(block_rows, k + 1)
    num_blocks = F.greatest(integer_divide("group_size", block_rows), F.lit(1))
    block_id = F.least(
        integer_divide(F.col("position") - 1, block_rows), num_blocks - 1
    )
    candidates = (
        add_row_numbers(
            with_signatures, ["ordering"], ["signature", "id"], few_groups=True
        )
        .select("ordering", block_id.alias("block"), "id", "features", "weights")
        .repartition(shuffle_partitions(entries.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            _make_block_search(k), "id BIGINT, neighbour BIGINT, similarity DOUBLE"
        )
        .repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    nearest = top_k(candidates, ["id"], [F.desc("similarity"), "neighbour"], k)
    return nearest.select("id", "rank", "neighbour", "similarity")


def _make_block_search(k: int) -> Callable[[pa.Table], pa.Table]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def search(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        features = block["features"].combine_chunks()
        unique_features, columns = np.unique(
            features.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(ids), len(unique_features)))
        rows = features.value_parent_indices().to_numpy()
        matrix[rows, columns] = block["weights"].combine_chunks().flatten().to_numpy()
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        cosines = matrix @ matrix.T
        np.fill_diagonal(cosines, -np.inf)

        all_indexes = np.arange(len(ids))
        nearest = np.empty((min(k, len(ids) - 1), len(ids)), dtype=np.int64)
        similarity = np.empty(nearest.shape)
        for rank in range(len(nearest)):
            nearest[rank] = cosines.argmax(axis=1)
            similarity[rank] = cosines[all_indexes, nearest[rank]]
            cosines[all_indexes, nearest[rank]] = -np.inf
        return pa.table(
            {
                "id": np.tile(ids, len(nearest)),
                "neighbour": ids[nearest.ravel()],
                "similarity": np.minimum(similarity.ravel(), 1.0),
            }
        )

    return search
