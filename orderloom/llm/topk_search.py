"""Exact top-k inner-product search using the No Random Access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (PODS 2001).
Candidates are partitioned into shards and queries into blocks. Each task takes one shard and one
block, builds a sorted list per dimension of the shard, and scans the lists in lockstep. Unread
components lie between the last values read, which gives lower and upper bounds on each score. A
query finishes when no candidate outside its top k has an upper bound that reaches the k-th largest
lower bound.

Bounds are computed as doubles. A rounding error margin is added only for pairs too large to be
exact, so an outlier does not slow down other pairs. Candidates that survive pruning are scored with
integer arithmetic.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName
from orderloom.llm.buffers import group_indices, concat_ranges
from orderloom.llm.runtime import map_groups
from orderloom.operators.ranking import get_first_per_group, top_k
from orderloom.sources.workspace import materialize_with_metrics

# An integer sum is exact as long as the absolute values of its terms total less than these limits.
DOUBLE_EXACT_LIMIT = 2.0**52
LONG_EXACT_LIMIT = 2.0**62
QUERY_BATCH_SIZE = 64
PAIR_BATCH_SIZE = 1 << 14

# If a score is above or below the range of a long, `overflow` is 1 or -1 and `score` is null.
SCORES_SCHEMA = "query_id long, vec_id long, score long, overflow long"


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) as a double; null if x is null or non-finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return (
            F.when(F.abs(scaled) < DOUBLE_EXACT_LIMIT, F.floor(scaled).cast("double"))
            .when(F.abs(scaled) < np.inf, scaled)
            .when(
                F.abs(value) < np.inf,
                F.raise_error("a scaled component exceeds a double"),
            )
        )

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and an integer-valued `vector`, stored as integers or as doubles on
    both sides. Ties are broken by the smaller id. `skip_own` excludes the candidate with the same
    id as the query. Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated
    by id, keeping the smallest vector. Rows with a null id, vector or component are dropped.
    Components may have any magnitude; an error is raised only if a returned score overflows a long.
    Other columns are ignored, and the result is empty if either input is empty.

    Both inputs are hash-partitioned by id, so identical vectors do not cause skew. Each task holds
    about `shard_rows` candidates and `block_rows` queries, and emits `k` rows per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _assign_partitions(queries, block_rows)
    candidates, num_shards = _assign_partitions(candidates, shard_rows)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    query_tiles = queries.withColumnRenamed("part", "block").withColumn(
        "shard", explode_range(num_shards)
    )
    candidate_tiles = candidates.withColumnRenamed("part", "shard").withColumn(
        "block", explode_range(num_blocks)
    )
    tiles = query_tiles.withColumn("asks", F.lit(True)).unionByName(
        candidate_tiles.withColumn("asks", F.lit(False))
    )
    search = partial(_search_tile, k=k, skip_own=skip_own)
    scored = map_groups(tiles, ["shard", "block"], search, SCORES_SCHEMA)
    ranked = top_k(
        scored, ["query_id"], [F.desc("overflow"), F.desc("score"), "vec_id"], k
    )
    score = F.coalesce(
        "score", F.raise_error("one of the best scores does not fit a long")
    )
    return ranked.select(
        "query_id", F.col("rank").cast("int"), "vec_id", score.alias("score")
    )


def prune_candidates(
    queries: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray, k: int
) -> int:
    """Prune `candidate_mask[query, vector]` in place to each query's top `k`; ties keep the first.

    Extra candidates remain only if their scores are too large and too close to order in double
    precision. Returns the number of entries read from each sorted list.
    """
    num_vectors, num_read = len(vectors), 0
    scan = _scan_sorted_lists(vectors)
    query_l1_norms = np.abs(queries).sum(axis=1)
    relative_error = (vectors.shape[1] + 8) * np.finfo(float).eps
    while num_read < num_vectors and len(
        pending := np.flatnonzero(candidate_mask.sum(axis=1) > k)
    ):
        num_read, mins, maxs = next(scan)
        # Double the scores to keep them integral, and scale them so the index can break ties.
        centres = (mins + maxs) * num_vectors
        radii = (maxs - mins) * num_vectors
        max_abs = (np.abs(centres) + radii).max(axis=1, initial=0)
        for query_idx in np.array_split(pending, ceil(len(pending) / QUERY_BATCH_SIZE)):
            active_idx = np.flatnonzero(candidate_mask[query_idx].any(axis=0))
            pair_idx = np.ix_(query_idx, active_idx)
            is_active = candidate_mask[pair_idx]
            midpoint = queries[query_idx] @ centres[active_idx].T - active_idx
            margin = np.abs(queries[query_idx]) @ radii[active_idx].T
            if (
                not query_l1_norms[query_idx].max() * max_abs[active_idx].max()
                < DOUBLE_EXACT_LIMIT
            ):
                magnitudes = np.outer(query_l1_norms[query_idx], max_abs[active_idx])
                margin += np.where(
                    magnitudes < DOUBLE_EXACT_LIMIT, 0, magnitudes * relative_error
                )
                midpoint = np.nan_to_num(midpoint)
                margin = np.where(np.isnan(margin), np.inf, margin)
            lower_bounds = np.where(is_active, midpoint - margin, -np.inf)
            kth_lower_bound = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
            candidate_mask[pair_idx] = is_active & (
                midpoint + margin >= kth_lower_bound
            )
    return num_read


def _scan_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (entries read, component lower bounds, component upper bounds) per sorted-access step.

    Query weights can be positive or negative, so each step reads from both ends of the lists,
    consuming half of the remaining entries.
    """
    count = len(vectors)
    order = np.argsort(vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, order, axis=0)
    known = np.zeros_like(vectors)
    seen = np.zeros(vectors.shape, bool)
    depth = 0
    while 2 * depth < count:
        next_depth = depth + max(1, (count - 2 * depth) // 4)
        for segment in (
            slice(depth, next_depth),
            slice(count - next_depth, count - depth),
        ):
            np.put_along_axis(known, order[segment], sorted_values[segment], axis=0)
            np.put_along_axis(seen, order[segment], True, axis=0)
        depth = next_depth
        lower = sorted_values[depth - 1]
        upper = sorted_values[count - depth]
        yield min(2 * depth, count), np.where(seen, known, lower), np.where(
            seen, known, upper
        )


def _assign_partitions(df: DataFrame, rows_per_partition: int) -> tuple[DataFrame, int]:
    is_float = dict(df.dtypes)["vector"] in ("array<float>", "array<double>")
    vector = F.col("vector").cast("array<double>" if is_float else "array<long>")
    typed = df.select(F.col("vec_id").cast("long"), vector)
    valid = typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x - x == 0)
    )
    deduplicated, metrics = materialize_with_metrics(
        get_first_per_group(valid, ["vec_id"], ["vector"]), rows=F.count("*")
    )
    num_partitions = max(1, ceil(metrics["rows"] / rows_per_partition))
    return (
        deduplicated.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _search_tile(tile: pa.Table, k: int, skip_own: bool) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    matrix = _pad_vectors(tile["vector"].combine_chunks())
    queries = matrix[is_query]
    vectors = matrix[~is_query]
    candidate_mask = (ids[is_query, None] != ids[~is_query]) | (not skip_own)
    with np.errstate(over="ignore", invalid="ignore"):
        prune_candidates(
            queries.astype(float), vectors.astype(float), candidate_mask, k
        )
        pairs = np.nonzero(candidate_mask)
        batches = np.array_split(
            np.stack(pairs), len(pairs[0]) // PAIR_BATCH_SIZE + 1, axis=1
        )
        scores = np.concatenate(
            [
                _inner_products(queries[query_idx], vectors[vec_idx])
                for query_idx, vec_idx in batches
            ]
        )
    overflow = (scores >= 2**63).astype(np.int64) - (scores < -(2**63))
    int64_scores = pa.array(
        np.where(overflow, 0, scores).astype(np.int64), mask=overflow != 0
    )
    id_columns = {
        "query_id": ids[is_query][pairs[0]],
        "vec_id": ids[~is_query][pairs[1]],
    }
    return pa.table(id_columns | {"score": int64_scores, "overflow": overflow})


def _pad_vectors(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), components.dtype)
    matrix[group_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, using Python integers only where a long could overflow."""
    fits_long = np.abs(left.astype(float) * right).sum(axis=1) < LONG_EXACT_LIMIT
    scores = (left.astype(np.int64) * right.astype(np.int64)).sum(axis=1).astype(object)
    to_python_int = np.frompyfunc(int, 1, 1)
    scores[~fits_long] = (
        to_python_int(left[~fits_long]) * to_python_int(right[~fits_long])
    ).sum(axis=1)
    return scores
