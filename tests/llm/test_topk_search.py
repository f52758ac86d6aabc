"""Tests for top-k inner product search against brute-force scoring of all pairs."""

from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from orderloom.llm.queries import nearest_vectors
from orderloom.llm.topk_search import prune_candidates, top_inner_products
from tests.llm.corpora import create_df_with_conflicts

VECTOR_SCHEMA = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored_candidates = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(scored_candidates)[:k], 1
        ):
            yield query_id, rank, vec_id, -negated_score


def small_matrices(num_rows_strategy):
    return arrays(
        np.int64, st.tuples(num_rows_strategy, st.just(3)), elements=st.integers(-3, 3)
    )


@settings(deadline=None)
@given(
    small_matrices(st.integers(1, 4)),
    small_matrices(st.integers(1, 30)),
    st.integers(1, 6),
)
def test_pruning_retains_exactly_top_k(queries, vectors, k):
    candidate_mask = np.ones((len(queries), len(vectors)), bool)
    prune_candidates(queries.astype(float), vectors.astype(float), candidate_mask, k)
    top_k_indices = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert [np.flatnonzero(row).tolist() for row in candidate_mask] == np.sort(
        top_k_indices
    ).tolist()


def test_pruning_stops_early_when_remaining_candidates_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-5, 5, (1000, 8)).astype(float)
    vectors[[3, 500, 999]] += 100
    candidate_mask = np.ones((1, 1000), bool)
    assert prune_candidates(np.ones((1, 8)), vectors, candidate_mask, 3) <= 500
    assert np.flatnonzero(candidate_mask).tolist() == [3, 500, 999]


def test_top_k_handles_multiple_tiles_ties_and_edge_case_vectors(spark, spread):
    valid_rows = list(
        enumerate(np.random.default_rng(1).integers(-4, 5, (90, 6)).tolist(), -5)
    )
    valid_rows += [(100 + i, [4, 4, 4, 4, 4, 4]) for i in range(45)]
    valid_rows += [
        (200, []),
        (201, [9]),
        (202, [0] * 9 + [1]),
        (203, [2**31]),
        (204, [-(2**31) + 1]),
    ]
    invalid_rows = [(None, [99]), (300, None), (301, [99, None]), (201, [50])]
    queries = valid_rows[::7] + valid_rows[-5:]
    valid_rows += [(210 + n, [0, 2**58 + n % 4, n]) for n in range(20)] + [
        (230, [-(2**31) - 5])
    ]
    result_df = top_inner_products(
        create_df_with_conflicts(
            spark, VECTOR_SCHEMA, queries + queries[:2] + invalid_rows
        ),
        create_df_with_conflicts(
            spark, VECTOR_SCHEMA, valid_rows + valid_rows[:9] + invalid_rows
        ),
        5,
        shard_rows=25,
        block_rows=10,
    )
    assert sorted(result_df.collect()) == sorted(
        brute_force_top_k(queries, valid_rows, 5)
    )


def test_components_are_floored_and_invalid_vectors_are_excluded(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (0, [-0.001, 1.0]),
        (1, [1.0, 0.5]),
        (2, [nan, 1.0]),
        (3, [1.0, -infinity]),
        (50, None),
    ]
    embeddings_df = create_df_with_conflicts(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )
    result_df = nearest_vectors(spark, {"embeddings": embeddings_df})
    assert result_df.collect() == [(0, 1, 1, -256 + 256 * 128)]


def test_large_components_are_scored_and_result_overflow_raises(spark):
    rows = [
        (0, [1.0, 0, 0]),
        (50, [0, 1e7, 0]),
        (1, [1e7, 0, 0]),
        (2, [0.5, 1.0, 2.0**120]),
    ]
    rows += [(3, [-(2.0**120), -(2.0**120), 0])] + [
        (n, [1 / n, n, 0]) for n in (4, 8, 16)
    ]
    embeddings_df = create_df_with_conflicts(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )
    quantized_rows = [
        (vec_id, [int(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    result_df = nearest_vectors(spark, {"embeddings": embeddings_df})
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(quantized_rows[:2], quantized_rows, 5)
    )
    with pytest.raises(Exception, match="does not fit a long"):
        nearest_vectors(spark, {"embeddings": embeddings_df}, k=7).collect()


def test_outliers_do_not_loosen_bounds_for_other_vectors():
    vectors = np.random.default_rng(2).integers(-2, 3, (3000, 4)).astype(float)
    vectors[7, 0] = 1e30
    queries = vectors[:20]
    candidate_mask = np.ones((20, 3000), bool)
    prune_candidates(queries, vectors, candidate_mask, 5)
    assert np.delete(candidate_mask, 7, axis=0).sum(axis=1).max() <= 6


@pytest.mark.parametrize("queries, candidates", [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    input_dfs = create_df_with_conflicts(
        spark, VECTOR_SCHEMA, queries
    ), create_df_with_conflicts(spark, VECTOR_SCHEMA, candidates)
    assert top_inner_products(*input_dfs, 3).collect() == []
