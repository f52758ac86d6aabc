"""Test the isolation forest against a reference traversal, synthetic outliers and rare orders."""

from collections import Counter
from math import ceil, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models.outliers import unusual_orders
from orderloom.operators.isolation import IsolationForest, add_isolation_scores
from tests.compare import assert_matches_sql
from tests.tables import create_df, load_dataframes

ORDERS_SQL = """
    SELECT order_id, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE / units AS unit_price,
           sum(amount * coalesce(discount, 0))::DOUBLE / sum(amount)::DOUBLE AS discount
    FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
    WHERE quantity > 0 AND amount > 0 AND ordered_at < '2025-07-01'
    GROUP BY order_id"""


def compute_outlier_scores(
    spark, points: np.ndarray, forest: IsolationForest
) -> np.ndarray:
    df = create_df(
        spark, "id BIGINT, x DOUBLE, y DOUBLE", [(n, *p) for n, p in enumerate(points)]
    )
    scored_df = add_isolation_scores(df, "id", [F.col("x"), F.col("y")], forest)
    return np.array([row.score for row in sorted(scored_df.collect())])


def test_scores_match_reference_tree_traversal(spark):
    def avg_path_length(n: int) -> float:
        return 2 * (log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else n - 1

    def find_leaf(point: np.ndarray, tree: dict) -> tuple[int, int]:
        node, depth = 1, 0
        while depth < 5 and (threshold := tree["_cuts"][node]) < np.inf:
            node = 2 * node + (point[tree["_features"][node]] > threshold)
            depth = depth + 1
        return node, depth

    points = np.random.default_rng(0).integers(0, 12, (300, 2)).astype(float) ** 2
    forest = IsolationForest(trees=10, tree_rows=40, depth=5)
    path_lengths = []
    for tree in forest.grow(points).to_pylist():
        leaves = [find_leaf(point, tree) for point in points]
        leaf_sizes = Counter(leaves)
        path_lengths.append(
            [leaf[1] + avg_path_length(leaf_sizes[leaf]) for leaf in leaves]
        )
    expected = 0.5 ** (np.mean(path_lengths, axis=0) / avg_path_length(300))
    assert compute_outlier_scores(spark, points, forest) == pytest.approx(expected)


def test_multivariate_outliers_score_highest(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.uniform(-1, 1, (20_000, 1)) + rng.uniform(-0.1, 0.1, (20_000, 2))
    points[::3] = points[1]
    points[:4] = [(-0.8, 0.8), (0.7, -0.9), (-0.6, 0.9), (0.9, -0.7)]
    assert set(
        np.argsort(-compute_outlier_scores(spark, points, IsolationForest()))[:4]
    ) == {0, 1, 2, 3}


@pytest.mark.parametrize("count, score", [(1, 1.0), (50, 0.5)])
def test_identical_points_get_same_score(spark, count, score):
    assert compute_outlier_scores(
        spark, np.ones((count, 2)), IsolationForest()
    ) == pytest.approx(score)


def test_orders_in_low_density_grid_cells_rank_highest(spark, small):
    result = unusual_orders(spark, small).toPandas()
    features = np.column_stack(
        [np.log(result.units), np.log(result.unit_price), result.discount]
    )
    cells = list(
        map(tuple, np.floor((features - features.mean(axis=0)) / features.std(axis=0)))
    )
    cell_counts = Counter(cells)
    is_rare = np.array([cell_counts[cell] <= len(result) / 1000 for cell in cells])
    assert (result.score.rank()[is_rare].mean() - (is_rare.sum() + 1) / 2) / (
        ~is_rare
    ).sum() > 0.97


def test_top_one_percent_is_flagged_regardless_of_partitioning(spark, odd, spread):
    result = unusual_orders(spark, odd)
    assert_matches_sql(result.drop("score", "flagged"), ORDERS_SQL, odd)
    rows = sorted(result.collect(), key=lambda row: (-row.score, row.order_id))
    assert [row.flagged for row in rows] == [
        n < ceil(len(rows) / 100) for n in range(len(rows))
    ]
    repartitioned = {
        name: df.repartition(3) for name, df in load_dataframes(spark, odd).items()
    }
    assert sorted(unusual_orders(spark, repartitioned).collect()) == sorted(rows)
