"""Validate forecast reconciliation against a dense least-squares solution."""

from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models.unit_plan import reconciled_forecast
from orderloom.operators import reconciliation
from orderloom.operators.reconciliation import build_group_keys, reconcile
from tests.compare import connect_duckdb
from tests.tables import create_df

CROSSED_LEVELS = {
    "cell": ["row", "column", "half"],
    "row": ["row"],
    "half": ["half"],
    "all": [],
}


def dense_solution(folder: str) -> dict[tuple, tuple[float, float]]:
    sales = connect_duckdb(folder).sql(
        """
        SELECT product_id, category, region, (ordered_at::DATE - DATE '2025-03-31') // 7, quantity
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers USING (order_id)
        JOIN products USING (product_id)
        LEFT JOIN accounts USING (account_id)
        WHERE quantity > 0 AND ordered_at >= '2025-03-31' AND ordered_at < '2025-06-30'"""
    )
    weekly_units = defaultdict(lambda: np.zeros(13))
    members = defaultdict(set)
    cells = {}
    for product, category, region, week, quantity in sales.fetchall():
        for group in [
            ("product_region", product, None, region),
            ("product", product, None, None),
            ("category_region", None, category, region),
            ("category", None, category, None),
            ("region", None, None, region),
            ("total", None, None, None),
        ]:
            weekly_units[group][week] += quantity
            members[group].add(cells.setdefault((product, region), len(cells)))
    summing_matrix = np.array(
        [[cell in ids for cell in cells.values()] for ids in members.values()], float
    )
    base_forecasts = np.median(list(weekly_units.values()), axis=1)
    return dict(
        zip(
            weekly_units,
            zip(
                base_forecasts,
                summing_matrix @ np.linalg.lstsq(summing_matrix, base_forecasts)[0],
            ),
        )
    )


@pytest.mark.parametrize("data", ["odd", "tiny"])
def test_forecasts_are_coherent_and_match_least_squares(spark, request, data):
    folder = request.getfixturevalue(data)
    rows = reconciled_forecast(spark, folder).collect()
    expected = dense_solution(folder)
    assert len(rows) == len(expected) > 100
    totals = defaultdict(float)
    for row in rows:
        assert row[4:] == pytest.approx(expected[row[:4]], abs=1e-3)
        totals[row.level] += row.forecast
    assert list(totals.values()) == pytest.approx([totals["total"]] * 6, rel=1e-9)


def check_reconciliation(spark, levels: dict, chain: list[str], **options) -> bool:
    """Check a sparse grid against the dense solution; return whether the iterative solver ran."""
    coordinates = [
        (row, column, column % 2) for row in range(4) for column in range(row, 7)
    ]
    cells = create_df(spark, "row long, column long, half long", coordinates)
    groups = cells.select(F.explode(build_group_keys(levels)).alias("group")).distinct()
    estimates = groups.withColumn("base", F.pmod(F.xxhash64("group"), F.lit(100)))
    with mock.patch.object(
        reconciliation, "_solve", wraps=reconciliation._solve
    ) as solve_spy:
        actual = reconcile(cells, estimates, levels, chain, **options).collect()
    cell_records = [dict(zip(cells.columns, coordinate)) for coordinate in coordinates]
    summing_matrix = np.array(
        [
            [
                all(cell[name] == group[name] for name in levels[group.level])
                for cell in cell_records
            ]
            for group, _, _ in actual
        ],
        float,
    )
    expected = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix, [row.base for row in actual])[0]
    )
    assert [row.reconciled for row in actual] == pytest.approx(expected, abs=1e-3)
    return solve_spy.called


def test_few_cell_types_skip_iterative_solver(spark, spread):
    assert not check_reconciliation(spark, CROSSED_LEVELS, ["half", "all"])
    assert not check_reconciliation(
        spark, {"cell": ["row", "column"], "all": []}, ["all"]
    )


def test_many_cell_types_fall_back_to_iterative_solver(spark):
    assert check_reconciliation(spark, CROSSED_LEVELS, ["half", "all"], max_kinds=1)


def test_iterative_solver_converges_from_poor_initial_guess(spark):
    with mock.patch.object(
        reconciliation, "_upper_pulls", return_value=np.array([3.0, 50.0])
    ):
        assert check_reconciliation(spark, CROSSED_LEVELS, ["half", "all"])
