"""Validate the skyline against brute-force comparison, and test how rounding affects dominance."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from orderloom.operators.skyline import _prune_dominated_cells, skyline
from orderloom.plans.finance.key_accounts import unbeaten_customers
from tests.tables import create_df, table

POINT_SCHEMA = "id BIGINT, x BIGINT, y BIGINT, z BIGINT, w BIGINT"
DISTRIBUTIONS = ["independent", "opposed", "flat", "beyond doubles"]


def generate_points(distribution: str) -> np.ndarray:
    x, y, z, w = np.random.default_rng(0).integers(0, 300, (4, 2400))
    distributions = {
        "independent": (x, y, z),
        "opposed": (x, y, z % 9 - x - y),
        "flat": (x, y % 5 - x, 0 * z),
        "beyond doubles": (2**62 + x, -(2**62) - x + y % 3, z % 2),
    }
    points = np.column_stack([*distributions[distribution], w % 3])
    points[::3] = points[points[:, 2].argmax()]
    return points


@pytest.mark.parametrize(
    "shape, criteria",
    [*product(DISTRIBUTIONS, ["xyz", "xyzw"]), ("flat", "xy"), ("flat", "x")],
)
def test_skyline_returns_exactly_the_non_dominated_rows(spark, spread, shape, criteria):
    rows = [(n, *point) for n, point in enumerate(generate_points(shape).tolist())]
    points = generate_points(shape)[:, : len(criteria)]
    dominated_mask = [
        ((points >= p).all(axis=1) & (points > p).any(axis=1)).any() for p in points
    ]
    input_df = create_df(spark, POINT_SCHEMA, [*rows, (-1, None, 999, 999, 999)])
    result = skyline(input_df, list(criteria), block_rows=20)
    assert sorted(result.collect()) == [
        row for row, dominated in zip(rows, dominated_mask) if not dominated
    ]


def test_skyline_containing_half_of_a_large_input(spark):
    # Points on this plane never dominate each other, but each dominates its own copy at z - 1.
    x, y = (f"pmod(xxhash64(id DIV 2, '{axis}'), 1000000000)" for axis in "xy")
    points = spark.range(100_000).selectExpr(
        "id", f"{x} AS x", f"{y} AS y", "-x - y - id % 2 AS z"
    )
    result = skyline(points, list("xyz"))
    assert result.selectExpr("count(*)", "max(id % 2)").first() == (50_000, 0)


def test_cell_pruning_removes_most_points(spark):
    points = spark.range(200_000).selectExpr(
        *[f"xxhash64(id, '{n}') AS {n}" for n in "xyz"]
    )
    candidates, _, _ = _prune_dominated_cells(points, list("xyz"))
    assert candidates.count() < 20_000


def test_growth_is_rounded_exactly_before_customers_are_compared(spark):
    # Growth is just below, exactly at and well above 0.00005, followed by negative boundary cases.
    changes = ["49999999.99", "50000000", "149999999.99", "-49999999.99", "-50000000"]
    headers, lines = [], []
    for account, change in enumerate(map(Decimal, changes)):
        for year, amount in ((2024, Decimal(10**12)), (2025, 10**12 + change)):
            ordered_at = datetime(year, 7 if year == 2024 else 6, max(account, 2))
            headers.append((len(lines), account, ordered_at))
            lines.append((len(lines), 1, 1, amount))
    tables = {
        "order_headers": table(
            spark, "order_headers", "order_id account_id ordered_at", *headers
        ),
        "order_lines": table(
            spark, "order_lines", "order_id line_no quantity amount", *lines
        ),
        "product_costs": table(spark, "product_costs", ""),
    }
    assert sorted(unbeaten_customers(spark, tables).collect()) == [
        (1, 0.0, 0.0001, 28),
        (2, 0.0, 0.0001, 28),
        (3, 0.0, 0.0, 27),
        (4, 0.0, -0.0001, 26),
    ]
