"""Test slice search against a full cube and changepoint detection against an unpruned search."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, product
from math import inf, log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.operators import slices
from orderloom.operators.changepoints import make_changepoint_detector
from orderloom.plans.reports.changes import sales_level_shifts
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import create_df

SALES_SCHEMA = (
    "a STRING, b BIGINT, c BIGINT, d BIGINT, before DECIMAL(22,2), after DECIMAL(22,2)"
)


def brute_force_cube_search(rows: list[tuple]) -> list[tuple]:
    rows_by_slice = defaultdict(list)
    for row in rows:
        for slice_key in set(product(*[(None, value) for value in row[:4]])):
            rows_by_slice[slice_key].append(row)
    sums = {
        key: [sum(Fraction(r[n]) for r in group) for n in (4, 5)]
        for key, group in rows_by_slice.items()
    }
    before, after = sums.pop((None,) * 4)
    growth = after / before if before else 1
    candidates = [
        (*key, before, after, after - growth * before)
        for key, (before, after) in sums.items()
        if all(
            value is None
            or rows_by_slice[key] != rows_by_slice[(*key[:n], None, *key[n + 1 :])]
            for n, value in enumerate(key)
        )
    ]
    candidates.sort(
        key=lambda row: (
            -abs(row[6]),
            [(value is not None, value) for value in row[:4]],
        )
    )
    return [(rank, *row[:6], float(row[6])) for rank, row in enumerate(candidates, 1)]


def run_cube_search(spark, rows: list[tuple], k: int) -> list[tuple]:
    top_slices = slices.find_top_deviating_slices(
        create_df(spark, SALES_SCHEMA, rows), list("abcd"), k
    ).collect()
    return [(*row[:5], *map(Fraction, row[5:7]), row.excess) for row in top_slices]


@pytest.mark.parametrize(
    "before, after",
    [
        (["0", "1", "-1", "2"], ["0", "1", "3"]),
        (["0"], ["0", "1"]),
        (
            ["-9999999999999999.98", "-0.01"],
            ["9999999999999999.99", "9999999999999999.98"],
        ),
    ],
)
def test_slice_search_handles_ties_zero_baseline_and_large_amounts(
    spark, spread, before, after
):
    choice = random.Random(0).choice
    rows = [
        (choice(["x", "X", "é", None]), choice([1, 2, 3, 4]), choice([1, 2]))
        for _ in range(120)
    ]
    rows = [
        (*row, row[1] % 2, Decimal(choice(before)), Decimal(choice(after)))
        for row in rows
    ]
    assert_same_rows(
        run_cube_search(spark, rows, 40), brute_force_cube_search(rows)[:40]
    )


def test_slice_search_finds_injected_anomaly_and_prunes_most_of_cube(
    spark, monkeypatch
):
    original_levels = slices._levels
    captured_levels = []
    monkeypatch.setattr(
        slices,
        "_levels",
        lambda *args: captured_levels.extend(original_levels(*args)) or captured_levels,
    )
    cells = product("pqrstu", range(6), range(6), range(6))
    rows = [
        (*key, Decimal(100), Decimal(900 if key[1:] == (1, 2, 3) else 110))
        for key in cells
    ]
    cube = brute_force_cube_search(rows)
    actual = run_cube_search(spark, rows, 3)
    assert_same_rows(actual, cube[:3])
    assert min(actual)[:5] == (1, None, 1, 2, 3)
    assert sum(level_df.count() for level_df in captured_levels) < len(cube) / 50


def segmentation_cost(
    series: np.ndarray, bounds: list[int], penalty_factor: float
) -> float:
    squared_error = sum(
        series[start:end].var() * (end - start) for start, end in pairwise(bounds)
    )
    return (
        squared_error
        + (len(bounds) - 2) * penalty_factor * log(len(series)) * series.var()
    )


def min_segmentation_cost(
    series: np.ndarray, min_length: int, penalty_factor: float
) -> float:
    penalty = penalty_factor * log(len(series)) * series.var()
    min_length = min(min_length, len(series))
    sums, square_sums = (np.append(0, np.cumsum(series**power)) for power in (1, 2))
    costs = np.append(-penalty, np.full(len(series), inf))
    for end in range(min_length, len(series) + 1):
        starts = np.arange(end - min_length + 1)
        squared_error = (
            square_sums[end]
            - square_sums[starts]
            - (sums[end] - sums[starts]) ** 2 / (end - starts)
        )
        costs[end] = (costs[starts] + squared_error).min() + penalty
    return costs[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(1, 12)), min_size=1, max_size=25),
    st.integers(1, 9),
    st.sampled_from([0, 0.1, 1, 3]),
)
def test_pruning_preserves_optimal_segmentation(runs, min_length, penalty_factor):
    series = np.repeat(*zip(*runs)).astype(float)
    bounds = make_changepoint_detector(min_length, penalty_factor)(series + 10**9)
    assert np.diff(bounds).min() >= min(min_length, len(series))
    min_cost = min_segmentation_cost(series, min_length, penalty_factor)
    assert segmentation_cost(series, bounds, penalty_factor) == pytest.approx(
        min_cost, abs=1e-7
    )


def test_detects_level_shifts_but_ignores_spikes_and_constant_series():
    noise = np.random.default_rng(0).poisson(3, 900).astype(float)
    detect = make_changepoint_detector(28, 3)
    assert detect(noise + 9 * (np.arange(900) >= 400)).tolist() == [0, 400, 900]
    assert detect(noise + 90 * (np.arange(900) == 400)).tolist() == [0, 900]
    assert detect(np.ones(900)).tolist() == [0, 900]
    assert detect(np.append(np.zeros(200_000), noise + 9)).tolist()[:2] == [0, 200_000]


@pytest.mark.parametrize("data", ["odd", "tiny"])
def test_sales_level_shifts_finds_optimal_segmentation_per_product(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    end_date = date(2025, 6, 30)
    daily_sales = connect_duckdb(folder).sql("""
        SELECT product_id, ordered_at::DATE AS day, sum(quantity)
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 AND day <= '2025-06-30'
        GROUP BY ALL""").fetchall()
    start_date = min(day for _, day, _ in daily_sales)
    units = defaultdict(lambda: np.zeros((end_date - start_date).days + 1))
    for product_id, day, quantity in daily_sales:
        units[product_id][(day - start_date).days] = quantity
    periods = defaultdict(list)
    for row in sorted(sales_level_shifts(spark, folder).collect()):
        periods[row.product_id].append(row)
    assert periods.keys() == units.keys()
    for product_id in sorted(units, key=lambda key: -units[key].sum())[:150]:
        product_periods, series = periods[product_id], units[product_id]
        days = [start_date, *(row.last_day + timedelta(1) for row in product_periods)]
        bounds = [(day - start_date).days for day in days]
        levels = [series[start:end].mean() for start, end in pairwise(bounds)]
        assert [row.first_day for row in product_periods] == days[
            :-1
        ] and product_periods[-1].last_day == end_date
        assert [row.level for row in product_periods] == pytest.approx(levels)
        assert [row.shift for row in product_periods] == pytest.approx(
            [None, *np.diff(levels)]
        )
        assert segmentation_cost(series, bounds, 3) == pytest.approx(
            min_segmentation_cost(series, 28, 3)
        )
