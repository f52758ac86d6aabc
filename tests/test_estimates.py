"""Test approximate aggregations against exact results from DuckDB."""

from math import ceil, floor

import pytest

from orderloom.plans.estimates.sketches import (
    approx_active_customers,
    approx_buyer_overlap,
    approx_popular_products,
    approx_ticket_quantiles,
)
from tests.compare import connect_duckdb


@pytest.fixture(params=["odd", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def query_exact_values(folder: str, sql: str) -> dict:
    return index_by_key(connect_duckdb(folder).sql(sql).fetchall())


def test_active_customers_are_within_five_percent(spark, folder):
    sql = """
        WITH placed AS (
            SELECT DISTINCT account_id, ordered_at::DATE AS day FROM order_headers
            WHERE account_id IS NOT NULL
        ),
        windows AS (
            SELECT last_day::DATE AS last_day, length
            FROM generate_series((SELECT min(day) FROM placed), DATE '2025-06-30', INTERVAL 1 DAY)
                     AS days (last_day),
                 unnest([7, 30, 90]) AS lengths (length)
        )
        SELECT last_day, length, count(DISTINCT account_id)
        FROM windows LEFT JOIN placed ON day <= last_day AND day > last_day - length
        GROUP BY ALL"""
    exact = query_exact_values(folder, sql)
    estimated = index_by_key(approx_active_customers(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    for window, (buyers,) in exact.items():
        assert abs(estimated[window][0] - buyers) <= (
            max(2, 0.05 * buyers) if buyers else 0
        )


def test_ticket_quantiles_are_within_half_a_percent_of_rank(spark, folder):
    sql = """
        SELECT date_trunc('month', ordered_at)::DATE, channel, list(total::DOUBLE ORDER BY total)
        FROM order_headers
        WHERE total IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
        GROUP BY ALL"""
    exact = query_exact_values(folder, sql)
    estimated = index_by_key(approx_ticket_quantiles(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    for group, (totals,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(totals)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = floor((probability - 0.005) * count)
            max_rank = ceil((probability + 0.005) * count)
            assert (
                totals[max(min_rank, 1) - 1]
                <= estimate
                <= totals[min(max_rank, count) - 1]
            )


def test_buyer_overlap_is_within_three_percent(spark, folder):
    sql = """
        WITH audiences AS (
            SELECT category, list(DISTINCT account_id) AS buyers
            FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
            WHERE ordered_at::DATE <= '2025-06-30' AND account_id IS NOT NULL
            GROUP BY category
        )
        SELECT a.category, b.category, list_unique(a.buyers || b.buyers),
               len(list_intersect(a.buyers, b.buyers))
        FROM audiences a JOIN audiences b ON a.category < b.category"""
    exact = query_exact_values(folder, sql)
    estimated = index_by_key(approx_buyer_overlap(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    for pair, (union_size, intersection_size) in exact.items():
        assert estimated[pair] == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.03 * union_size)
        )


def test_popular_products_are_all_found(spark, folder):
    sql = """
        SELECT date_trunc('week', event_time)::DATE AS week, product_id, count(DISTINCT event_id),
               sum(count(DISTINCT event_id)) OVER (PARTITION BY week)
        FROM shop_events
        WHERE event_type = 'view' AND product_id IS NOT NULL
        GROUP BY week, product_id"""
    exact = query_exact_values(folder, sql)
    estimated = index_by_key(approx_popular_products(spark, folder).collect())
    assert {
        key
        for key, (views, weekly_total) in exact.items()
        if views >= 0.005 * weekly_total
    } <= estimated.keys()
    for key, (estimate, reported_total) in estimated.items():
        views, weekly_total = exact[key]
        assert reported_total == weekly_total and views >= 0.004 * weekly_total
        assert abs(estimate - views) <= 0.001 * weekly_total
