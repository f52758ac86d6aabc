"""Test the margin-based contact plan against exhaustively computed gains and the exact optimum."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.models.margins import contact_plan_margins
from tests.compare import connect_duckdb

GAINS_SQL = """
    WITH known AS (
        SELECT * FROM accounts WHERE created_on <= '2025-06-30'
    ), sold AS (
        SELECT account_id, product_id, category, quantity
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 AND ordered_at >= '2024-07-01' AND ordered_at < '2025-07-01'
    ), shares AS (
        SELECT product_id, category,
               sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY category) AS share
        FROM sold GROUP BY product_id, category
    ), margins AS (
        SELECT product_id, arg_max(list_price - unit_cost, valid_from) AS margin
        FROM product_costs JOIN products USING (product_id)
        WHERE valid_from <= '2025-06-30' GROUP BY product_id
    ), responses AS (
        SELECT segment AS peers, channel,
               count(*) FILTER (outcome = 'accepted') / count(*) AS response
        FROM (SELECT DISTINCT * FROM contact_attempts) JOIN known USING (account_id)
        WHERE started_at < '2025-07-01' GROUP BY ALL
    ), refusals AS (
        SELECT account_id, channel FROM consent_log WHERE recorded_at < '2025-07-01'
        GROUP BY ALL HAVING NOT first(allowed ORDER BY recorded_at DESC, allowed)
    )
    SELECT account_id, channel, if(channel = 'phone', rep_id, NULL) AS caller, product_id, cents,
           response * units * share * margin - cents / 100 AS gain
    FROM known
    JOIN responses ON peers IS NOT DISTINCT FROM segment
    JOIN (VALUES ('phone', 260), ('sms', 10), ('email', 4)) prices (channel, cents) USING (channel)
    JOIN (SELECT account_id, category, sum(quantity) AS units FROM sold GROUP BY ALL)
        USING (account_id)
    JOIN shares USING (category)
    JOIN margins USING (product_id)
    ANTI JOIN refusals USING (account_id, channel)
    WHERE gain > 0
      AND if(channel = 'email', email LIKE '%@%',
             regexp_matches(phone, '[1-9]') AND len(regexp_extract_all(phone, '[0-9]')) >= 7)
      AND (channel <> 'phone'
           OR rep_id IN (SELECT rep_id FROM reps WHERE coalesce(left_on > '2025-06-30', true)))"""


def compute_optimal_gain(options: list[tuple], budget: int, max_calls: int) -> float:
    """Return the maximum gain within the budget and per-seller call limit (knapsack DP)."""
    options_by_account = defaultdict(list)
    options_by_seller = defaultdict(list)
    for account_id, *option in options:
        options_by_account[account_id].append(option)
    for account_options in options_by_account.values():
        options_by_seller[max(rep_id or 0 for rep_id, _, _ in account_options)].append(
            account_options
        )
    best_gains = np.zeros(budget + 1)
    for seller_options in options_by_seller.values():
        dp = np.tile(best_gains, (max_calls + 1, 1))
        for account_options in seller_options:
            previous_dp = dp.copy()
            for rep_id, cents, gain in account_options:
                calls_used = int(rep_id is not None)
                dp_view = dp[calls_used:, cents:]
                np.maximum(
                    dp_view,
                    previous_dp[: len(dp_view), : dp_view.shape[1]] + gain,
                    out=dp_view,
                )
        best_gains = dp[-1]
    return best_gains[-1]


@pytest.mark.parametrize("data, calls", [("odd", 1), ("tiny", 5), ("small", 1)])
def test_contact_plan_satisfies_constraints_and_is_near_optimal(
    spark, request, data, calls
):
    folder = request.getfixturevalue(data)
    connection = connect_duckdb(folder)
    connection.sql(f"CREATE TABLE gains AS {GAINS_SQL}")
    gains = {
        row[:4]: (row[4] / 100, row[5]) for row in connection.table("gains").fetchall()
    }
    budget = 15 * len(connection.sql("FROM accounts WHERE created_on <= '2025-06-30'"))
    options = connection.sql(
        "SELECT account_id, caller, cents, max(gain) FROM gains GROUP BY ALL"
    )

    plan = contact_plan_margins(spark, folder, calls_per_seller=calls).collect()
    assert all(row[4:] == pytest.approx(gains[row[:4]]) for row in plan)
    assert len({row.account_id for row in plan}) == len(plan) > 0
    assert sum(round(100 * row.cost) for row in plan) <= budget
    assert (
        max(Counter(row.rep_id for row in plan if row.rep_id).values(), default=0)
        <= calls
    )
    assert sum(row.gain for row in plan) >= 0.999 * compute_optimal_gain(
        options.fetchall(), budget, calls
    )
