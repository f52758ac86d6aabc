"""Optimality tests for the auction solver (brute force) and account handover (exchange check)."""

from collections import Counter
from itertools import permutations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from orderloom.operators.auction import make_auction_solver
from orderloom.plans.outreach.handover import account_handover
from tests.compare import connect_duckdb

FIT_SCORES_SQL = """
    WITH sold AS (
        SELECT account_id, h.rep_id, territory, segment, category
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers h USING (order_id)
        LEFT JOIN accounts USING (account_id)
        LEFT JOIN products USING (product_id)
        WHERE ordered_at >= '2024-07-01' AND ordered_at < '2025-07-01'
    ), favourites AS (
        SELECT account_id, category
        FROM sold WHERE category IS NOT NULL GROUP BY account_id, category
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category) = 1
    )
    SELECT a.region, a.account_id, taker.rep_id,
           count(*) FILTER (s.territory = a.territory) * 1000 // count(*)
               + count(*) FILTER (s.segment = a.segment) * 1000 // count(*)
               + count(*) FILTER (s.category = f.category) * 1000 // count(*) AS fit
    FROM accounts a
    JOIN reps leaver ON leaver.rep_id = a.rep_id AND leaver.left_on <= '2025-06-30'
    LEFT JOIN favourites f USING (account_id)
    LEFT JOIN reps taker ON taker.region = a.region AND coalesce(taker.left_on > '2025-06-30', true)
    LEFT JOIN sold s ON s.rep_id = taker.rep_id
    WHERE created_on <= '2025-06-30'
    GROUP BY ALL"""


def is_optimal_assignment(
    benefits: np.ndarray, flows: np.ndarray, capacities: np.ndarray
) -> bool:
    """Return whether no reassignment cycle, or path to spare capacity, improves total benefit."""
    moves = np.where(
        flows[:, :, None] > 0, benefits[:, None, :] - benefits[:, :, None], -np.inf
    )
    gains = moves.max(axis=0)
    has_capacity = flows.sum(axis=0) < capacities
    gains[has_capacity] = np.maximum(gains[has_capacity], 0)
    for via in range(len(gains)):
        gains = np.maximum(gains, gains[:, via, None] + gains[via])
    return gains.diagonal().max() <= 0


@settings(deadline=None, max_examples=300)
@given(
    arrays(np.int64, (3, 3), elements=st.integers(-4, 9)),
    arrays(np.int64, 3, elements=st.integers(0, 2)),
    arrays(np.int64, 3, elements=st.integers(0, 2)),
)
def test_auction_matches_brute_force_on_small_inputs(benefits, supplies, capacities):
    flows = make_auction_solver()(benefits, supplies, capacities)
    items, slots = (
        np.repeat(range(3), counts).tolist() for counts in (supplies, capacities)
    )
    matchings = [zip(items, permutation) for permutation in permutations(slots)]
    matchings += [zip(permutation, slots) for permutation in permutations(items)]
    assert (flows * benefits).sum() == max(
        sum(benefits[pair] for pair in pairs) for pairs in matchings
    )
    assert (flows.sum(axis=1) <= supplies).all() and (
        flows.sum(axis=0) <= capacities
    ).all()
    assert flows.sum() == min(len(items), len(slots)) and flows.min() >= 0


@pytest.mark.parametrize("highest", [2, 3000])
def test_auction_is_optimal_for_billion_items_with_skewed_supply(highest):
    rng = np.random.default_rng(0)
    benefits = rng.integers(0, highest, (200, 40))
    supplies = rng.integers(1, 10**7, 200)
    supplies[0], supplies[1:20] = supplies.sum() // 2, 1
    capacities = np.full(40, supplies.sum() // 35)
    flows = make_auction_solver()(benefits, supplies, capacities)
    assert (flows.sum(axis=1) == supplies).all() and (
        flows.sum(axis=0) <= capacities
    ).all()
    assert is_optimal_assignment(benefits, flows, capacities)


@pytest.mark.parametrize("data", ["odd", "small"])
def test_handover_maximizes_total_fit_within_capacity(spark, spread, request, data):
    folder = request.getfixturevalue(data)
    fit_scores = connect_duckdb(folder).sql(FIT_SCORES_SQL).df()
    actual = account_handover(spark, folder).collect()
    assert sorted(row.account_id for row in actual) == sorted(
        set(fit_scores.account_id)
    )
    rep_by_account = {
        row.account_id: row.rep_id for row in actual if row.rep_id is not None
    }
    assert (
        rep_by_account.keys() == set(fit_scores.dropna().account_id) and rep_by_account
    )
    for region, candidates in fit_scores.dropna().groupby("region"):
        benefits = candidates.pivot(index="account_id", columns="rep_id", values="fit")
        flows = np.equal.outer(
            list(benefits.index.map(rep_by_account)), list(benefits.columns)
        )
        capacity = ceil(1.25 * flows.shape[0] / flows.shape[1])
        assert (flows.sum(axis=1) == 1).all() and flows.sum(axis=0).max() <= capacity
        assert is_optimal_assignment(benefits.to_numpy(), flows, capacity)
        actual_fit_counts = Counter(row.fit for row in actual if row.region == region)
        assert actual_fit_counts == Counter(benefits.to_numpy()[flows].tolist())
