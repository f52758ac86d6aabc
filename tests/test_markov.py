"""Test Markov attribution against a reference implementation that iterates over each journey."""

from collections import Counter
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from orderloom.operators.matrices import invert_matrix
from orderloom.plans.shop.markov import markov_attribution
from tests.compare import assert_same_rows, connect_duckdb
from tests.tables import create_df, table

START, WON, LOST = object(), object(), object()


def read_journeys(folder: str):
    sql = """
        SELECT list(if(event_type = 'purchase', NULL, source) ORDER BY event_time, event_id)
        FROM (SELECT DISTINCT * FROM shop_events)
        WHERE account_id IS NOT NULL
          AND (event_type = 'purchase' OR event_type IN ('view', 'click') AND source IS NOT NULL)
        GROUP BY account_id"""
    for (sources,) in connect_duckdb(folder).sql(sql).fetchall():
        touches = []
        for state in [WON if source is None else source for source in sources] + [LOST]:
            if isinstance(state, str):
                touches.append(state)
            elif touches:
                yield [START, *touches, state]
                touches = []


def conversion_probability(
    transitions: Counter, removed_source: str | None = None
) -> float:
    outgoing_counts = Counter(origin for origin, _ in transitions.elements())
    probabilities = Counter()
    for _ in range(3000):
        previous = probabilities
        probabilities = Counter({WON: 1.0})
        for (origin, target), count in transitions.items():
            if target != removed_source:
                probabilities[origin] += (
                    count / outgoing_counts[origin] * previous[target]
                )
    return probabilities[START]


@pytest.mark.parametrize("data", ["odd", "small"])
def test_removal_effects(spark, spread, request, data):
    folder = request.getfixturevalue(data)
    transitions = Counter(
        pair for journey in read_journeys(folder) for pair in pairwise(journey)
    )
    touches = Counter(
        target for _, target in transitions.elements() if isinstance(target, str)
    )
    baseline = conversion_probability(transitions)
    effects = {
        source: 1 - conversion_probability(transitions, source) / baseline
        for source in touches
    }
    expected = [
        (source, touches[source], effect, effect / sum(effects.values()))
        for source, effect in effects.items()
    ]
    assert_same_rows(markov_attribution(spark, folder).collect(), expected)


def test_handles_thousands_of_sources(spark):
    # Each customer touches a unique source, then one of three hubs. Hubs 0, 1 and 2 have
    # conversion rates of 100%, 50% and 0%, so half of all journeys convert.
    count, time = 2400, datetime(2025, 6, 1)
    rows = [(3 * n, n, "view", time, f"own {n}") for n in range(count)]
    rows += [(3 * n + 1, n, "click", time, f"hub {n % 3}") for n in range(count)]
    rows += [
        (3 * n + 2, n, "purchase", time, None)
        for n in range(count)
        if n % 6 in (0, 1, 3)
    ]
    events_df = table(
        spark, "shop_events", "event_id account_id event_type event_time source", *rows
    )
    effects = {f"hub {hub}": (count // 3, (2 - hub) / 3) for hub in range(3)}
    effects |= {f"own {n}": (1, (2 - n % 3) / count) for n in range(count)}
    assert_same_rows(
        markov_attribution(spark, {"shop_events": events_df}).collect(),
        [
            (source, touches, effect, effect / 2)
            for source, (touches, effect) in effects.items()
        ],
    )


def test_block_matrix_inverse_matches_numpy(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(23, 23)) * (rng.random((23, 23)) < 0.08) + 9 * np.eye(23)
    entries = [(i, j, matrix[i, j].item()) for i, j in np.argwhere(matrix).tolist()]
    inverse = np.zeros_like(matrix)
    for i, j, value in invert_matrix(
        create_df(spark, "i LONG, j LONG, value DOUBLE", entries), 23, 6
    ).collect():
        inverse[i, j] = value
    assert inverse == pytest.approx(np.linalg.inv(matrix))


def test_removal_effects_are_null_without_converted_journeys(spark):
    time = datetime(2025, 6, 1)
    rows = [(1, 1, "purchase", time, None), (2, 1, "view", time, "ads")]
    events_df = table(
        spark, "shop_events", "event_id account_id event_type event_time source", *rows
    )
    assert markov_attribution(spark, {"shop_events": events_df}).collect() == [
        ("ads", 1, None, None)
    ]
