"""Test jobs on small edge-case inputs against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.catalog import JOBS
from tests.compare import assert_same_rows
from tests.odd_data import DAY, HOUR, TICK
from tests.tables import load_dataframes, table

NOON = datetime(2025, 6, 30, 12)
TODAY = NOON.date()
TEN = Decimal(10)


@pytest.fixture
def run(spark, empty):
    """Return a job runner that takes tables as (columns, *rows); all other tables are empty."""

    def run_job(job: str, columns: str = "*", **tables: tuple) -> list:
        inputs = {
            name: table(spark, name, *content) for name, content in tables.items()
        }
        return (
            JOBS[job](spark, load_dataframes(spark, empty) | inputs)
            .select(columns.split())
            .collect()
        )

    return run_job


def test_stalled_orders(run):
    orders = {
        1: (40, "F"),
        2: (30, "O"),
        3: (6, "P"),
        4: (5, "O"),
        5: (9, "O"),
        6: (99, "F"),
    }
    headers = [
        (order_id, NOON - age * DAY, status)
        for order_id, (age, status) in orders.items()
    ]
    shipments = [(1, 1, -35), (2, 1, -28), (3, 1, -1), (3, 2, 1), (3, 2, 1), (4, 1, 9)]
    lines = [
        (order_id, line_no, TEN, TODAY + day * DAY)
        for order_id, line_no, day in shipments
    ]
    actual = run(
        "stalled_orders",
        "order_id reason age_days usual_days waiting_lines waiting_net",
        order_headers=("order_id ordered_at status", *headers),
        order_lines=("order_id line_no amount shipped_on", *lines),
    )
    assert sorted(actual) == [
        (2, "not_closed", 30, 5, 0, 0.0),
        (3, "not_shipped", 6, 5, 1, 10.0),
        (5, "no_lines", 9, 5, 0, 0.0),
    ]


def test_replenishment_due(run):
    # Each product was ordered every ten days; the last order was 10, 11, 30 or 31 days ago.
    purchases = [
        (recency, recency + 10 * i, i + 1)
        for recency in (10, 11, 30, 31)
        for i in range(3)
    ]
    actual = run(
        "replenishment_due",
        "product_id usual_units mean_gap_days",
        order_headers=(
            "order_id account_id ordered_at",
            *[
                (order_id, 1, NOON - age * DAY)
                for order_id, (_, age, _) in enumerate(purchases)
            ],
        ),
        order_lines=(
            "order_id line_no product_id quantity",
            *[
                (order_id, 1, product_id, units)
                for order_id, (product_id, _, units) in enumerate(purchases)
            ],
        ),
    )
    assert sorted(actual) == [(11, 2.0, 10.0), (30, 2.0, 10.0)]


def test_seller_coverage(run):
    accounts = [(account_id, 7, TODAY) for account_id in range(1, 5)] + [
        (5, 7, TODAY + DAY)
    ]
    in_window = NOON - 89 * DAY
    before_window = NOON - 90 * DAY
    actual = run(
        "seller_coverage",
        accounts=("account_id rep_id created_on", *accounts, (6, None, TODAY)),
        order_headers=(
            "account_id ordered_at total",
            (1, in_window, 5),
            (2, before_window, 8),
        ),
        contact_attempts=("account_id started_at", (3, in_window), (4, before_window)),
    )
    assert_same_rows(actual, [(7, 4, 1, 1, 2, 8.0), (None, 1, 0, 0, 1, 0.0)])


def test_contact_pressure(run):
    days_ago = {1: 7, 2: 6, 3: 6, 4: 1, 5: 0}
    attempts = [
        (attempt_id, 1, NOON - age * DAY) for attempt_id, age in days_ago.items()
    ]
    columns = "attempt_id account_id started_at"
    actual = run("contact_pressure", contact_attempts=(columns, *attempts, *attempts))
    assert sorted(actual) == [(1, TODAY - DAY, 1, 4), (1, TODAY, 1, 4)]


def test_feed_delays(run):
    delays = {1: -TICK, 2: timedelta(seconds=61), 3: 2 * HOUR, 4: 2 * HOUR + TICK}
    events = [(event_id, NOON - delay, NOON) for event_id, delay in delays.items()]
    actual = run(
        "feed_delays",
        shop_events=("event_id event_time received_at", *events, events[0]),
    )
    assert actual == [("shop_events", date(2025, 6, 1), 4, 1, 1, 1, 2, 121)]


def test_order_stage_durations(run):
    start = datetime(2025, 8, 2)
    updates = [
        (1, 0 * HOUR, "O"),
        (1, 2 * HOUR, "F"),
        (2, 0 * HOUR, "O"),
        (2, 9 * HOUR + TICK, "F"),
    ]
    updates += [(3, HOUR, "F")]
    changes = [
        (n, order_id, "U", start + offset, status)
        for n, (order_id, offset, status) in enumerate(updates)
    ]
    actual = run(
        "order_stage_durations",
        order_headers=("order_id ordered_at status", (3, NOON, "O")),
        order_changes=("change_id order_id op changed_at status", *changes),
    )
    assert actual == [("O", "F", 2, 2, 10)]


def test_discount_leakage(run):
    lines = [
        (1, 1, 5, 100, Decimal("0.30")),
        (2, 1, 5, 200, None),
        (2, 2, 5, -50, Decimal(1)),
    ]
    actual = run(
        "discount_leakage",
        order_headers=("order_id rep_id ordered_at", (1, 1, NOON), (2, 2, NOON)),
        order_lines=("order_id line_no product_id amount discount", *lines),
    )
    assert_same_rows(
        actual, [(1, 100.0, 30.0, 10.0, 20.0), (2, 200.0, 0.0, 20.0, -20.0)]
    )


def test_last_touch(run):
    gaps = {
        11: 24 * HOUR,
        21: 24 * HOUR + TICK,
        31: 0 * HOUR,
        41: TICK,
        42: TICK,
        43: HOUR,
    }
    events = [
        (event_id, event_id // 10, "view", NOON - gap) for event_id, gap in gaps.items()
    ]
    events += [(account_id, account_id, "purchase", NOON) for account_id in range(1, 5)]
    actual = run(
        "last_touch",
        "event_id touch_id",
        shop_events=("event_id account_id event_type event_time", *events),
    )
    assert dict(actual) == {1: 11, 2: None, 3: None, 4: 42}


def test_callback_follow_up(run):
    offsets = [
        -HOUR - TICK,
        -HOUR,
        HOUR,
        HOUR + TICK,
        168 * HOUR,
        168 * HOUR + TICK,
        -DAY,
    ]
    scheduled_callbacks = [
        (n, n, 7, NOON - DAY, "callback", NOON) for n in range(len(offsets))
    ]
    calls = [
        (10 + n, n, 8, NOON + offset, None, None) for n, offset in enumerate(offsets)
    ]
    columns = "attempt_id account_id rep_id started_at outcome callback_at"
    actual = run(
        "callback_follow_up", contact_attempts=(columns, *scheduled_callbacks, *calls)
    )
    assert actual == [(7, 7, 2, 1, 2, 2)]


def test_campaign_attribution(run):
    gaps = {11: 336 * HOUR, 21: 336 * HOUR + TICK, 31: 0 * HOUR, 41: HOUR, 42: HOUR}
    attempts = [(n, n // 10, n % 10, NOON - gap, "declined") for n, gap in gaps.items()]
    actual = run(
        "campaign_attribution",
        campaigns=("campaign_id attempt_cost", (1, Decimal("0.50")), (2, 0), (3, None)),
        contact_attempts=(
            "attempt_id account_id campaign_id started_at outcome",
            *attempts,
        ),
        order_headers=(
            "account_id ordered_at total",
            *[(n, NOON, n) for n in range(5)],
        ),
    )
    assert sorted(actual) == [
        (1, 4, 1, 1.0, 2.0, 0.5),
        (2, 1, 1, 4.0, 0.0, None),
        (3, 0, 0, 0.0, None, None),
    ]


def test_abc_classes(run):
    lines = [(1, 1, 1, 5), (1, 2, 2, 40), (1, 3, 3, 40), (1, 4, 4, 15)]
    actual = run(
        "abc_classes",
        "product_id rank share_before abc_class",
        order_headers=("order_id ordered_at", (1, NOON)),
        order_lines=("order_id line_no product_id amount", *lines),
    )
    assert sorted(actual) == [
        (1, 4, 0.95, "C"),
        (2, 1, 0, "A"),
        (3, 2, 0.4, "A"),
        (4, 3, 0.8, "B"),
    ]


def test_rfm_scores(run):
    orders = [(1, 0, 10), (1, 9, None), (2, 0, 10), (3, 5, 30), (4, 7, -1), (4, -1, 99)]
    headers = [
        (account_id, NOON - age * DAY, total) for account_id, age, total in orders
    ]
    assert sorted(
        run("rfm_scores", order_headers=("account_id ordered_at total", *headers))
    ) == [
        (1, 0, 2, 10.0, 3, 4, 2),
        (2, 0, 1, 10.0, 3, 1, 2),
        (3, 5, 1, 30.0, 2, 1, 4),
        (4, 7, 1, -1.0, 1, 1, 1),
    ]


def test_quota_attainment(run):
    quotas = [
        (n, rep_id, date(2025, month, 1), 100)
        for n, rep_id, month in [(1, 1, 4), (2, 2, 6)]
    ]
    quotas += [(3, 2, date(2025, 7, 1), 9)]
    cutoff = datetime(2025, 5, 16)
    actual = run(
        "quota_attainment",
        reps=("rep_id manager_id", (1, None), (2, 1), (3, 3)),
        rep_quotas=("quota_id rep_id month amount", *quotas, quotas[0]),
        order_headers=(
            "rep_id ordered_at total",
            (2, cutoff - TICK, 154),
            (1, cutoff, 9),
        ),
    )
    assert sorted(actual) == [
        (1, 100.0, 0.0, 0.0, 100 / 46, 200.0, 154.0, 0.77, 1.0),
        (2, 100.0, 154.0, 1.54, 0.0, 100.0, 154.0, 1.54, 0.0),
        (3, 0.0, 0.0, None, None, 0.0, 0.0, None, None),
    ]


def test_late_posted_line_applies_quota_rate_to_whole_month(run):
    postings = {"50.25": date(2025, 1, 31), "49.75": date(2025, 3, 1)}
    lines = [
        (1, day.month, Decimal(net), Decimal("0.10"), day)
        for net, day in postings.items()
    ]
    actual = run(
        "commission_run",
        reps=("rep_id", (1,)),
        rep_quotas=("quota_id rep_id month amount", (1, 1, date(2025, 1, 1), 110)),
        order_headers=("order_id rep_id ordered_at", (1, 1, datetime(2025, 1, 9))),
        order_lines=("order_id line_no amount tax posted_on", *lines),
    )
    payouts = {row.month.month: row[2:] for row in actual if any(row[2:])}
    assert len(actual) == 6 and payouts == {1: (1.01, 0.0, 1.01), 3: (0.0, 1.99, 1.99)}


def test_customer_profitability(run):
    costs = [
        (1, TODAY - DAY, 9),
        (1, TODAY, 20),
        (1, TODAY + DAY, 99),
        (2, TODAY + DAY, 1),
    ]
    lines = [(1, 1, 1, 3, 100, None), (1, 2, 1, 1, 30, "R"), (1, 3, 2, 1, 7, "N")]
    actual = run(
        "customer_profitability",
        order_headers=("order_id account_id ordered_at", (1, 1, NOON)),
        order_lines=("order_id line_no product_id quantity amount return_flag", *lines),
        product_costs=("product_id valid_from unit_cost", *costs),
        campaigns=("campaign_id attempt_cost", (1, 15)),
        contact_attempts=(
            "account_id campaign_id started_at",
            (1, 1, NOON),
            (2, 9, NOON),
        ),
    )
    assert sorted(actual) == [
        (1, 137, 30, 7, 60, 15, 25, 0.25),
        (2, 0, 0, 0, 0, 0, 0, None),
    ]


def test_retention_purge(run):
    cutoff = datetime(2024, 7, 1)
    accounts = [
        (n, "Made Up", "a@shop.example", cutoff.date() - (n < 6) * DAY)
        for n in range(1, 7)
    ]
    orders = [
        (1, 1, cutoff - TICK, "F"),
        (2, 2, cutoff - TICK, "P"),
        (3, 3, cutoff, "F"),
    ]
    actual = run(
        "retention_purge",
        "account_id account_name email attempts events lines remarks",
        accounts=("account_id account_name email created_on", *accounts),
        order_headers=("order_id account_id ordered_at status", *orders),
        order_lines=(
            "order_id remark",
            (1, "ring twice"),
            (1, "ring twice"),
            (2, "ring once"),
        ),
        shop_events=("account_id event_time", (1, cutoff - TICK), (4, cutoff)),
        contact_attempts=(
            "account_id started_at outcome",
            *[(1, NOON, "declined"), (5, cutoff, "callback")],
        ),
    )
    retained_pii = ("Made Up", "a@shop.example")
    assert sorted(actual) == [
        (1, "erased", None, 0, 0, 2, 0),
        (2, *retained_pii, 0, 0, 1, 1),
        (3, *retained_pii, 0, 0, 0, 0),
        (4, *retained_pii, 0, 1, 0, 0),
        (5, *retained_pii, 1, 0, 0, 0),
        (6, *retained_pii, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("unsold_categories", [0, 200])
def test_next_purchase_flows(run, unsold_categories):
    products = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, ""),
        (4, None),
        (5, "a"),
        (5, "A"),
        (None, "a"),
    ]
    products += [(100 + n, f"B{n}") for n in range(unsold_categories)]
    # Order 3 has no categorized products, 6 is after the cutoff, and 7 and 8 are guest orders.
    orders = [
        (1, 7, -10),
        (2, 7, -10),
        (3, 7, -8),
        (4, 7, -6),
        (4, 7, -6),
        (5, 7, 0),
        (6, 7, 1),
    ]
    orders += [(7, None, -3), (8, None, -2), (None, 9, -5), (10, 9, -2), (11, 9, -1)]
    headers = [
        (order_id, account_id, NOON + day * DAY) for order_id, account_id, day in orders
    ]
    lines = [(1, 1), (1, 1), (2, 2), (3, 4), (3, None), (3, 99), (4, 3), (5, 5), (6, 1)]
    lines += [(7, 1), (8, 1), (None, 1), (10, 1), (11, 2), (12, 3), (50, 1)]
    actual = run(
        "next_purchase_flows",
        products=("product_id category", *products),
        order_headers=("order_id account_id ordered_at", *headers, (12, 9, None)),
        order_lines=("order_id product_id", *lines),
    )
    assert sorted(actual) == [
        ("", "A", 1, 1.0, 6.0),
        ("", "a", 1, 1.0, 6.0),
        ("A", "", 1, 1.0, 4.0),
        ("a", "", 1, 0.5, 4.0),
        ("a", "A", 1, 0.5, 1.0),
    ]
