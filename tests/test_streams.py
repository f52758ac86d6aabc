"""Tests for streaming jobs across restarts, redeliveries and micro-batch boundaries."""

from datetime import datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import JOBS, get_reference_sql
from orderloom.plans.rules import REACHED_OUTCOMES
from orderloom.session import overridden
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.stored import StoredTable
from orderloom.streaming import sales
from orderloom.streaming.follow_ups import (
    select_cart_feed,
    build_abandoned_cart_monitor,
    select_conversion_feeds,
    build_conversion_monitor,
)
from orderloom.streaming.replay import deliver_batch, await_queries
from orderloom.streaming.sales import live_sales, start_sales
from orderloom.streaming.sessions import read_open_sessions, start_sessions
from tests.compare import assert_matches_sql
from tests.tables import load_dataframes, stopped_before_filing, table

START = datetime(2025, 6, 1)


class Shop:
    """Streams test events given as (id, type, event time, arrival time), in hours after START."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = f"{folder}/inbox"
        self.deliveries = 0

    def send(self, *events):
        rows = [
            (
                event_id,
                1,
                1,
                event_type,
                self.at(event_hour),
                self.at(arrival_hour),
                Decimal(10),
            )
            for event_id, event_type, event_hour, arrival_hour in events
        ]
        columns = (
            "event_id account_id product_id event_type event_time received_at value"
        )
        self.deliveries += 1
        deliver_batch(
            table(self.spark, "shop_events", columns, *rows),
            self.inbox,
            str(self.deliveries),
        )
        return self.spark.readStream.schema(SCHEMAS["shop_events"]).parquet(
            f"{self.inbox}/ready/*"
        )

    @staticmethod
    def at(hours: float) -> datetime:
        return START + timedelta(hours=hours)


def load_midstream_snapshot(spark, folder: str) -> dict:
    """Load tables up to an arrival cutoff, including only some of the rows tied at the cutoff."""
    tables = load_dataframes(spark, folder)
    cutoffs = {
        "shop_events": "06-29 02:00",
        "contact_attempts": "06-23",
        "order_changes": "09-01",
    }
    for name, cutoff in cutoffs.items():
        received_at = F.col("received_at")
        row_id = F.col(tables[name].columns[0])
        included_at_cutoff = (received_at == f"2025-{cutoff}") & (row_id % 2 == 0)
        tables[name] = tables[name].filter(
            (received_at < f"2025-{cutoff}") | included_at_cutoff
        )
    return tables


@pytest.mark.parametrize(
    "name, last_table",
    [
        ("live_sales", "windows"),
        ("live_sales_sliding", "windows"),
        ("live_top_products", "leaderboard"),
        ("shopping_sessions", "sessions"),
        ("live_open_orders", "book"),
        ("live_overstay_alerts", "timers"),
        ("live_abandoned_carts", "results"),
        ("live_contact_conversions", "waiting"),
    ],
)
def test_restart_with_new_rows_matches_single_run(
    spark, odd, tmp_path, name, last_table
):
    job = JOBS[name]
    options = {"out": str(tmp_path), "deliveries": 2}
    with stopped_before_filing(f"/{last_table}/receipts/0000000001"):
        job(spark, load_midstream_snapshot(spark, odd), **options)
    assert job(spark, load_midstream_snapshot(spark, odd), **options).count() > 0
    options["deliveries"] = 1
    assert_matches_sql(job(spark, odd, **options), get_reference_sql(job), odd)
    assert_matches_sql(job(spark, odd, **options), get_reference_sql(job), odd)
    assert spark.streams.active == []


def test_new_rows_before_stream_position_are_rejected(spark, odd, tmp_path):
    events = load_dataframes(spark, odd)["shop_events"].filter("event_id < 400")
    live_sales(spark, {"shop_events": events}, out=str(tmp_path), deliveries=1)
    with pytest.raises(ValueError, match="has already passed"):
        live_sales(spark, odd, out=str(tmp_path))


def test_region_lookup_avoids_skew_from_hot_and_null_account_keys(spark, odd, spread):
    purchases = spark.range(3000).selectExpr(
        "id AS event_id",
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id + 1 END AS account_id",
        "'purchase' AS event_type",
        "TIMESTAMP_NTZ '2025-06-01 12:00:00' AS event_time",
        "event_time AS received_at",
        "2.50 AS value",
    )
    tables = {**load_dataframes(spark, odd), "shop_events": purchases}
    original_windowed_sales = sales.windowed_sales
    partition_sizes = []

    def record_partition_sizes(df, *window_args):
        partition_sizes.extend(
            dict(df.groupBy(F.spark_partition_id()).count().collect()).values()
        )
        return original_windowed_sales(df, *window_args)

    no_broadcasts = overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, mock.patch.object(
        sales, "windowed_sales", record_partition_sizes
    ):
        windows = sales.live_sales_sliding(spark, tables, deliveries=1)
    assert len(partition_sizes) == 5 and max(partition_sizes) < 900
    assert windows.agg(F.sum("purchases"), F.sum("revenue")).first() == (
        4 * 3000,
        4 * 7500,
    )


def test_late_and_future_dated_purchases_are_quarantined_once(spark, odd, tmp_path):
    live_sales(spark, odd, out=str(tmp_path), deliveries=1)
    expected_sql = """
        SELECT DISTINCT * FROM shop_events
        WHERE event_type = 'purchase'
          AND received_at NOT BETWEEN event_time AND event_time + INTERVAL 2 HOUR"""
    quarantine = StoredTable(spark, f"{tmp_path}/live_sales/untimely").read()
    assert assert_matches_sql(quarantine, expected_sql, odd) > 0


def test_running_stream_deduplicates_and_accepts_rows_at_lateness_limit(
    spark, tmp_path
):
    harness = Shop(spark, tmp_path)
    first = (1, "purchase", 0, 0)
    events = harness.send(first, (2, "purchase", 2, 2))
    queries = start_sales(events, str(tmp_path), every=timedelta(milliseconds=100))
    batches = [
        [first, (3, "purchase", 0, 2)],
        [(4, "purchase", 90, 90)],
        [first],
        [first],
    ]
    try:
        for batch in batches:
            queries[0].processAllAvailable()
            harness.send(*batch)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    windows = (
        StoredTable(spark, f"{tmp_path}/windows")
        .read()
        .select("window_start", "purchases")
    )
    assert dict(windows.collect()) == {
        harness.at(0): 2,
        harness.at(2): 1,
        harness.at(90): 1,
    }


def test_out_of_order_event_merges_two_open_sessions(spark, tmp_path):
    harness = Shop(spark, tmp_path)
    folder = str(tmp_path)
    closed_sessions = StoredTable(spark, f"{folder}/sessions")
    await_queries(
        start_sessions(harness.send((1, "view", 0, 0), (2, "purchase", 1, 1)), folder)
    )
    assert (
        closed_sessions.read().count(),
        read_open_sessions(spark, folder).count(),
    ) == (0, 2)
    await_queries(
        start_sessions(harness.send((3, None, 0.5, 2.5), (4, "view", 9, 9)), folder)
    )
    assert closed_sessions.read().collect() == [
        (1, harness.at(0), harness.at(1), 3, 10)
    ]
    assert read_open_sessions(spark, folder).collect() == [
        (1, harness.at(9), harness.at(9), 1, 0)
    ]


def test_abandoned_cart_is_emitted_only_when_no_purchase_can_arrive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StoredTable, "max_folders", 1)
    harness = Shop(spark, tmp_path)
    monitor = build_abandoned_cart_monitor(spark, str(tmp_path))

    def send_and_get_leads(*events):
        await_queries(monitor.start(select_cart_feed(harness.send(*events))))
        return sorted(row.event_id for row in monitor.results.read().collect())

    assert send_and_get_leads((1, "cart", 0, 0), (2, "cart", 26, 26)) == []
    assert send_and_get_leads((3, "purchase", 24, 26), (4, "cart", 53, 53)) == [2]
    assert send_and_get_leads((2, "cart", 26, 26), (4, "cart", 53, 53)) == [2]
    assert {row.event_id for row in monitor.waiting.read().collect()} == {4}


def test_idle_source_delays_purchases_by_at_most_max_lag(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "max_folders", 1)
    harness = Shop(spark, tmp_path)
    inbox = f"{tmp_path}/calls"
    monitor = build_conversion_monitor(spark, str(tmp_path), max_lag=timedelta(hours=6))

    def send_contact_attempt(attempt_id: int, hours: float) -> None:
        row = (attempt_id, 1, REACHED_OUTCOMES[0], harness.at(hours), harness.at(hours))
        columns = "attempt_id account_id outcome started_at received_at"
        deliver_batch(
            table(spark, "contact_attempts", columns, row), inbox, str(attempt_id)
        )

    def send_and_get_attributions(*events):
        calls = spark.readStream.schema(SCHEMAS["contact_attempts"]).parquet(
            f"{inbox}/ready/*"
        )
        await_queries(
            monitor.start(*select_conversion_feeds(harness.send(*events), calls))
        )
        return dict(monitor.results.read().select("event_id", "attempt_id").collect())

    send_contact_attempt(70, 0)
    assert send_and_get_attributions((1, "purchase", 1, 1), (2, "purchase", 9, 9)) == {}
    assert send_and_get_attributions((3, "purchase", 60, 60)) == {1: 70, 2: 70}
    assert [row.event_id for row in monitor.waiting.read().collect()] == [3]
    send_contact_attempt(71, 5)
    send_contact_attempt(72, 55)
    assert send_and_get_attributions((4, "purchase", 99, 99)) == {1: 70, 2: 70, 3: 72}
    assert [row.attempt_id for row in monitor.overdue.read().collect()] == [71]
