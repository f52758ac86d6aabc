"""Sessionization of customers' web shop events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.columns import all_not_null, coalesce_zero, sum_or_zero
from orderloom.functions.money import money_as_double
from orderloom.plans.rules import MAX_DELAY
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import resolve_output_folder
from orderloom.streaming.feeds import format_duration, start_stream, get_on_time_events
from orderloom.streaming.replay import DELIVERIES, replay_tables

SESSION_GAP = timedelta(minutes=30)


def start_sessions(
    events: DataFrame,
    folder: str,
    *,
    gap: timedelta = SESSION_GAP,
    max_delay: timedelta = MAX_DELAY,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append each session to the `sessions` table once no on-time event can extend it."""
    table = StoredTable(events.sparkSession, f"{folder}/sessions")
    purchase_value = F.when(F.col("event_type") == "purchase", F.col("value"))
    account_events = events.filter(all_not_null("account_id")).withColumn(
        "spent", purchase_value
    )
    sessions = (
        get_on_time_events(
            account_events, max_delay, "account_id", "event_time", "spent"
        )
        .groupBy("account_id", F.session_window("instant", format_duration(gap)))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("events"),
            sum_or_zero("spent").alias("purchase_value"),
        )
        .drop("session_window")
    )
    return [start_stream(sessions, f"{folder}/checkpoint", table.append, every=every)]


def read_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the open sessions from the state store in the stream's checkpoint."""
    # Spark names the state fields after the aggregate functions in `start_sessions`.
    return spark.read.load(f"{folder}/checkpoint", format="statestore").select(
        "value.account_id",
        F.col("value.min").alias("first_event"),
        F.col("value.max").alias("last_event"),
        F.col("value.count").alias("events"),
        coalesce_zero("value.sum").alias("purchase_value"),
    )


def shopping_sessions(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    gap: timedelta = SESSION_GAP,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream on-time shop events into a table of sessions with event count and purchase value.

    Inactivity longer than `gap` ends a session, and an out-of-order event may merge two sessions.
    Sessions still open at the end are written to a separate table, which each run overwrites.
    """
    events = read_table(spark, data, "shop_events").drop(
        "product_id", "source", "props"
    )
    folder = resolve_output_folder(spark, out, "shopping_sessions")
    start_queries = partial(start_sessions, folder=folder, gap=gap, max_delay=max_delay)
    replay_tables(
        [events.filter(all_not_null("account_id"))], folder, start_queries, deliveries
    )
    closed_sessions, open_sessions = (
        StoredTable(spark, f"{folder}/{name}") for name in ("sessions", "open")
    )
    open_sessions.replace(read_open_sessions(spark, folder))
    return money_as_double(closed_sessions.read().union(open_sessions.read()))
