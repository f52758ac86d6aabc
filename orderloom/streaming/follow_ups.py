"""Detect abandoned carts and conversions by correlating events that occur hours apart."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null
from orderloom.functions.money import money_as_double
from orderloom.operators.asof import asof_join
from orderloom.plans.rules import MAX_DELAY, REACHED_OUTCOMES
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import resolve_output_folder
from orderloom.streaming.replay import DELIVERIES, replay_tables
from orderloom.streaming.waiting import EventTimeBuffer

ONE_DAY = timedelta(hours=24)


def select_cart_feed(events: DataFrame) -> DataFrame:
    """Select the cart and purchase events for `build_abandoned_cart_monitor`."""
    is_relevant = F.col("event_type").isin("cart", "purchase") & all_not_null(
        "account_id", "product_id"
    )
    return events.filter(is_relevant).select(
        "event_id",
        "account_id",
        "product_id",
        "event_type",
        "value",
        *_timestamp_columns("event_time"),
    )


def build_abandoned_cart_monitor(
    spark: SparkSession,
    folder: str,
    patience: timedelta = ONE_DAY,
    max_delay: timedelta = MAX_DELAY,
) -> EventTimeBuffer:
    """Build a monitor that stores cart events with no matching purchase within `patience`.

    Start it on the output of `select_cart_feed`.
    """

    def find_abandoned_carts(due_df: DataFrame, context_df: DataFrame) -> DataFrame:
        join_keys = ["account_id", "product_id"]
        event_type = F.col("event_type")
        carts = due_df.filter(event_type == "cart").select(
            "event_id", *join_keys, "happened_at", "value"
        )
        purchases = context_df.filter(event_type == "purchase").select(
            *join_keys, "happened_at"
        )
        joined_df = asof_join(
            carts,
            purchases,
            join_keys,
            "happened_at",
            "happened_at",
            forward=True,
            within=patience,
        )
        leads = joined_df.filter(~all_not_null("match")).drop("match")
        return leads.withColumnRenamed("happened_at", "event_time")

    return EventTimeBuffer(
        spark, folder, find_abandoned_carts, look_ahead=patience, max_delay=max_delay
    )


def live_abandoned_carts(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    patience: timedelta = ONE_DAY,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit a lead when a customer adds a product to the cart and does not buy it within `patience`.

    Each lead is written once, as soon as no on-time purchase can still match it. One purchase can
    match all the customer's earlier cart events for that product. Carts still pending when the feed
    ends count as abandoned until a later run ingests their purchase.
    """
    folder = resolve_output_folder(spark, out, "live_abandoned_carts")
    monitor = build_abandoned_cart_monitor(spark, folder, patience, max_delay)
    return _replay_feeds(
        monitor, [select_cart_feed(read_table(spark, data, "shop_events"))], deliveries
    )


def select_conversion_feeds(events: DataFrame, attempts: DataFrame) -> list[DataFrame]:
    """Select the purchases and successful contact attempts for `build_conversion_monitor`."""
    purchases = events.filter(
        (F.col("event_type") == "purchase") & all_not_null("account_id")
    )
    contacts = attempts.filter(F.col("outcome").isin(*REACHED_OUTCOMES))
    return [
        purchases.select(
            "event_id", "account_id", "value", *_timestamp_columns("event_time")
        ),
        contacts.select(
            "attempt_id",
            "account_id",
            "campaign_id",
            "rep_id",
            *_timestamp_columns("started_at"),
        ),
    ]


def build_conversion_monitor(
    spark: SparkSession,
    folder: str,
    within: timedelta = ONE_DAY,
    max_delay: timedelta = MAX_DELAY,
    max_lag: timedelta | None = None,
) -> EventTimeBuffer:
    """Build a monitor that stores purchases made after a successful contact.

    Start it on the output of `select_conversion_feeds`. Set `max_lag` for live feeds, or purchases
    stay buffered whenever the contact feed is idle, such as over a weekend.
    """

    def attribute_purchases(due_df: DataFrame, context_df: DataFrame) -> DataFrame:
        purchase_cols = ["event_id", "account_id", "value"]
        attribution_cols = ["attempt_id", "campaign_id", "rep_id"]
        joined_df = asof_join(
            due_df.filter(all_not_null("event_id")).select(
                *purchase_cols, "happened_at"
            ),
            context_df.filter(all_not_null("attempt_id")).select(
                *attribution_cols, "account_id", "happened_at"
            ),
            ["account_id"],
            "happened_at",
            "happened_at",
            prefer="attempt_id",
            strict=True,
            within=within,
        )
        return (
            joined_df.filter(all_not_null("match"))
            .select(*purchase_cols, "match.*")
            .drop("happened_at")
        )

    return EventTimeBuffer(
        spark,
        folder,
        attribute_purchases,
        feeds=2,
        look_back=within,
        max_delay=max_delay,
        max_lag=max_lag,
    )


def live_contact_conversions(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    within: timedelta = ONE_DAY,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Join the contact and shop streams to find purchases made soon after a successful contact.

    A purchase is attributed to the latest on-time attempt that reached the customer before it, at
    most `within` earlier, regardless of arrival order.
    """
    events, attempts = read_tables(spark, data, "shop_events", "contact_attempts")
    folder = resolve_output_folder(spark, out, "live_contact_conversions")
    monitor = build_conversion_monitor(spark, folder, within, max_delay)
    return _replay_feeds(monitor, select_conversion_feeds(events, attempts), deliveries)


def _timestamp_columns(time_col: str) -> list[Column]:
    return [F.col(time_col).alias("happened_at"), F.col("received_at")]


def _replay_feeds(
    monitor: EventTimeBuffer, feeds: list[DataFrame], deliveries: int
) -> DataFrame:
    replay_tables(feeds, monitor.folder, monitor.start, deliveries)
    return money_as_double(monitor.outcome())
