"""Streaming aggregations of web shop purchases.

A window is written as soon as it contains a purchase, and updated as more arrive. The watermark is
used only for state eviction. The output tables are partitioned by month.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.columns import all_not_null, sum_or_zero
from orderloom.functions.dates import month_start, to_wall_clock
from orderloom.functions.money import money_as_double
from orderloom.operators.joins import uniform_salted_join
from orderloom.operators.ranking import top_k
from orderloom.plans.facts import with_product
from orderloom.plans.rules import MAX_DELAY
from orderloom.sources.stored import Partitioning, StoredTable
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder
from orderloom.streaming.feeds import (
    format_duration,
    is_on_time,
    start_stream,
    get_on_time_events,
)
from orderloom.streaming.replay import DELIVERIES, replay_tables

HOUR = timedelta(hours=1)
QUARTER_HOUR = timedelta(minutes=15)
DAY = timedelta(days=1)


def windowed_sales(
    purchases: DataFrame, size: timedelta, slide: timedelta, *keys: str
) -> DataFrame:
    """Aggregate `get_on_time_events` output into `purchases` and `revenue` by window and `keys`."""
    return (
        purchases.groupBy(
            F.window("instant", format_duration(size), format_duration(slide)), *keys
        )
        .agg(F.count("*").alias("purchases"), sum_or_zero("value").alias("revenue"))
        .select(
            to_wall_clock("window.start").alias("window_start"),
            to_wall_clock("window.end").alias("window_end"),
            *keys,
            "purchases",
            "revenue",
        )
    )


def start_sales(
    events: DataFrame,
    folder: str,
    *,
    size: timedelta = HOUR,
    max_delay: timedelta = MAX_DELAY,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Maintain the `windows` table, and route late or future-dated purchases to `untimely`."""
    spark = events.sparkSession
    windows = StoredTable(
        spark,
        f"{folder}/windows",
        ["window_start"],
        _monthly_partitioning("window_start"),
    )
    quarantine = StoredTable(
        spark, f"{folder}/untimely", ["event_id"], _monthly_partitioning("received_at")
    )

    def upsert_rejected(batch_df: DataFrame, batch_name: str) -> bool:
        return quarantine.upsert(batch_df.distinct(), batch_name)

    purchases = events.filter(_is_purchase())
    sales = windowed_sales(
        get_on_time_events(purchases, max_delay, "value"), size, size
    )
    rejected_df = purchases.filter(~is_on_time("event_time", max_delay))
    return [
        start_stream(
            sales, f"{folder}/checkpoint", windows.upsert, mode="update", every=every
        ),
        start_stream(
            rejected_df, f"{folder}/untimely-checkpoint", upsert_rejected, every=every
        ),
    ]


def live_sales(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    size: timedelta = HOUR,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream shop purchases into a table of count and revenue per window (hourly by default).

    Redelivered events are deduplicated. Purchases that arrive more than `max_delay` late, or are
    timestamped after their arrival, go to a quarantine table and are excluded from the aggregates.
    """
    events = read_table(spark, data, "shop_events")
    folder = resolve_output_folder(spark, out, "live_sales")
    start_queries = partial(start_sales, folder=folder, size=size, max_delay=max_delay)
    replay_tables([events.filter(_is_purchase())], folder, start_queries, deliveries)
    return money_as_double(StoredTable(spark, f"{folder}/windows").read())


def start_regional_sales(
    events: DataFrame,
    accounts: DataFrame,
    folder: str,
    *,
    size: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    max_delay: timedelta = MAX_DELAY,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Maintain the `windows` table of sliding-window sales per region.

    Spark cannot split a skewed join key inside a stateful stream, so regions are joined per
    micro-batch, with salting to spread hot accounts and guest purchases across all tasks.
    """
    key_cols = ["window_start", "window_end", "region"]
    windows = StoredTable(
        events.sparkSession,
        f"{folder}/windows",
        key_cols,
        _monthly_partitioning("window_start"),
    )
    regions = accounts.select("account_id", "region")

    def accumulate_sales(batch_df: DataFrame, batch_name: str) -> bool:
        enriched_df = uniform_salted_join(materialize(batch_df), regions, "account_id")
        windows.accumulate(
            windowed_sales(enriched_df, size, slide, "region"), batch_name
        )
        return True

    purchases = get_on_time_events(
        events.filter(_is_purchase()), max_delay, "account_id", "value"
    )
    return [
        start_stream(
            purchases,
            f"{folder}/checkpoint",
            accumulate_sales,
            mode="update",
            every=every,
        )
    ]


def live_sales_sliding(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    size: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream on-time purchases into sliding windows per region (by default 1 hour, every 15 minutes).

    Guests, unknown accounts and accounts without a region are grouped under the null region.
    """
    events, accounts = read_tables(spark, data, "shop_events", "accounts")
    folder = resolve_output_folder(spark, out, "live_sales_sliding")

    def start_queries(stream_df: DataFrame, every: timedelta) -> list[StreamingQuery]:
        return start_regional_sales(
            stream_df,
            accounts,
            folder,
            size=size,
            slide=slide,
            max_delay=max_delay,
            every=every,
        )

    replay_tables(
        [events.filter(_is_purchase()).drop("props")], folder, start_queries, deliveries
    )
    return money_as_double(StoredTable(spark, f"{folder}/windows").read())


def start_leaderboard(
    events: DataFrame,
    products: DataFrame,
    folder: str,
    *,
    k: int = 10,
    max_delay: timedelta = MAX_DELAY,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Maintain daily `totals` per product, and recompute the `leaderboard` for affected days.

    All totals are kept because a refund can drop a top product below one whose total is unchanged.
    """
    spark = events.sparkSession
    totals = StoredTable(
        spark, f"{folder}/totals", ["day", "product_id"], _monthly_partitioning("day")
    )
    leaderboard = StoredTable(
        spark, f"{folder}/leaderboard", ["day", "rank"], _monthly_partitioning("day")
    )

    def update_leaderboard(batch_df: DataFrame, batch_name: str) -> bool:
        is_new_batch = totals.upsert(batch_df, batch_name)
        affected_days = totals.written_by(batch_name).select("day").distinct()
        candidates = totals.beside(affected_days).join(affected_days, "day")
        top_products = top_k(candidates, ["day"], [F.desc("revenue"), "product_id"], k)
        enriched_df = with_product(top_products, products, "product_name")
        leaderboard.upsert(
            enriched_df.select(
                "day", "rank", "product_id", "product_name", "purchases", "revenue"
            ),
            batch_name,
        )
        return is_new_batch

    purchase_events = events.filter(_is_purchase() & all_not_null("product_id"))
    purchases = get_on_time_events(purchase_events, max_delay, "product_id", "value")
    daily_sales = windowed_sales(purchases, DAY, DAY, "product_id").select(
        F.to_date("window_start").alias("day"), "product_id", "purchases", "revenue"
    )
    return [
        start_stream(
            daily_sales,
            f"{folder}/checkpoint",
            update_leaderboard,
            mode="update",
            every=every,
        )
    ]


def live_top_products(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    k: int = 10,
    max_delay: timedelta = MAX_DELAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream on-time purchases into a stored leaderboard of each day's best-selling products.

    Products are ranked by revenue, with ties broken by the lower product id.
    """
    events, products = read_tables(spark, data, "shop_events", "products")
    folder = resolve_output_folder(spark, out, "live_top_products")
    start_queries = partial(
        start_leaderboard, products=products, folder=folder, k=k, max_delay=max_delay
    )
    replay_tables(
        [events.filter(_is_purchase()).drop("props")], folder, start_queries, deliveries
    )
    return money_as_double(StoredTable(spark, f"{folder}/leaderboard").read())


def _monthly_partitioning(time_col: str) -> Partitioning:
    return Partitioning("month", month_start(time_col))


def _is_purchase() -> Column:
    return F.col("event_type") == "purchase"
