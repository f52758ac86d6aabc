"""Data quality checks to run on orders and order lines before reporting."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, sum_or_zero
from orderloom.functions.dates import month_start, interval_to_seconds
from orderloom.functions.money import money_as_double
from orderloom.operators.ordered import carry_over
from orderloom.operators.quantiles import discrete_quantile, rank_value_counts
from orderloom.plans.facts import get_orders_in_period, deduplicate_lines
from orderloom.plans.rules import MAX_DELAY
from orderloom.sources.tables import DataSource, read_table, read_tables

# Maps each feed to its ID column and event time column.
FEEDS = {
    "shop_events": ("event_id", "event_time"),
    "contact_attempts": ("attempt_id", "started_at"),
    "order_changes": ("change_id", "changed_at"),
}


def sales_audit(
    spark: SparkSession, data: DataSource, *, tolerance_cents: int = 1
) -> DataFrame:
    """Count the violations of each data quality rule for orders and order lines.

    * `surplus_line_rows`: duplicate rows of a line. The other rules use deduplicated lines.
    * `line_without_order`, `order_without_lines`: orphaned lines and orders with no lines.
    * `unknown_product`, `unknown_account`, `unknown_rep`: foreign keys with no matching row.
    * `shipped_before_order`: lines whose ship date is before the order date.
    * `total_mismatch`: orders whose total differs from the sum of their lines, including tax,
      by more than the tolerance.
    """
    lines, headers, accounts, products, reps = read_tables(
        spark, data, "order_lines", "order_headers", "accounts", "products", "reps"
    )
    violation_dfs = [
        _count_line_violations(lines, headers, products, tolerance_cents),
        _count_unknown_ids(headers, accounts, "account_id", "unknown_account"),
        _count_unknown_ids(headers, reps, "rep_id", "unknown_rep"),
    ]
    return reduce(
        DataFrame.union,
        [df.unpivot([], None, "rule", "violations") for df in violation_dfs],
    )


def duplicate_orders(
    spark: SparkSession, data: DataSource, *, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find likely duplicate orders, which would inflate sales.

    An order is flagged if the same account placed one with the same total at most `within` earlier.
    """
    orders = read_table(spark, data, "order_headers").filter(
        all_not_null("account_id", "total")
    )
    with_previous = carry_over(
        orders.select("order_id", "account_id", "total", "ordered_at"),
        ["account_id", "total"],
        ["ordered_at", "order_id"],
        F.struct("order_id", "ordered_at"),
        "previous",
    )
    gap = F.col("ordered_at") - F.col("previous.ordered_at")
    return (
        with_previous.filter(gap <= F.lit(within))
        .select(
            "order_id",
            F.col("previous.order_id").alias("previous_order_id"),
            "account_id",
            "total",
            interval_to_seconds(gap).alias("gap_seconds"),
        )
        .transform(money_as_double)
    )


def feed_delays(
    spark: SparkSession, data: DataSource, *, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Report delivery delays and duplicate counts per feed and arrival month.

    Shows what a stream drops by waiting only `max_delay`: `late` rows, and `early` rows whose
    event time is after their arrival time. Delays are rounded up to whole minutes.
    """
    arrivals = [
        read_table(spark, data, feed)
        .groupBy(
            id_col,
            "received_at",
            (F.col("received_at") - F.col(time_col)).alias("delay"),
        )
        .agg((F.count("*") - 1).alias("copies"))
        .withColumns({"feed": F.lit(feed), "month": month_start("received_at")})
        for feed, (id_col, time_col) in FEEDS.items()
    ]
    delay = F.col("delay")
    delay_histogram = (
        reduce(DataFrame.union, arrivals)
        .groupBy(
            "feed",
            "month",
            F.ceil(interval_to_seconds(delay) / 60).cast("long").alias("minutes"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("copies").alias("copies"),
            F.count_if(delay < F.lit(timedelta(0))).alias("early"),
            F.count_if(delay > F.lit(max_delay)).alias("late"),
        )
    )
    return (
        rank_value_counts(delay_histogram, ["feed", "month"], "minutes")
        .groupBy("feed", "month")
        .agg(
            F.sum("count").alias("arrivals"),
            *[F.sum(name).alias(name) for name in ("copies", "early", "late")],
            discrete_quantile("minutes", 50).alias("median_minutes"),
            discrete_quantile("minutes", 99).alias("p99_minutes"),
        )
    )


def _count_line_violations(
    lines: DataFrame, headers: DataFrame, products: DataFrame, tolerance_cents: int
) -> DataFrame:
    """Evaluate the line rules in a single pass and return one row with a count column per rule."""
    gross = F.col("net") * (1 + coalesce_zero("tax").cast("decimal(3,2)"))
    product_lookup = products.select("product_id", F.lit(True).alias("listed"))
    # Join products first so that all later steps reuse a single shuffle of the lines by order.
    shipments = (
        deduplicate_lines(lines.join(product_lookup, "product_id", "left"))
        .groupBy("order_id", "shipped_on")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(all_not_null("product_id") & ~all_not_null("listed")).alias(
                "unlisted"
            ),
            F.sum(gross).alias("gross"),
        )
    )
    orders = (
        shipments.join(get_orders_in_period(headers), "order_id", "left")
        .groupBy("order_id", "order_date", "total")
        .agg(
            *[F.sum(name).alias(name) for name in ("lines", "unlisted", "gross")],
            sum_or_zero("lines", F.col("shipped_on") < F.col("order_date")).alias(
                "early"
            ),
        )
    )
    is_mismatch = F.abs(F.col("total") - F.col("gross")) * 100 > tolerance_cents
    raw_line_count = lines.count()
    order_count = headers.count()
    return orders.agg(
        (raw_line_count - sum_or_zero("lines")).alias("surplus_line_rows"),
        sum_or_zero("lines", ~all_not_null("order_date")).alias("line_without_order"),
        (order_count - F.count("order_date")).alias("order_without_lines"),
        sum_or_zero("unlisted").alias("unknown_product"),
        sum_or_zero("early").alias("shipped_before_order"),
        F.count_if(is_mismatch).alias("total_mismatch"),
    )


def _count_unknown_ids(
    headers: DataFrame, dimension: DataFrame, key: str, rule: str
) -> DataFrame:
    key_counts = headers.filter(all_not_null(key)).groupBy(key).count()
    # Force a sort-merge join: based on file size alone, Spark would broadcast millions of IDs.
    known_ids = dimension.select(key, F.lit(True).alias("known")).hint("merge")
    joined = key_counts.join(known_ids, key, "left")
    return joined.agg(sum_or_zero("count", ~all_not_null("known")).alias(rule))
