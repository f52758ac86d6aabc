"""Distinct counts, quantiles and heavy hitters from mergeable sketches.

Each task pre-aggregates its own rows and only the sketches are shuffled, so a large group costs no
more than a small one.
"""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero
from orderloom.functions.dates import month_start, week_start
from orderloom.operators.calendar import explode_days, first_day
from orderloom.operators.ordered import add_row_numbers
from orderloom.plans.facts import classified, get_customer_orders, get_orders_in_period
from orderloom.plans.rules import AS_OF
from orderloom.session import shuffle_partitions
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder

# Log2 of the sketch sizes, giving standard errors of about 0.8% and 0.55%.
HLL_PRECISION = 14
THETA_PRECISION = 15

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# This many counters limit the error in a product's count to about 0.02% of all rows.
TRACKED_PRODUCTS = 10_000


def build_daily_buyer_sketches(headers: DataFrame, as_of: date) -> DataFrame:
    """Build a HyperLogLog `sketch` (a few kilobytes) of the buyers for each `day` that has any."""
    return (
        get_customer_orders(headers, last=as_of)
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.hll_sketch_agg("account_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_trailing_buyers(
    sketches: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Estimate distinct `buyers` per day and trailing window, using only the daily sketches."""
    window_days = F.explode(F.lit(list(windows)))
    max_offset = F.least(F.col("window_days") - 1, F.datediff(F.lit(as_of), "day"))
    estimates = (
        sketches.filter(F.col("day") <= as_of)
        .repartitionByRange(shuffle_partitions(sketches.sparkSession), "day")
        .withColumn("window_days", window_days)
        .withColumn("later", F.explode(F.sequence(F.lit(0), max_offset)))
        .groupBy(F.date_add("day", "later").alias("day"), "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )
    return (
        explode_days(first_day(sketches, "day"), as_of)
        .withColumn("window_days", window_days)
        .join(estimates, ["day", "window_days"], "left")
        .select(
            "day",
            F.col("window_days").cast("long"),
            coalesce_zero("buyers").alias("buyers"),
        )
    )


def approx_active_customers(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
    windows: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Estimate weekly, monthly and quarterly active buyers for every day.

    One small sketch is stored per day, so `estimate_trailing_buyers` can compute any other window
    without rescanning the orders.
    """
    folder = resolve_output_folder(spark, out, "approx_active_customers")
    sketches = StoredTable(spark, f"{folder}/daily_sketches")
    sketches.replace(
        build_daily_buyer_sketches(read_table(spark, data, "order_headers"), as_of)
    )
    return estimate_trailing_buyers(sketches.read(), as_of, windows)


def approx_ticket_quantiles(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per month and channel."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_total = F.col("total").cast("double")
    quantiles = F.percentile_approx(
        order_total, list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        get_orders_in_period(read_table(spark, data, "order_headers"), last=as_of)
        .filter(all_not_null("total"))
        .groupBy(month_start("order_date").alias("month"), "channel")
        .agg(
            F.count("*").alias("orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        )
    )


def approx_buyer_overlap(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the number of customers who bought from either and both of each category pair.

    Used to size cross-sell audiences. Only the categories' theta sketches are compared, never
    individual buyers.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    sketches = (
        classified(lines, products, "category")
        .join(get_customer_orders(headers, last=as_of), "order_id")
        .groupBy("category")
        .agg(F.theta_sketch_agg("account_id", THETA_PRECISION).alias("sketch"))
    )
    indexed_sketches = materialize(
        add_row_numbers(sketches, [], ["category"]).drop("group_size")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        indexed_sketches.toDF("category_b", "sketch_b", "place")
        .repartition(shuffle_partitions(spark), "place")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("place") - 1)))
        .join(indexed_sketches.toDF("category_a", "sketch_a", "place"), "place")
        .select(
            "category_a",
            "category_b",
            union_size.alias("buyers_either"),
            F.least(intersection_size, union_size).alias("buyers_both"),
        )
    )


def approx_popular_products(
    spark: SparkSession, data: DataSource, *, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least `min_share` of a week's shop views, with estimated counts.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_products = ceil(1 / threshold)
    max_tracked = max(TRACKED_PRODUCTS, 40 * max_products)
    top_products = F.call_function(
        "approx_top_k", "product_id", F.lit(max_products), F.lit(max_tracked)
    )
    return (
        read_table(spark, data, "shop_events")
        .filter((F.col("event_type") == "view") & all_not_null("product_id"))
        .select("event_id", week_start("event_time").alias("week"), "product_id")
        .distinct()
        .groupBy("week")
        .agg(F.count("*").alias("week_views"), top_products.alias("leaders"))
        .select("week", F.inline("leaders").alias("product_id", "views"), "week_views")
        .filter(F.col("views") >= F.col("week_views") * threshold)
    )
