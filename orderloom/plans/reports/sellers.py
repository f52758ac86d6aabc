"""Performance reports for sales reps and their teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide, sum_or_zero
from orderloom.functions.dates import window_start
from orderloom.functions.money import money_as_double
from orderloom.operators.graph import find_ancestors, build_parent_links
from orderloom.plans.facts import (
    get_orders_in_period,
    aggregate_order_sales,
    build_sales_lines,
)
from orderloom.plans.rules import AS_OF, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_tables


def seller_scorecard(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each rep's recent net sales, line, order and customer counts, and line return rate.

    Includes every rep with sales, even those who have left or are missing from the reps table.
    """
    lines, headers, reps = read_tables(
        spark, data, "order_lines", "order_headers", "reps"
    )
    recent_orders = get_orders_in_period(
        headers, first=window_start(as_of, days), last=as_of
    )
    rep_metrics = (
        aggregate_order_sales(
            lines, recent_orders.filter(all_not_null("rep_id")), few_orders=True
        )
        .groupBy("rep_id")
        .agg(
            F.sum("net").alias("net"),
            F.sum("lines").alias("lines"),
            F.count("*").alias("orders"),
            F.count_distinct("account_id").alias("customers"),
            safe_divide(F.sum("returned_lines"), F.sum("lines")).alias("return_share"),
        )
    )
    return (
        rep_metrics.join(reps, "rep_id", "left")
        .select(
            "rep_id", "rep_name", "net", "lines", "orders", "customers", "return_share"
        )
        .transform(money_as_double)
    )


def team_rollup(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Roll up recent orders through the sales hierarchy to get team totals for each rep.

    A team is a rep plus all direct and indirect reports. A customer served by several members is
    counted once, as is each rep in a reporting cycle.
    """
    reps, headers = read_tables(spark, data, "reps", "order_headers")
    team_members = find_ancestors(build_parent_links(reps, "rep_id", "manager_id"))
    rep_sales = (
        get_orders_in_period(headers, first=window_start(as_of, days), last=as_of)
        .groupBy(F.col("rep_id").alias("node"), "account_id")
        .agg(F.count("*").alias("orders"), sum_or_zero("total").alias("booked"))
    )
    team_sales = (
        rep_sales.join(team_members, "node")
        .groupBy("ancestor")
        .agg(
            sum_or_zero("booked", F.col("distance") == 0).alias("own_booked"),
            sum_or_zero("orders").alias("team_orders"),
            sum_or_zero("booked").alias("team_booked"),
            F.count_distinct("account_id").alias("team_customers"),
        )
    )
    return (
        team_members.groupBy("ancestor")
        .agg(F.count("*").alias("team_size"))
        .join(money_as_double(team_sales), "ancestor", "left")
        .withColumnRenamed("ancestor", "rep_id")
        .fillna(0)
    )


def discount_leakage(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Compare each rep's recent discounts with the average for the products they sold.

    `expected` applies each product's overall discount rate to the rep's lines, which controls for
    product mix. `excess` is `granted` minus `expected`. Credits and free-text lines are excluded;
    orders without a rep are grouped into a separate row.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    recent_orders = get_orders_in_period(
        headers, first=window_start(as_of, days), last=as_of
    )
    eligible_lines = lines.filter(all_not_null("product_id") & (F.col("amount") > 0))
    product_window = Window.partitionBy("product_id")
    baseline_rate = safe_divide(
        F.sum("granted").over(product_window), F.sum("gross").over(product_window)
    )
    return (
        build_sales_lines(eligible_lines, recent_orders, few_orders=True)
        .groupBy("product_id", "rep_id")
        .agg(
            F.sum("amount").alias("gross"),
            F.sum(F.col("amount") - F.col("net")).alias("granted"),
        )
        .withColumn("expected", F.col("gross") * baseline_rate)
        .groupBy("rep_id")
        .agg(*[F.sum(name).alias(name) for name in ("gross", "granted", "expected")])
        .withColumn("excess", F.col("granted") - F.col("expected"))
        .transform(money_as_double)
    )
