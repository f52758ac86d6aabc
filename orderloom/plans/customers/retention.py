"""Customer retention and repurchase timing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide
from orderloom.functions.dates import age_in_days, month_start, calendar_months_between
from orderloom.operators.ranking import top_k
from orderloom.plans.facts import (
    get_customer_orders,
    get_ledger_orders,
    aggregate_daily_orders,
    with_account,
)
from orderloom.plans.rules import AS_OF, LEDGER_AS_OF
from orderloom.sources.tables import DataSource, read_table, read_tables

MIN_ORDER_DATES = 3


def order_cadence_aggregates(as_of: date) -> list[Column]:
    """Return the aggregates required by `mean_order_gap_days` and `is_overdue`.

    They expect one row per buyer and distinct `order_date`.
    """
    return [
        F.count("*").alias("order_dates"),
        F.max("order_date").alias("last_order_date"),
        age_in_days(F.max("order_date"), as_of).alias("days_since"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("span_days"),
    ]


def mean_order_gap_days() -> Column:
    """Return the mean number of days between a buyer's order dates."""
    return safe_divide("span_days", F.col("order_dates") - 1)


def is_overdue(min_dates: int = MIN_ORDER_DATES, gap_multiplier: int = 1) -> Column:
    """Check if a regular buyer has not ordered for over `gap_multiplier` times their mean gap."""
    # Cross-multiply instead of dividing to keep the comparison exact.
    exceeds_gap = (
        F.col("days_since") * (F.col("order_dates") - 1)
        > F.col("span_days") * gap_multiplier
    )
    return (F.col("order_dates") >= min_dates) & exceeds_gap


def repurchase_due(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    min_dates: int = MIN_ORDER_DATES,
) -> DataFrame:
    """Return the ledger's regular buyers who are overdue based on their own order cadence.

    A regular buyer has ordered on at least `min_dates` distinct days.
    """
    return (
        get_ledger_orders(read_table(spark, data, "orders"), last=as_of)
        .filter(all_not_null("o_custkey"))
        .select(F.col("o_custkey").alias("custkey"), "order_date")
        .distinct()
        .groupBy("custkey")
        .agg(*order_cadence_aggregates(as_of))
        .filter(is_overdue(min_dates))
        .withColumn("mean_gap_days", mean_order_gap_days())
        .drop("span_days")
    )


def cohort_retention(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of each first-order-month cohort that ordered in each later month.

    Months in which no account in the cohort ordered are omitted.
    """
    cohort = F.min("month").over(Window.partitionBy("account_id"))
    return (
        get_customer_orders(read_table(spark, data, "order_headers"), last=as_of)
        .select("account_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort",
            calendar_months_between("cohort", "month")
            .cast("long")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("buyers"))
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
        .withColumn("retention", safe_divide("buyers", "cohort_size"))
    )


def repurchase_survival(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of first-time buyers with no second order, by segment and days elapsed.

    This is the Kaplan-Meier estimate. Buyers who have not reordered yet are right-censored at
    `as_of`; excluding them would underestimate the time to a repeat order.
    """
    headers, accounts = read_tables(spark, data, "order_headers", "accounts")
    daily_orders = aggregate_daily_orders(get_customer_orders(headers, last=as_of))
    has_repurchased = F.count("*") == 2
    observation_end = F.when(has_repurchased, F.max("order_date")).otherwise(as_of)
    durations = (
        top_k(daily_orders, ["account_id"], ["order_date"], 2)
        .groupBy("account_id")
        .agg(
            has_repurchased.alias("repeated"),
            F.datediff(observation_end, F.min("order_date")).cast("long").alias("days"),
        )
    )
    segment_window = Window.partitionBy("segment")
    survival_factor = 1 - safe_divide("repeats", "at_risk")
    return (
        with_account(durations, accounts, "segment")
        .groupBy("segment", "days")
        .agg(F.count("*").alias("buyers"), F.count_if("repeated").alias("repeats"))
        .withColumn(
            "at_risk", F.sum("buyers").over(segment_window.orderBy(F.desc("days")))
        )
        .filter(F.col("repeats") > 0)
        .withColumn(
            "survival", F.product(survival_factor).over(segment_window.orderBy("days"))
        )
        .select("segment", "days", "at_risk", "repeats", "survival")
    )
