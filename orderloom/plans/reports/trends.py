"""Sales trends. Facts are pre-aggregated by period to keep window function inputs small."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, safe_divide
from orderloom.functions.dates import month_start
from orderloom.functions.money import money_as_double
from orderloom.operators.calendar import explode_days, explode_months, first_day
from orderloom.plans.facts import (
    get_customer_orders,
    get_ledger_lines,
    get_ledger_orders,
    aggregate_daily_orders,
    with_account,
)
from orderloom.plans.rules import AS_OF, LEDGER_AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize


def period_growth(
    spark: SparkSession, data: DataSource, *, as_of: date = LEDGER_AS_OF
) -> DataFrame:
    """Return monthly net sales with month-over-month and year-over-year growth.

    Growth is a fraction, and is null when the comparison month had no sales.
    """
    lineitem, orders = read_tables(spark, data, "lineitem", "orders")
    monthly_sales = (
        get_ledger_lines(lineitem, get_ledger_orders(orders, last=as_of))
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum("net").alias("net"))
    )

    def growth_rate(lag_months: int) -> Column:
        prior_net = F.lag("net", lag_months).over(Window.orderBy("month"))
        return safe_divide(F.col("net") - prior_net, prior_net)

    return (
        explode_months(first_day(orders, "o_orderdate"), as_of)
        .join(monthly_sales, "month", "left")
        .withColumn("net", coalesce_zero("net"))
        .withColumns({"month_growth": growth_rate(1), "year_growth": growth_rate(12)})
        .transform(money_as_double)
    )


def running_sales(
    spark: SparkSession, data: DataSource, *, as_of: date = LEDGER_AS_OF
) -> DataFrame:
    """Return daily net sales with month-to-date and year-to-date totals and a 7-day moving average.

    Days without sales count as 0. The first six days are averaged over a partial window.
    """
    lineitem, orders = read_tables(spark, data, "lineitem", "orders")
    daily_sales = (
        get_ledger_lines(lineitem, get_ledger_orders(orders, last=as_of))
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.sum("net").alias("net"))
    )

    def sum_to_date(unit: str) -> Column:
        return F.sum("net").over(
            Window.partitionBy(F.trunc("day", unit)).orderBy("day")
        )

    window_7d = Window.orderBy("day").rowsBetween(-6, 0)
    return (
        explode_days(first_day(orders, "o_orderdate"), as_of)
        .join(daily_sales, "day", "left")
        .withColumn("net", coalesce_zero("net"))
        .withColumn(
            "mean_7d",
            safe_divide(F.sum("net").over(window_7d), F.count("*").over(window_7d)),
        )
        .withColumns(
            {"month_to_date": sum_to_date("month"), "year_to_date": sum_to_date("year")}
        )
        .select("day", "net", "month_to_date", "year_to_date", "mean_7d")
        .transform(money_as_double)
    )


def sales_anomalies(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    weeks: int = 8,
    min_spreads: int = 5,
    min_percent: int = 25,
) -> DataFrame:
    """Find days on which a region's bookings are outliers for that weekday.

    `usual` is the median for the same weekday over the previous `weeks` weeks, and `spread` is the
    median absolute deviation (MAD). Medians keep one promotion from masking the next. A day is
    flagged if its absolute deviation exceeds both `min_spreads` MADs and `min_percent` of `usual`.
    """
    headers, accounts = read_tables(spark, data, "order_headers", "accounts")
    regional_bookings = materialize(
        with_account(
            aggregate_daily_orders(get_customer_orders(headers, last=as_of)),
            accounts,
            "region",
        )
        .filter(all_not_null("region"))
        .groupBy("region", F.col("order_date").alias("day"))
        .agg(F.sum("booked").cast("decimal(28,2)").alias("booked"))
    )
    regions = regional_bookings.select("region").distinct()
    date_spine = explode_days(
        regions.withColumn("first_day", first_day(headers, "ordered_at").scalar()),
        as_of,
    )
    weekday_window = Window.partitionBy("region", F.weekday("day")).orderBy("day")
    abs_deviations = F.transform("past", lambda booked: F.abs(booked - F.col("usual")))
    deviation = F.col("booked") - F.col("usual")
    return (
        date_spine.join(regional_bookings, ["region", "day"], "left")
        .withColumn("booked", coalesce_zero("booked"))
        .withColumn(
            "past",
            F.collect_list("booked").over(weekday_window.rowsBetween(-weeks, -1)),
        )
        .filter(F.size("past") == weeks)
        .withColumn("usual", _median(F.col("past"), weeks))
        .withColumn("spread", _median(abs_deviations, weeks))
        .filter(F.col("spread") > 0)
        .filter(F.abs(deviation) > F.col("spread") * min_spreads)
        .filter(F.abs(deviation) * 100 > F.abs("usual") * min_percent)
        .withColumn("score", safe_divide(deviation, "spread"))
        .drop("past")
        .transform(money_as_double)
    )


def _median(values: Column, length: int) -> Column:
    sorted_values = F.sort_array(values)
    return (
        F.get(sorted_values, (length - 1) // 2) + F.get(sorted_values, length // 2)
    ) * Decimal("0.5")
