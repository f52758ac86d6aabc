"""Open order summary and aging reports."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.functions.dates import age_in_days, window_start
from orderloom.functions.money import money_as_double
from orderloom.operators.calendar import create_values_df
from orderloom.plans.facts import get_ledger_orders
from orderloom.plans.rules import AGING_EDGES, LEDGER_AS_OF, OPEN_STATUSES, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_table, read_tables


class AgeBucket(NamedTuple):
    """A half-open age range [`start`, `end`) in days; `end` is None for the oldest bucket."""

    label: str
    start: int
    end: int | None


def build_age_buckets(edges: Sequence[int]) -> list[AgeBucket]:
    """Build age buckets from strictly increasing edges: (30, 60) gives '0-29', '30-59' and '60+'."""
    if any(start >= end for start, end in pairwise([0, *edges])):
        raise ValueError(f"aging edges must be positive and rising, got {edges}")
    return [
        AgeBucket(f"{start}-{end - 1}" if end else f"{start}+", start, end)
        for start, end in pairwise([0, *edges, None])
    ]


def open_sales_summary(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    days: int = WINDOW_DAYS,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Aggregate recent open ledger orders by region and customer segment.

    Returns order count, customer count and booked value for the last `days` days. Orders with no
    matching region are excluded; null prices count as 0.
    """
    orders, customer, nation, region = read_tables(
        spark, data, "orders", "customer", "nation", "region"
    )
    customer_totals = (
        get_ledger_orders(orders, first=window_start(as_of, days), last=as_of)
        .filter(F.col("o_orderstatus").isin(*open_statuses))
        .groupBy("o_custkey")
        .agg(F.count("*").alias("open_orders"), sum_or_zero("booked").alias("booked"))
    )
    return (
        customer_totals.join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"))
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
        .groupBy(
            F.col("r_name").alias("region"), F.col("c_mktsegment").alias("segment")
        )
        .agg(
            F.sum("open_orders").alias("open_orders"),
            F.count("*").alias("customers"),
            F.sum("booked").alias("booked"),
        )
        .transform(money_as_double)
    )


def order_aging(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    edges: Sequence[int] = AGING_EDGES,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return the count and booked value of open orders per age bucket.

    Empty buckets are included. Uses the current order status; see `daily_open_book` for
    point-in-time history.
    """
    buckets = build_age_buckets(edges)
    age_days = age_in_days("order_date", as_of)
    bucket_cases = [
        F.when(age_days >= bucket.start, bucket.label) for bucket in reversed(buckets)
    ]
    bucketed_orders = (
        get_ledger_orders(read_table(spark, data, "orders"), last=as_of)
        .filter(F.col("o_orderstatus").isin(*open_statuses))
        .select(F.coalesce(*bucket_cases).alias("bucket"), "order_date", "booked")
    )
    all_buckets = create_values_df(
        spark, "bucket", [bucket.label for bucket in buckets]
    )
    return (
        bucketed_orders.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            F.count("order_date").alias("open_orders"),
            sum_or_zero("booked").alias("booked"),
        )
        .transform(money_as_double)
    )
