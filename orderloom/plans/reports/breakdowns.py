"""Ledger sales breakdowns by geography and customer segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide, sum_or_zero
from orderloom.functions.money import money_as_double
from orderloom.operators.quantiles import discrete_quantile, rank_values
from orderloom.plans.facts import get_ledger_lines, get_ledger_orders
from orderloom.plans.rules import LEDGER_AS_OF
from orderloom.sources.tables import DataSource, read_tables

SEGMENTS = ("AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY")


def sales_rollup(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    levels: Sequence[str] = ("region", "nation", "segment"),
) -> DataFrame:
    """Roll up net sales and units by region, nation and segment, with subtotals and a grand total.

    `level` is the number of rolled-up columns, which distinguishes subtotals from groups with a
    null key. Sales with no matching customer are retained, so every level sums to the same total.
    """
    lineitem, orders, customer, nation, region = read_tables(
        spark, data, "lineitem", "orders", "customer", "nation", "region"
    )
    aggregates = [F.sum("net").alias("net"), F.sum("units").alias("units")]
    base_totals = (
        get_ledger_lines(lineitem, _with_customer(orders, customer, as_of))
        .groupBy("c_nationkey", "segment")
        .agg(*aggregates)
        .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
        .join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left")
        .withColumnsRenamed({"r_name": "region", "n_name": "nation"})
    )
    return (
        base_totals.rollup(*levels)
        .agg(F.bit_count(F.grouping_id()).cast("long").alias("level"), *aggregates)
        .select("level", *levels, "net", "units")
        .transform(money_as_double)
    )


def sales_pivot(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Pivot net sales to one row per order year and one column per customer segment.

    Sales outside `segments` are grouped under `other`, so each row sums to the yearly total.
    """
    lineitem, orders, customer = read_tables(
        spark, data, "lineitem", "orders", "customer"
    )
    pivot_key = F.when(F.col("segment").isin(*segments), F.col("segment")).otherwise(
        "other"
    )
    return (
        get_ledger_lines(
            lineitem,
            _with_customer(orders, customer, as_of).withColumn("cell", pivot_key),
        )
        .groupBy(F.year("order_date").cast("long").alias("order_year"))
        .pivot("cell", [*segments, "other"])
        .agg(F.sum("net").cast("double"))
        .fillna(0.0)
        .withColumnsRenamed({segment: segment.lower() for segment in segments})
    )


def ticket_stats(
    spark: SparkSession, data: DataSource, *, as_of: date = LEDGER_AS_OF
) -> DataFrame:
    """Compute the order count and mean, median and 90th percentile order value per segment.

    Percentiles are exact and discrete (no interpolation). Orders with a null price are excluded.
    """
    orders, customer = read_tables(spark, data, "orders", "customer")
    priced_orders = _with_customer(orders, customer, as_of).filter(
        all_not_null("booked")
    )
    return (
        rank_values(priced_orders, ["segment"], "booked")
        .groupBy("segment")
        .agg(
            sum_or_zero("count").alias("orders"),
            safe_divide(
                sum_or_zero(F.col("booked") * F.col("count")), sum_or_zero("count")
            ).alias("mean_booked"),
            discrete_quantile("booked", 50).alias("median_booked"),
            discrete_quantile("booked", 90).alias("p90_booked"),
        )
        .transform(money_as_double)
    )


def _with_customer(orders: DataFrame, customer: DataFrame, as_of: date) -> DataFrame:
    return get_ledger_orders(orders, last=as_of).join(
        customer.withColumnRenamed("c_mktsegment", "segment"),
        F.col("o_custkey") == F.col("c_custkey"),
        "left",
    )
