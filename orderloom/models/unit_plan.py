"""Hierarchical forecast of next week's units, reconciled across product, category and region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide, sum_or_zero
from orderloom.operators.reconciliation import build_group_keys, reconcile
from orderloom.plans.facts import get_orders_in_period, build_sales_lines, with_account
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

LEVELS = {
    "product_region": ["product_id", "region"],
    "product": ["product_id"],
    "category_region": ["category", "region"],
    "category": ["category"],
    "region": ["region"],
    "total": [],
}
# Solving these levels exactly in each iteration makes the iteration count depend on the regions
# rather than the products.
NESTED_LEVELS = ("category_region", "region", "total")


def reconciled_forecast(
    spark: SparkSession, data: DataSource, *, week_start: date = AS_OF, weeks: int = 13
) -> DataFrame:
    """Forecast a week's units per product, category and region so that they add up at every level.

    Each group's `base` forecast is its median weekly units over the preceding `weeks`, counting
    empty weeks as 0. Medians are not additive, so `forecast` is the least-squares reconciliation of
    the base forecasts; it may be negative. Columns that are not part of a `level` are null, and a
    null region or category forms its own group. Only known products are counted. Returned lines are
    included and credits are excluded.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    products, accounts = read_tables(spark, data, "products", "accounts")
    start_date = week_start - timedelta(weeks=weeks)
    end_date = week_start - timedelta(days=1)
    orders = with_account(
        get_orders_in_period(headers, first=start_date, last=end_date),
        accounts,
        "region",
    )
    week_index = integer_divide(F.datediff("order_date", F.lit(start_date)), 7)
    weekly_units = F.array(
        *[sum_or_zero("quantity", week_index == i) for i in range(weeks)]
    )
    bottom_series = materialize(
        build_sales_lines(lines.filter(F.col("quantity") > 0), orders, few_orders=True)
        .groupBy("product_id", "region")
        .agg(weekly_units.alias("weekly"))
        .join(products.select("product_id", "category"), "product_id")
    )
    sorted_units = F.sort_array(
        F.array(*[F.sum(F.col("weekly")[i]) for i in range(weeks)])
    )
    median = (sorted_units[(weeks - 1) // 2] + sorted_units[weeks // 2]) / 2
    group_members = bottom_series.withColumn(
        "group", F.explode(build_group_keys(LEVELS))
    )
    base_forecasts = group_members.groupBy("group").agg(median.alias("base"))
    return reconcile(bottom_series, base_forecasts, LEVELS, NESTED_LEVELS).select(
        *[f"group.{name}" for name in ("level", "product_id", "category", "region")],
        "base",
        F.col("reconciled").alias("forecast"),
    )
