"""Key account selection using a skyline (Pareto frontier), which needs no metric weights."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.functions.dates import age_in_days, year_before
from orderloom.functions.money import money_as_double
from orderloom.operators.skyline import skyline
from orderloom.plans.facts import get_customer_orders, build_sales_lines
from orderloom.plans.finance.profitability import with_unit_cost
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables


def unbeaten_customers(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the customers on the Pareto frontier of margin, growth and recency.

    All three use the trailing year's lines, excluding returns. `margin` is net sales minus cost of
    goods, over lines with a known cost. `growth` is the relative change in net sales from the first
    half-year to the second, to four decimals, so customers need positive first-half net to qualify.
    One customer dominates another if at least as good on all three metrics and better on one.
    """
    lines, headers, costs = read_tables(
        spark, data, "order_lines", "order_headers", "product_costs"
    )
    start_date = year_before(as_of) + timedelta(days=1)
    sales = build_sales_lines(
        lines, get_customer_orders(headers, first=start_date, last=as_of)
    )
    in_first_half = F.col("order_date") < F.add_months(F.lit(start_date), 6)
    candidates = (
        with_unit_cost(sales.filter(~F.col("returned")), costs)
        .groupBy("account_id")
        .agg(
            sum_or_zero(F.col("net") - F.col("quantity") * F.col("unit_cost")).alias(
                "margin"
            ),
            sum_or_zero("net", in_first_half).alias("before"),
            sum_or_zero("net", ~in_first_half).alias("after"),
            age_in_days(F.max("order_date"), as_of).alias("recency_days"),
        )
        .filter(F.col("before") > 0)
        .select(
            "account_id", "margin", _rounded_growth().alias("growth"), "recency_days"
        )
        .withColumn("freshness", -F.col("recency_days"))
    )
    return money_as_double(
        skyline(candidates, ["margin", "growth", "freshness"]).drop("freshness")
    )


def _rounded_growth() -> Column:
    """Return the growth rate, rounded half away from zero to four decimals.

    Uses a remainder to avoid double rounding, since decimal division already rounds its result.
    """
    before, after = (F.col(name).cast("decimal(26,4)") for name in ("before", "after"))
    numerator = F.abs(after - before) * 20_000 + before
    basis_points = ((numerator - numerator % (2 * before)) / (2 * before)).cast(
        "decimal(32,0)"
    )
    return F.when(after < before, -basis_points).otherwise(basis_points) * Decimal(
        "0.0001"
    )
