"""Customer profitability after cost of goods and outreach costs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import safe_divide, sum_or_zero
from orderloom.functions.dates import in_date_range, year_before
from orderloom.functions.money import money_as_double
from orderloom.plans.facts import get_orders_in_period, build_sales_lines
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

AMOUNT_COLUMNS = ("net", "returned_net", "uncosted_net", "goods_cost", "contact_cost")


def with_unit_cost(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the product's `unit_cost` as of each line's `order_date`, or null if there is none.

    A product has at most one cost per day, so its history fits in one row. This allows a simple
    lookup join and avoids sorting the lines by product, which would be skewed by best sellers.
    """
    history = F.sort_array(F.collect_set(F.struct("valid_from", "unit_cost"))).alias(
        "history"
    )
    cost_histories = materialize(costs.groupBy("product_id").agg(history))
    costs_to_date = F.filter(
        "history", lambda cost: cost["valid_from"] <= F.col("order_date")
    )
    effective_cost = F.try_element_at(costs_to_date, F.lit(-1))["unit_cost"]
    costed_sales = sales.join(cost_histories, "product_id", "left").withColumn(
        "unit_cost", effective_cost
    )
    return costed_sales.drop("history")


def customer_profitability(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute trailing-year profit per customer, after returns, cost of goods and outreach costs.

    Returned lines and lines with an unknown cost are reported separately and excluded from `profit`.
    `margin` is profit divided by the remaining net sales. Guests are grouped into one row.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    costs, attempts, campaigns = read_tables(
        spark, data, "product_costs", "contact_attempts", "campaigns"
    )
    start_date = year_before(as_of) + timedelta(days=1)
    sales = build_sales_lines(
        lines, get_orders_in_period(headers, first=start_date, last=as_of)
    )
    net = F.col("net")
    returned = F.col("returned")
    cost = F.col("quantity") * F.col("unit_cost")
    sales_amounts = with_unit_cost(sales, costs).select(
        "account_id",
        net,
        F.when(returned, net).alias("returned_net"),
        F.when(~returned & cost.isNull(), net).alias("uncosted_net"),
        F.when(~returned, cost).alias("goods_cost"),
    )
    contact_costs = (
        attempts.filter(in_date_range("started_at", start_date, as_of))
        .select("attempt_id", "account_id", "campaign_id")
        .distinct()
        .join(campaigns, "campaign_id", "left")
        .select("account_id", F.col("attempt_cost").alias("contact_cost"))
    )
    eligible_net = net - F.col("returned_net") - F.col("uncosted_net")
    profit = eligible_net - F.col("goods_cost") - F.col("contact_cost")
    return money_as_double(
        sales_amounts.unionByName(contact_costs, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(*[sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS])
        .withColumns(
            {
                "profit": profit,
                "margin": F.when(eligible_net > 0, safe_divide(profit, eligible_net)),
            }
        )
    )
