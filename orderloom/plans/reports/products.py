"""Product sales reports: rankings, ABC classification and period-over-period changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide, sum_or_zero
from orderloom.functions.dates import (
    age_in_days,
    in_date_range,
    window_start,
    year_before,
)
from orderloom.functions.money import money_as_double
from orderloom.operators.ordered import add_running_sums
from orderloom.operators.ranking import top_k
from orderloom.plans.facts import (
    get_orders_in_period,
    get_ledger_lines,
    get_ledger_orders,
    build_sales_lines,
    with_account,
    with_product,
)
from orderloom.plans.rules import AS_OF, LEDGER_AS_OF, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize


def top_products(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
    by: str = "region",
    k: int = 5,
) -> DataFrame:
    """Return the top `k` products by recent net sales in each region.

    Set `by` to group by another account attribute. Sales to guests and unknown accounts form a
    separate group. Ties are broken by the lowest product id.
    """
    lines, headers, accounts, products = read_tables(
        spark, data, "order_lines", "order_headers", "accounts", "products"
    )
    recent_orders = get_orders_in_period(
        headers, first=window_start(as_of, days), last=as_of
    )
    order_groups = materialize(
        with_account(recent_orders.select("order_id", "account_id"), accounts, by)
    )
    product_sales = (
        build_sales_lines(
            lines.filter(all_not_null("product_id")), order_groups, few_orders=True
        )
        .groupBy(by, "product_id")
        .agg(F.sum("net").alias("net"))
    )
    top_ranked = top_k(product_sales, [by], [F.desc("net"), "product_id"], k)
    enriched = with_product(top_ranked, products, "product_name")
    return money_as_double(
        enriched.select(by, "rank", "product_id", "product_name", "net")
    )


def abc_classes(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net sales, to prioritize inventory.

    A product is class A if higher-ranked products account for less than `a_percent` of total sales,
    B if less than `b_percent`, and C otherwise. If total sales are not positive, all products are C.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    product_sales = (
        build_sales_lines(
            lines.filter(all_not_null("product_id")),
            get_orders_in_period(headers, last=as_of),
        )
        .groupBy("product_id")
        .agg(F.sum("net").alias("net"))
    )
    measures = {"net": "net", "products": F.lit(1)}
    ranked = add_running_sums(
        product_sales, [], [F.desc("net"), "product_id"], measures
    )
    total_net = F.when(F.col("net_total") > 0, F.col("net_total"))
    abc_class = (
        F.when(F.col("net_before") * 100 < total_net * a_percent, "A")
        .when(F.col("net_before") * 100 < total_net * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (F.col("products_before") + 1).alias("rank"),
        "net",
        safe_divide("net_before", total_net).alias("share_before"),
        abc_class.alias("abc_class"),
    ).transform(money_as_double)


def assortment_change(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = LEDGER_AS_OF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Label each product 'kept', 'added' or 'dropped' by comparing the last two sales windows."""
    lineitem, orders = read_tables(spark, data, "lineitem", "orders")
    orders_in_windows = get_ledger_orders(
        orders, first=window_start(as_of, 2 * days), last=as_of
    )
    is_current = age_in_days("order_date", as_of) < days
    change = (
        F.when(F.every(is_current), "added")
        .when(F.some(is_current), "kept")
        .otherwise("dropped")
    )
    return (
        get_ledger_lines(lineitem.filter(all_not_null("l_partkey")), orders_in_windows)
        .groupBy(F.col("l_partkey").alias("partkey"))
        .agg(change.alias("change"))
    )


def price_volume_bridge(
    spark: SparkSession,
    data: DataSource,
    *,
    first: date = date(2025, 4, 1),
    last: date = AS_OF,
) -> DataFrame:
    """Decompose each category's year-over-year net sales change into volume, price and assortment.

    For products with positive units in both periods, the change splits into a volume effect, valued
    at the prior-year price, and a price effect. For all other products, it is attributed to
    assortment. The three effects sum to the total change.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    in_current_period = in_date_range("ordered_at", first, last)
    in_prior_period = in_date_range("ordered_at", year_before(first), year_before(last))
    orders = headers.filter(in_prior_period | in_current_period)
    product_sales = (
        build_sales_lines(
            lines.filter(all_not_null("product_id")), orders, few_orders=True
        )
        .groupBy("product_id")
        .agg(
            sum_or_zero("net", in_prior_period).alias("net_before"),
            sum_or_zero("net", in_current_period).alias("net_after"),
            sum_or_zero("quantity", in_prior_period).alias("units_before"),
            sum_or_zero("quantity", in_current_period).alias("units_after"),
        )
    )
    prior_net = F.col("net_before")
    current_net = F.col("net_after")
    prior_units = F.col("units_before")
    current_units = F.col("units_after")
    is_comparable = (prior_units > 0) & (current_units > 0)
    volume_effect = safe_divide((current_units - prior_units) * prior_net, prior_units)
    price_effect = safe_divide(
        current_net * prior_units - prior_net * current_units, prior_units
    )
    return (
        with_product(product_sales, products, "category")
        .groupBy("category")
        .agg(
            sum_or_zero(prior_net).alias("net_before"),
            sum_or_zero(current_net).alias("net_after"),
            sum_or_zero(volume_effect, is_comparable).alias("volume_effect"),
            sum_or_zero(price_effect, is_comparable).alias("price_effect"),
            sum_or_zero(current_net - prior_net, ~is_comparable).alias(
                "assortment_effect"
            ),
        )
        .transform(money_as_double)
    )
