"""Per-customer recommendations: cross-sell, win-back and replenishment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, safe_divide
from orderloom.functions.dates import window_start
from orderloom.functions.money import money_as_double
from orderloom.operators.companions import recommend_by_cooccurrence
from orderloom.operators.itemsets import count_basket_pairs
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.ranking import get_first_per_group, first_available_ranks
from orderloom.plans.customers.retention import (
    MIN_ORDER_DATES,
    is_overdue,
    mean_order_gap_days,
    order_cadence_aggregates,
)
from orderloom.plans.facts import (
    classified,
    get_customer_orders,
    get_orders_in_period,
    build_sales_lines,
)
from orderloom.plans.offers.baskets import MIN_ORDERS
from orderloom.plans.rules import AS_OF, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, materialize_with_metrics


def cross_sell(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    min_orders: int = MIN_ORDERS,
    k: int = 3,
) -> DataFrame:
    """Recommend the top `k` brands that each customer has not purchased, ranked by co-occurrence.

    A brand's score is the sum of its co-occurrence counts, across all orders, with each brand the
    customer has purchased. Pairs that appear in fewer than `min_orders` orders are ignored.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    baskets, metrics = materialize_with_metrics(
        classified(lines, products, "brand")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("brand")).alias("content"))
        .join(get_orders_in_period(headers, last=as_of), "order_id")
        .select(
            F.col("order_id").alias("basket"),
            "content",
            F.col("account_id").alias("owner"),
        ),
        largest=coalesce_zero(F.max(F.size("content"))),
    )
    pairs = count_basket_pairs(baskets, min_orders, metrics["largest"])
    purchased_brands = baskets.filter(all_not_null("owner")).select(
        "owner", F.explode("content").alias("item")
    )
    recommendations = recommend_by_cooccurrence(purchased_brands.distinct(), pairs, k)
    return recommendations.toDF("account_id", "rank", "brand", "score")


def winback_offers(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS,
    k: int = 3,
) -> DataFrame:
    """Recommend `k` win-back products for each inactive customer.

    Offers are the current best sellers in the customer's highest-spend category, excluding products
    already purchased. A customer who has bought m of its products needs only the top m + k ranks,
    which avoids joining each customer to every product in the category.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    start_date = window_start(as_of, days)
    purchases = materialize(
        build_sales_lines(
            lines.filter(all_not_null("product_id")),
            get_orders_in_period(headers, last=as_of),
        )
        .groupBy("account_id", "product_id")
        .agg(
            F.sum("net").alias("net"),
            F.sum(F.when(F.col("order_date") >= start_date, F.col("net"))).alias(
                "window_net"
            ),
        )
        .transform(classified, products, "category")
    )
    recent_sales = (
        purchases.filter(all_not_null("window_net"))
        .groupBy("category", "product_id")
        .agg(F.sum("window_net").alias("window_net"))
    )
    sort_order = [F.desc("window_net"), "product_id"]
    ranking = materialize(
        add_row_numbers(recent_sales, ["category"], sort_order, few_groups=True)
    )

    active_accounts = (
        get_customer_orders(headers, first=start_date, last=as_of)
        .select("account_id")
        .distinct()
    )
    category_spend = (
        purchases.filter(all_not_null("account_id"))
        .join(active_accounts, "account_id", "left_anti")
        .join(ranking.select("product_id", "position"), "product_id", "left")
        .groupBy("account_id", "category")
        .agg(F.sum("net").alias("net"), F.collect_list("position").alias("owned"))
    )
    unpurchased_ranks = first_available_ranks("owned", k)
    return (
        get_first_per_group(category_spend, ["account_id"], [F.desc("net"), "category"])
        .select(
            "account_id",
            "category",
            F.posexplode(unpurchased_ranks).alias("index", "position"),
        )
        .join(ranking, ["category", "position"])
        .withColumn("rank", F.col("index").cast("long") + 1)
        .select("account_id", "rank", "category", "product_id", "window_net")
        .transform(money_as_double)
    )


def replenishment_due(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    min_dates: int = MIN_ORDER_DATES,
    max_gaps: int = 3,
) -> DataFrame:
    """Find the products that each customer is due to reorder, with their usual quantity.

    A product is due if it was ordered on at least `min_dates` dates and the time since the last one
    exceeds the mean gap between them. After `max_gaps` such gaps it is treated as lapsed.
    Returned lines and credits are excluded.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    is_purchase = (
        all_not_null("product_id") & (F.col("quantity") > 0) & ~F.col("returned")
    )
    return (
        build_sales_lines(lines, get_customer_orders(headers, last=as_of))
        .filter(is_purchase)
        .groupBy("account_id", "product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("account_id", "product_id")
        .agg(
            *order_cadence_aggregates(as_of),
            safe_divide(F.sum("units"), F.count("*")).alias("usual_units"),
        )
        .filter(is_overdue(min_dates) & ~is_overdue(min_dates, max_gaps))
        .withColumn("mean_gap_days", mean_order_gap_days())
        .drop("span_days")
    )
