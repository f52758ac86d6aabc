"""Product ranges derived from co-purchases, independently of catalogue categories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.columns import all_not_null
from orderloom.operators.communities import detect_communities
from orderloom.operators.itemsets import find_frequent_pairs
from orderloom.plans.facts import (
    get_orders_in_period,
    deduplicate_per_order,
    with_product,
)
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize


def product_communities(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    tolerance: float = 0.003
) -> DataFrame:
    """Detect communities in the product co-purchase graph.

    An edge's weight is the number of orders containing both products, regardless of order size, and
    `strength` is a product's weighted degree. Isolated products are omitted. Modularity is optimized
    until the remaining gain from moving products is at most `tolerance`. Each community is connected
    and identified by its lowest product id. `category` is included only for comparison.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    orders = get_orders_in_period(headers, last=as_of)
    items = deduplicate_per_order(
        lines.filter(all_not_null("product_id")), "product_id", orders
    )
    baskets = materialize(items.select("order_id", "product_id").toDF("basket", "item"))
    edges = find_frequent_pairs(baskets, 1).select("item_a", "item_b", "baskets")
    communities = detect_communities(edges.toDF("a", "b", "weight"), tolerance)
    memberships = communities.toDF(
        "product_id", "strength", "community_id", "community_size"
    )
    enriched = with_product(memberships, products, "category")
    return enriched.select("product_id", "category", *memberships.columns[1:])
