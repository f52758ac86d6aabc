"""Market basket analysis: product affinity, frequent itemsets and purchase sequences."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    all_not_null,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from orderloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from orderloom.plans.facts import (
    classified,
    get_customer_orders,
    get_orders_in_period,
    deduplicate_per_order,
)
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, materialize_with_metrics

MIN_ORDERS = 5


def build_product_baskets(
    lines: DataFrame, headers: DataFrame, as_of: date
) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows for orders through `as_of`, and the basket count.

    An order with only free-text lines counts as a basket, although it has no items.
    """
    items = materialize(
        deduplicate_per_order(lines, "product_id")
        .join(get_orders_in_period(headers, last=as_of), "order_id")
        .select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
    )
    return items.filter(all_not_null("item")), items.select("basket").distinct().count()


def basket_affinity(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    min_orders: int = MIN_ORDERS,
) -> DataFrame:
    """Compute association metrics for product pairs that co-occur in at least `min_orders` orders.

    `support` is the share of all orders containing both, confidence is the share of one product's
    orders that also contain the other, and `lift` is the ratio of observed to expected co-occurrence.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    items, basket_count = build_product_baskets(lines, headers, as_of)
    return find_frequent_pairs(items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("orders"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
        safe_divide("baskets", "baskets_a").alias("confidence_ab"),
        safe_divide("baskets", "baskets_b").alias("confidence_ba"),
        (
            safe_divide("baskets", "baskets_a")
            * safe_divide(F.lit(basket_count), "baskets_b")
        ).alias("lift"),
    )


def frequent_bundles(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    min_orders: int = MIN_ORDERS,
    one_in: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of two or more products as bundle candidates.

    An itemset must appear in at least `min_orders` orders and have support of at least 1 / `one_in`.
    `bundle` lists its product ids in ascending order.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    items, basket_count = build_product_baskets(lines, headers, as_of)
    return find_frequent_itemsets(
        items, max(min_orders, (basket_count + one_in - 1) // one_in)
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("bundle"),
        F.size("items").cast("long").alias("size"),
        F.col("baskets").alias("orders"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def encode_categories(products: DataFrame) -> DataFrame:
    """Dictionary-encode `category` as an integer `code` for each `product_id` that has a category.

    Codes start at 1 and use the narrowest integer type that fits them all.
    """
    categorized = products.filter(all_not_null("category")).select(
        "product_id", "category"
    )
    categories = categorized.select("category").distinct()
    codes = categories.withColumn(
        "code", F.row_number().over(Window.orderBy("category"))
    )
    # Use a sort-merge join: even a tiny broadcast with string keys allocates a full memory page.
    encoded, metrics = materialize_with_metrics(
        categorized.join(codes.hint("merge"), "category"),
        highest=coalesce_zero(F.max("code")),
    )
    max_code = metrics["highest"]
    code_type = (
        "tinyint" if max_code < 2**7 else "smallint" if max_code < 2**15 else "int"
    )
    return encoded.withColumn("code", F.col("code").cast(code_type))


def next_purchase_flows(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute category-to-category purchase transitions and their mean gap in days.

    A step is a pair of consecutive purchase dates for one account. `share` is the fraction of steps
    from the source category that lead to the destination. A date can have several categories, so
    shares need not sum to 1.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    # Each day's categories are shuffled twice, so encode them as integers and decode at the end.
    encoded = encode_categories(products)
    # Add the codes after this join; otherwise Spark would pack more of the smaller rows per task.
    sales = lines.join(get_customer_orders(headers, last=as_of), "order_id")
    window = Window.partitionBy("account_id").orderBy("order_date")
    transitions = (
        classified(sales, encoded, "code")
        .groupBy("account_id", "order_date")
        .agg(F.collect_set("code").alias("bought"))
        .withColumn("bought_next", F.lead("bought").over(window))
        .withColumn("gap", F.datediff(F.lead("order_date").over(window), "order_date"))
        .filter(all_not_null("gap"))
    )
    # Add a null sentinel destination to every step; its row gives the total per source category.
    destinations = F.array_append("bought_next", F.lit(None))
    total_steps = F.max("steps").over(Window.partitionBy("from_code"))
    category_lookup = encoded.select("code", "category").distinct()
    return (
        transitions.withColumn("from_code", F.explode("bought"))
        .withColumn("to_code", F.explode(destinations))
        .groupBy("from_code", "to_code")
        .agg(
            F.count("*").alias("steps"),
            safe_divide(sum_or_zero("gap"), F.count("*")).alias("mean_gap_days"),
        )
        .withColumn("share", safe_divide("steps", total_steps))
        .filter(all_not_null("to_code"))
        .join(category_lookup.toDF("from_code", "from_category"), "from_code")
        .join(category_lookup.toDF("to_code", "to_category"), "to_code")
        .select("from_category", "to_category", "steps", "share", "mean_gap_days")
    )
