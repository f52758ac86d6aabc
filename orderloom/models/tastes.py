"""Customer preference models: product recommendations and lookalike accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero, safe_divide
from orderloom.models.regression import COEFFICIENT_DECIMALS
from orderloom.operators.neighbours import find_cosine_neighbours
from orderloom.operators.ordered import add_running_sums
from orderloom.operators.ranking import first_available_ranks, top_k
from orderloom.operators.sizing import in_bounded_tasks
from orderloom.plans.facts import classified, get_customer_orders, build_sales_lines
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, materialize_with_metrics

# The `shelf` column identifies a ranking: the category hash, or this ID for the global ranking.
GLOBAL_RANKING_ID = 0


def lookalike_accounts(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF, k: int = 5
) -> DataFrame:
    """Find each buyer's `k` approximate nearest neighbours by brand mix.

    The neighbours' purchases suggest what to offer the buyer. `similarity` is the cosine similarity
    of the two buyers' line counts per brand.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    purchases = classified(
        build_sales_lines(lines, get_customer_orders(headers, last=as_of)),
        products,
        "brand",
    )
    profiles = (
        purchases.groupBy("account_id", "brand").count().toDF("id", "feature", "weight")
    )
    return find_cosine_neighbours(profiles, k).toDF(
        "account_id", "rank", "neighbour_id", "similarity"
    )


def product_recommendations(
    spark: SparkSession,
    data: DataSource,
    *,
    cutoff: date = date(2025, 4, 1),
    k: int = 10
) -> DataFrame:
    """Recommend the `k` unpurchased products that each buyer is most likely to buy.

    The model assumes a customer picks a category by personal preference, then a product within it
    by overall popularity. Preferences are estimated from the customer's order lines and shrunk
    towards the global distribution according to how similar customers are in the data (a
    Dirichlet-multinomial). `score` is the probability that their next line is for this product.
    """
    return recommend_unpurchased_products(spark, data, cutoff, k, F.lit(1))


def recommend_unpurchased_products(
    spark: SparkSession, data: DataSource, cutoff: date, k: int, product_weight: Column
) -> DataFrame:
    """Compute `product_recommendations` with scores scaled by a non-negative `product_weight`.

    The top `k` is exact without scoring the full catalogue for every customer. Ranked by lines sold
    times weight, only the first `k` unpurchased products in each of the customer's categories and
    in the global ranking can qualify. Rows are partitioned by customer, with the partition count
    based on the number of these candidates.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    purchases, metrics = materialize_with_metrics(
        build_sales_lines(lines, get_customer_orders(headers, last=cutoff))
        .transform(in_bounded_tasks, lines.count(), "account_id", "product_id")
        .groupBy("account_id", "product_id")
        .agg(F.count("*").alias("lines")),
        count=F.count("*"),
    )
    rankings, baseline_agreement = _build_popularity_rankings(
        purchases, products.withColumn("worth", product_weight)
    )
    preferences, buyer_agreement, num_candidates = _build_buyer_preferences(
        purchases, metrics["count"], rankings, k
    )
    prior_strength = _estimate_prior_strength(buyer_agreement, baseline_agreement)

    # A candidate found only in the global ranking is scored without the customer's own lines:
    # either they have none in its category, or `k` products in that category outrank it anyway.
    category_lines = F.when(
        F.col("shelf") != GLOBAL_RANKING_ID, F.col("lines")
    ).otherwise(0)
    smoothed_count = category_lines * F.col("share_of_shelf") + prior_strength * F.col(
        "share_overall"
    )
    scored = (
        in_bounded_tasks(preferences, num_candidates, "account_id")
        .withColumn("all_lines", F.max("lines").over(Window.partitionBy("account_id")))
        .withColumn("place", F.explode("places"))
        .join(rankings, ["shelf", "place"])
        # If the rankings are too large to broadcast, the join spreads a customer across partitions.
        .transform(in_bounded_tasks, num_candidates, "account_id")
        .groupBy("account_id", "product_id")
        .agg(
            F.max(
                F.col("worth") * smoothed_count / (F.col("all_lines") + prior_strength)
            ).alias("score")
        )
    )
    top_products = top_k(scored, ["account_id"], [F.desc("score"), "product_id"], k)
    return top_products.select("account_id", "rank", "product_id", "score")


def _build_popularity_rankings(
    purchases: DataFrame, products: DataFrame
) -> tuple[DataFrame, float]:
    """Compute each product's rank (`place`) and share of lines, within its category and globally.

    Also return the probability that two random lines share a category.
    """
    product_sales = purchases.groupBy("product_id").agg(F.sum("lines").alias("sold"))
    ranking_id = F.explode(
        F.array(F.xxhash64("category"), F.lit(GLOBAL_RANKING_ID))
    ).alias("shelf")
    # Add-one smoothing gives products that never sold a small nonzero probability.
    smoothed_sales = products.join(product_sales, "product_id", "left").select(
        "product_id", "worth", (coalesce_zero("sold") + 1).alias("sold"), ranking_id
    )
    order_by = [F.desc(F.col("sold") * F.col("worth")), "product_id"]
    amounts = {"sold": "sold", "products": F.lit(1)}
    ranked = add_running_sums(
        smoothed_sales, ["shelf"], order_by, amounts, like=products.select(ranking_id)
    )
    share = safe_divide("sold", "sold_total")
    lines_per_ranking = F.when(F.col("place") == 1, F.col("shelf_lines"))
    rankings, metrics = materialize_with_metrics(
        ranked.select(
            "product_id",
            "worth",
            "shelf",
            (F.col("products_before") + 1).alias("place"),
            share.alias("share_of_shelf"),
            F.min(share).over(Window.partitionBy("product_id")).alias("share_overall"),
            (F.col("sold_total") - F.col("products_total")).alias("shelf_lines"),
        ),
        agreement=coalesce_zero(safe_divide(*_line_pair_aggregates(lines_per_ranking))),
    )
    return rankings, metrics["agreement"]


def _build_buyer_preferences(
    purchases: DataFrame, num_purchases: int, rankings: DataFrame, k: int
) -> tuple[DataFrame, float, int]:
    """Compute the line count and first `k` unpurchased ranks (`places`) per buyer and ranking.

    Also return the mean probability that two of a buyer's lines share a category, and the total
    number of candidates. Each purchase joins to two rankings: its category's and the global one.
    """
    account_window = Window.partitionBy("account_id")
    is_global = F.col("shelf") == GLOBAL_RANKING_ID
    agreement = safe_divide(
        *[pairs.over(account_window) for pairs in _line_pair_aggregates(F.col("lines"))]
    )
    preferences, metrics = materialize_with_metrics(
        purchases.repartition("account_id")
        .transform(in_bounded_tasks, 2 * num_purchases, "account_id")
        .join(rankings, "product_id")
        .transform(in_bounded_tasks, 2 * num_purchases, "account_id")
        .groupBy("account_id", "shelf")
        .agg(F.sum("lines").alias("lines"), F.collect_list("place").alias("owned"))
        .select(
            "account_id",
            "shelf",
            "lines",
            first_available_ranks("owned", k).alias("places"),
        )
        .withColumn("agreement", F.when(is_global, agreement)),
        agreement=coalesce_zero(F.avg("agreement")),
        count=F.count("*"),
    )
    return preferences, metrics["agreement"], k * metrics["count"]


def _line_pair_aggregates(line_count: Column) -> list[Column]:
    """Build aggregates counting same-category and total line pairs from per-ranking line counts."""
    pairs = line_count.cast("double") * (line_count - 1)
    is_global = F.col("shelf") == GLOBAL_RANKING_ID
    return [F.sum(F.when(condition, pairs)) for condition in (~is_global, is_global)]


def _estimate_prior_strength(
    buyer_agreement: float, baseline_agreement: float
) -> float:
    """Estimate the Dirichlet prior strength, as a pseudo-count of lines, by the method of moments.

    Compares how often two of one customer's lines share a category with how often any two lines do.
    """
    prior_strength = (1 - buyer_agreement) / max(
        buyer_agreement - baseline_agreement, 0.001
    )
    return round(max(prior_strength, 0.1), COEFFICIENT_DECIMALS)
