"""Anomaly detection for orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import safe_divide, sum_or_zero
from orderloom.operators.isolation import IsolationForest, add_isolation_scores
from orderloom.operators.ordered import add_row_numbers
from orderloom.plans.facts import get_orders_in_period, build_sales_lines
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

# Round features to this many decimals so that trees cannot split on numerical noise.
FEATURE_DECIMALS = 9


def unusual_orders(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    percent: int = 1,
    trees: int = IsolationForest.trees,
    tree_rows: int = IsolationForest.tree_rows,
) -> DataFrame:
    """Compute an anomaly score for each order from its units, unit price and discount.

    An isolation forest with `trees` trees gives a `score` from 0 to 1. Each tree draws its splits
    from `tree_rows` orders, then counts all orders in each leaf. The top `percent` of scores are
    `flagged`, with ties broken by lowest order ID. Only lines with a positive quantity and amount
    are included, and `discount` is their amount-weighted mean.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    amount, units = F.col("amount"), F.sum("quantity")
    positive_lines = lines.filter((F.col("quantity") > 0) & (amount > 0))
    orders = (
        build_sales_lines(positive_lines, get_orders_in_period(headers, last=as_of))
        .groupBy("order_id")
        .agg(
            units.alias("units"),
            safe_divide(sum_or_zero(amount), units).alias("unit_price"),
            safe_divide(
                sum_or_zero(amount * F.col("discount")), sum_or_zero(amount)
            ).alias("discount"),
        )
    )
    raw_features = F.log("units"), F.log("unit_price"), F.col("discount")
    features = [F.round(feature, FEATURE_DECIMALS) for feature in raw_features]
    scored = add_isolation_scores(
        orders, "order_id", features, IsolationForest(trees, tree_rows)
    )
    ranked = add_row_numbers(materialize(scored), [], [F.desc("score"), "order_id"])
    flagged = (F.col("position") - 1) * 100 < F.col("group_size") * percent
    return ranked.select(*scored.columns, flagged.alias("flagged"))
