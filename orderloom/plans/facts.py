"""Cleaned fact tables with derived date columns, shared by the jobs.

The results are lazy, wide DataFrames. Column pruning ensures that Spark reads only what a job uses.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_of, all_not_null, coalesce_zero, sum_or_zero
from orderloom.functions.dates import age_in_days, start_of_day, on_or_before
from orderloom.functions.money import hundredths, net_amount
from orderloom.operators.sizing import in_bounded_tasks
from orderloom.operators.skew import detect_hot_keys_with_count


def get_orders_in_period(
    headers: DataFrame, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the order headers from `first` to `last` inclusive, with `order_date` added."""
    in_period = _is_in_period("ordered_at", first, last)
    return headers.filter(in_period).withColumn("order_date", F.to_date("ordered_at"))


def get_customer_orders(
    headers: DataFrame, *, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return the orders from `get_orders_in_period`, excluding guest orders (null `account_id`)."""
    return get_orders_in_period(headers, first=first, last=last).filter(
        all_not_null("account_id")
    )


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate the `orders` count and `booked` value per account and `order_date`.

    Each account has at most one row per day, so windows partitioned by account are safe from skew.
    """
    return orders.groupBy("account_id", "order_date").agg(
        F.count("*").alias("orders"), sum_or_zero("total").alias("booked")
    )


def compute_buyer_rfm(headers: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `orders` and `booked` for each account with orders up to `as_of`."""
    return (
        get_customer_orders(headers, last=as_of)
        .groupBy("account_id")
        .agg(
            age_in_days(F.max("order_date"), as_of).alias("recency_days"),
            F.count("*").alias("orders"),
            sum_or_zero("total").alias("booked"),
        )
    )


def deduplicate_per_order(
    lines: DataFrame, key: str, orders: DataFrame | None = None
) -> DataFrame:
    """Deduplicate lines on `order_id` and `key`.

    Normally the lines are shuffled and sorted once by order, and the downstream join or aggregation
    by order reuses that partitioning. If an order has too many rows for one task, duplicates
    included, the lines are instead deduplicated map-side before a shuffle by order and key.
    The shuffle by order scales its partition count with the input to bound memory per task.

    If `orders` is given, lines of other orders are filtered out first to avoid processing them.
    """
    hot_keys, row_count = detect_hot_keys_with_count(lines, ["order_id"])
    if orders is not None:
        lines = lines.join(orders, "order_id", "left_semi")
    if hot_keys is not None:
        # Nothing depends on the join's partitioning, so Spark can split the skewed partition.
        rebalanced = lines if orders is None else lines.hint("rebalance")
        return rebalanced.dropDuplicates(["order_id", key])
    lines = in_bounded_tasks(lines, row_count, "order_id")
    window = Window.partitionBy("order_id").orderBy(key)
    is_duplicate = all_of(
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in ("order_id", key)
    )
    return (
        lines.withColumn("_repeat", is_duplicate)
        .filter(~F.col("_repeat"))
        .drop("_repeat")
    )


def deduplicate_lines(lines: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Deduplicate order lines and add the `net` and `returned` columns."""
    flagged = lines.withColumn("returned", F.col("return_flag").eqNullSafe("R"))
    return deduplicate_per_order(flagged, "line_no", orders).withColumn(
        "net", net_amount("amount", "discount")
    )


def build_sales_lines(
    lines: DataFrame, orders: DataFrame, *, few_orders: bool = False
) -> DataFrame:
    """Join the deduplicated order lines to the given orders.

    Set `few_orders` when `orders` is a small subset, such as one quarter, to filter the lines first.
    """
    return deduplicate_lines(lines, orders if few_orders else None).join(
        orders, "order_id"
    )


def aggregate_order_sales(
    lines: DataFrame, orders: DataFrame, *, few_orders: bool = False
) -> DataFrame:
    """Aggregate `lines`, `returned_lines` and `net` per order. See `build_sales_lines`."""
    return (
        deduplicate_lines(lines, orders if few_orders else None)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("returned").alias("returned_lines"),
            F.sum("net").alias("net"),
        )
        .join(orders, "order_id")
    )


def with_account(rows: DataFrame, accounts: DataFrame, *attributes: str) -> DataFrame:
    """Left join account attributes; they are null for guests and unknown accounts."""
    return rows.join(accounts.select("account_id", *attributes), "account_id", "left")


def with_product(rows: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Left join product attributes; they are null for free-text lines and unknown products."""
    return rows.join(products.select("product_id", *attributes), "product_id", "left")


def classified(rows: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Join a product attribute, such as brand or category, dropping rows that have none."""
    lookup = products.filter(all_not_null(attribute)).select("product_id", attribute)
    return rows.join(lookup, "product_id")


def get_active_reps(reps: DataFrame, as_of: date) -> DataFrame:
    """Return the reps who had not left by the end of `as_of`."""
    return reps.filter(F.col("left_on").isNull() | (F.col("left_on") > as_of))


def get_ledger_orders(
    orders: DataFrame, *, first: date | None = None, last: date
) -> DataFrame:
    """Return the ledger orders in a period, adding `order_date` and `booked` (price to the cent)."""
    return orders.filter(_is_in_period("o_orderdate", first, last)).withColumns(
        {"order_date": F.to_date("o_orderdate"), "booked": hundredths("o_totalprice")}
    )


def get_ledger_lines(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the ledger lines to the given orders, adding `net` and `units`.

    Ledger line numbers are not a unique key, so rows are not deduplicated.
    """
    return lineitem.join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    ).withColumns(
        {
            "net": net_amount(
                hundredths("l_extendedprice"), hundredths("l_discount", digits=14)
            ),
            "units": coalesce_zero(hundredths("l_quantity")),
        }
    )


def _is_in_period(time_col: str, first: date | None, last: date | None) -> Column:
    on_or_after_start = F.col(time_col) >= start_of_day(first) if first else F.lit(True)
    return (
        on_or_after_start & on_or_before(time_col, last) if last else on_or_after_start
    )
