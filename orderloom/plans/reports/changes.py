"""Sales change analysis: year-over-year drivers and change point detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    age_in_days,
    in_date_range,
    quarter_bounds,
    year_before,
)
from orderloom.functions.money import money_as_double
from orderloom.operators.changepoints import segment_series
from orderloom.operators.slices import find_top_deviating_slices
from orderloom.plans.facts import (
    get_orders_in_period,
    build_sales_lines,
    with_account,
    with_product,
)
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize_with_metrics

SLICE_ATTRIBUTES = ("region", "segment", "channel", "rep_id", "category", "brand")


def sales_change_drivers(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    k: int = 50,
    attributes: Sequence[str] = SLICE_ATTRIBUTES,
) -> DataFrame:
    """Return the `k` sales slices that deviate most from the overall year-over-year change.

    A slice filters on a subset of the customer, order and product `attributes`; the rest are null.
    `excess` is its quarter-to-date net sales through `as_of`, minus its sales for the same period
    last year scaled by overall growth. Slices are ranked by absolute `excess`, with ties broken by
    attribute values. Slices with a redundant attribute, such as the category of a single-category
    brand, are excluded. Returned and negative lines are included.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    accounts, products = read_tables(spark, data, "accounts", "products")
    quarter_start, _ = quarter_bounds(as_of)
    is_current = in_date_range("ordered_at", quarter_start, as_of)
    is_prior_year = in_date_range(
        "ordered_at", year_before(quarter_start), year_before(as_of)
    )
    sales = (
        build_sales_lines(
            lines, headers.filter(is_current | is_prior_year), few_orders=True
        )
        .transform(with_account, accounts, "region", "territory", "segment")
        .transform(with_product, products, "category", "brand")
        .withColumns(
            {
                "before": F.when(is_prior_year, F.col("net")),
                "after": F.when(is_current, F.col("net")),
            }
        )
    )
    column_renames = {"before": "net_before", "after": "net_after"}
    return money_as_double(
        find_top_deviating_slices(sales, attributes, k).withColumnsRenamed(
            column_renames
        )
    )


def sales_level_shifts(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    min_days: int = 28,
    cut_price: float = 3.0,
) -> DataFrame:
    """Detect change points in each product's daily units and return the periods between them.

    All known products share a calendar of n days from the first sale to `as_of`, with missing days
    treated as 0. Each series is segmented into periods of at least `min_days`, minimizing squared
    error from each period's `level` plus a penalty per change point of `cut_price` * ln(n) * the
    product's variance. `shift` is the change in level from the previous period. Returned lines are
    included; credits are excluded.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    daily_units, metrics = materialize_with_metrics(
        build_sales_lines(
            lines.filter(F.col("quantity") > 0),
            get_orders_in_period(headers, last=as_of),
        )
        .groupBy("product_id", age_in_days("order_date", as_of).alias("age"))
        .agg(F.sum("quantity").alias("value"))
        .join(products, "product_id", "left_semi"),
        oldest=F.max("age"),
    )
    max_age = metrics["oldest"] or 0
    series = daily_units.withColumn("step", max_age - F.col("age"))
    boundary_dates = [
        F.date_add(F.lit(as_of), (F.col(bound) - max_age).cast("int")).alias(
            f"{bound}_day"
        )
        for bound in ("first", "last")
    ]
    periods = segment_series(series, "product_id", max_age + 1, min_days, cut_price)
    return periods.select("product_id", *boundary_dates, "level", "shift")
