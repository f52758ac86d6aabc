"""Seasonal demand forecasts and discount sensitivity by product category."""

from datetime import date, timedelta
from math import tau

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero, safe_divide
from orderloom.functions.dates import week_start
from orderloom.models.regression import fit_glm
from orderloom.operators.calendar import explode_days
from orderloom.plans.facts import classified, get_orders_in_period, build_sales_lines
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, materialize_with_metrics

DAYS_PER_YEAR = 365.25

# Half-life of the sample weights for the curve: older weeks say less about the current trend.
CURVE_HALF_LIFE_YEARS = 1.0

# Ridge penalty for the curve at one year of history. It decays with the fourth power of the span.
CURVE_PENALTY = 0.002

# Frequencies of the seasonal Fourier terms, in cycles per year.
HARMONICS = (1, 2)

# Half-life of the weights used to estimate a category's current level.
LEVEL_HALF_LIFE_YEARS = 0.25


def demand_forecast(
    spark: SparkSession,
    data: DataSource,
    *,
    first_week: date = date(2025, 3, 31),
    weeks: int = 13,
) -> DataFrame:
    """Forecast units per category for `weeks` weeks from a Monday, alongside the `actual` units.

    A pooled Poisson regression fits trend and yearly seasonality, since individual categories are
    too noisy. Each forecast scales that curve by the category's recent ratio of actual to fitted
    units. The full history is used, and shorter histories are regularised more strongly.
    """
    if first_week.weekday():
        raise ValueError(f"first_week must be a Monday, got {first_week}")
    end_date = first_week + timedelta(weeks=weeks, days=-1)
    weekly_sales = materialize(
        _load_category_sales(spark, data, end_date)
        .groupBy("category", week_start("order_date").alias("week"))
        .agg(F.sum("quantity").alias("actual"), F.min("order_date").alias("first_sale"))
    )
    start_dates = weekly_sales.filter(F.col("week") < first_week).groupBy("category")
    start_dates = start_dates.agg(
        F.min("week").alias("first_day"), F.min("first_sale").alias("launched")
    )
    years = F.datediff("week", F.lit(first_week)) / DAYS_PER_YEAR
    series, metrics = materialize_with_metrics(
        explode_days(start_dates, end_date)
        .filter(F.weekday("day") == 0)
        .withColumnRenamed("day", "week")
        .join(weekly_sales, ["category", "week"], "left")
        .withColumn("actual", coalesce_zero("actual")),
        years=F.coalesce(-F.min(years), F.lit(1.0)),
        weeks=F.count_if(years < 0),
    )
    train_df = series.filter((F.col("week") >= F.col("launched")) & (years < 0))
    fourier_terms = [
        fn(years * tau * harmonic) for harmonic in HARMONICS for fn in (F.sin, F.cos)
    ]
    decay = F.pow(F.lit(2.0), years / CURVE_HALF_LIFE_YEARS)
    ridge = metrics["weeks"] * CURVE_PENALTY / metrics["years"] ** 4
    fitted = fit_glm(
        train_df,
        [years, *fourier_terms],
        "actual",
        "poisson",
        weight=decay,
        ridge=ridge,
    )
    curve = F.when(fitted > 0, fitted).otherwise(1.0)

    def sum_with_decay(units: Column) -> Column:
        weight = F.when(years < 0, F.pow(F.lit(2.0), years / LEVEL_HALF_LIFE_YEARS))
        return F.sum(weight * units).over(
            Window.partitionBy("category").orderBy("week")
        )

    level = coalesce_zero(
        safe_divide(sum_with_decay(F.col("actual")), sum_with_decay(curve))
    )
    forecasts = series.withColumn("forecast", curve * level).filter(years >= 0)
    return forecasts.select("category", "week", "forecast", "actual")


def discount_response(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Fit a least-squares regression of log line quantity on discount for each category.

    A `slope` of 2 associates 10 percentage points more discount with about 22% more units. All
    estimates are null if the discount is constant, and `r_squared` is null if the quantity is.
    """
    log_quantity = F.log("quantity")
    discount = coalesce_zero("discount").cast("double")
    discount_varies = F.min(discount) < F.max(discount)
    quantity_varies = F.min("quantity") < F.max("quantity")
    slope = F.when(quantity_varies, F.regr_slope(log_quantity, discount)).otherwise(0.0)
    return (
        _load_category_sales(spark, data, as_of)
        .groupBy("category")
        .agg(
            F.count("*").alias("lines"),
            F.when(discount_varies, slope).alias("slope"),
            F.when(discount_varies, F.regr_intercept(log_quantity, discount)).alias(
                "intercept"
            ),
            F.when(
                discount_varies & quantity_varies, F.regr_r2(log_quantity, discount)
            ).alias("r_squared"),
        )
    )


def _load_category_sales(
    spark: SparkSession, data: DataSource, end_date: date
) -> DataFrame:
    """Load sales lines that have a category through `end_date`, excluding credits."""
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    sales = build_sales_lines(
        lines.filter(F.col("quantity") > 0),
        get_orders_in_period(headers, last=end_date),
    )
    return classified(sales, products, "category")
