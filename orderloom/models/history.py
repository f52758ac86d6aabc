"""Point-in-time order history features shared by the customer models.

Order status is excluded to avoid data leakage: the current status was not known at a past cutoff.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, sum_or_zero

# Half-life of the exponential decay applied to order days in `pace` and `spend`.
HALF_LIFE_DAYS = 180


def build_history_aggregates() -> list[Column]:
    """Build aggregates over an account's `aggregate_daily_orders` rows up to the `cutoff` column.

    Counting days rather than orders keeps one high-volume account from dominating a fit.
    """
    days_ago = F.when(
        F.col("order_date") <= F.col("cutoff"), F.datediff("cutoff", "order_date")
    )
    decay = F.pow(F.lit(0.5), days_ago / HALF_LIFE_DAYS).cast("decimal(7,6)")
    return [
        F.min(days_ago).alias("recency"),
        F.max(days_ago).alias("tenure"),
        F.count_if(days_ago < 90).alias("days_in_quarter"),
        F.count_if(days_ago < 365).alias("days_in_year"),
        sum_or_zero(decay).cast("double").alias("pace"),
        sum_or_zero(decay * F.col("booked")).cast("double").alias("spend"),
    ]


def build_history_features() -> list[Column]:
    """Build model features from `build_history_aggregates` for accounts with at least one order."""
    log_recency = F.log1p(F.col("recency") / 30)
    log_tenure = F.log1p(F.col("tenure") / 30)
    # Expected number of order days since the last order, at the trailing year's rate.
    missed_order_days = (
        F.col("days_in_year") * F.col("recency") / (F.least("tenure", F.lit(365)) + 30)
    )
    return [
        log_recency,
        F.least(log_tenure, F.log1p(F.lit(365 / 30))),
        F.log1p(missed_order_days),
        F.log1p("days_in_quarter"),
        F.log1p("days_in_year"),
        F.log(F.col("pace") + 0.25),
    ]


def mean_order_day_value() -> Column:
    """Return an aggregate that averages booked value per order day across accounts."""
    account_mean = F.when(
        F.col("pace") > 0, F.greatest(F.col("spend") / F.col("pace"), F.lit(0.0))
    )
    return coalesce_zero(F.avg(account_mean.cast("decimal(28,2)")))


def smoothed_order_day_value(prior_mean: Decimal, prior_days: float = 1.0) -> Column:
    """Return an account's value per order day, shrinking sparse histories towards `prior_mean`."""
    smoothed = (F.col("spend") + prior_days * float(prior_mean)) / (
        F.col("pace") + prior_days
    )
    return F.greatest(smoothed, F.lit(0.0))


def build_account_snapshots(
    daily_orders: DataFrame, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Aggregate each customer's history at each `cutoff`, with labels for the next `horizon` days.

    `next_days` counts the order days within the horizon, and `next_booked` sums their value.
    """
    in_horizon = F.datediff("order_date", "cutoff").between(1, horizon)
    return (
        daily_orders.repartition("account_id")
        .withColumn("cutoff", F.explode(F.lit(sorted(set(cutoffs)))))
        .filter(F.datediff("order_date", "cutoff") <= horizon)
        .groupBy("account_id", "cutoff")
        .agg(
            *build_history_aggregates(),
            F.count_if(in_horizon).alias("next_days"),
            sum_or_zero("booked", in_horizon).alias("next_booked"),
        )
        .filter(all_not_null("recency"))
    )
