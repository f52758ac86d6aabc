"""Customer churn and value forecasts, trained on account snapshots at earlier cutoffs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero
from orderloom.functions.dates import age_in_days
from orderloom.models.history import (
    build_account_snapshots,
    build_history_features,
    mean_order_day_value,
    smoothed_order_day_value,
)
from orderloom.models.levels import fit_target_encoding
from orderloom.models.regression import fit_glm
from orderloom.plans.facts import (
    get_customer_orders,
    aggregate_daily_orders,
    with_account,
)
from orderloom.plans.rules import WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize

YEAR_DAYS = 365
QUARTER_DAYS = 91


def lapse_risk(
    spark: SparkSession,
    data: DataSource,
    *,
    cutoff: date = date(2025, 4, 1),
    days: int = WINDOW_DAYS,
    training_days: int = YEAR_DAYS,
) -> DataFrame:
    """Predict the probability that each customer places no order in the `days` after the cutoff.

    Scores customers who ordered in the last year, so sales reps can call the highest-risk ones first.
    `risk` comes from a logistic regression on segment and order history; `lapsed` is the observed
    outcome. Training is limited to roughly quarterly snapshots in the `training_days` before the cutoff.
    """
    snapshots = _build_snapshots(spark, data, cutoff, days, training_days)
    train_df, scoring_df = _split_snapshots(
        snapshots.filter(F.col("recency") < YEAR_DAYS), cutoff
    )
    lapsed = F.col("next_days") == 0
    risk = fit_glm(train_df, _features(cutoff), lapsed, "binomial")
    return scoring_df.select("account_id", risk.alias("risk"), lapsed.alias("lapsed"))


def customer_value_forecast(
    spark: SparkSession,
    data: DataSource,
    *,
    cutoff: date = date(2024, 12, 31),
    days: int = 181,
    half_life_days: int = YEAR_DAYS,
) -> DataFrame:
    """Forecast each customer's bookings in the `days` after the cutoff, alongside the `actual` value.

    `predicted` is the expected number of order days, from a Poisson regression on segment and order
    history, times the account's smoothed value per order day. Training uses quarterly snapshots back
    to the first order, with sample weights that halve every `half_life_days`.
    """
    orders = get_customer_orders(read_table(spark, data, "order_headers"), last=cutoff)
    (lookback,) = orders.agg(
        coalesce_zero(age_in_days(F.min("ordered_at"), cutoff))
    ).first()
    weight = F.pow(0.5, (age_in_days("cutoff", cutoff) - days) / half_life_days)
    train_df, scoring_df = _split_snapshots(
        _build_snapshots(spark, data, cutoff, days, lookback), cutoff, weight
    )
    expected_days = fit_glm(
        train_df, _features(cutoff), "next_days", "poisson", weight=weight
    )
    (prior_mean,) = scoring_df.agg(mean_order_day_value()).first()
    predicted = F.least(expected_days, F.lit(days)) * smoothed_order_day_value(
        prior_mean
    )
    actual = F.col("next_booked").cast("double")
    return scoring_df.select(
        "account_id", predicted.alias("predicted"), actual.alias("actual")
    )


def _build_snapshots(
    spark: SparkSession, data: DataSource, cutoff: date, horizon: int, lookback: int
) -> DataFrame:
    """Build account snapshots at the cutoff and up to `lookback` days before it.

    The labels of the earlier snapshots are fully observed by the cutoff.
    """
    headers, accounts = read_tables(spark, data, "order_headers", "accounts")
    year_offsets = range(YEAR_DAYS, lookback + YEAR_DAYS, YEAR_DAYS)
    offsets = [
        offset - quarter * QUARTER_DAYS
        for offset in year_offsets
        for quarter in range(4)
    ]
    offsets = [offset for offset in offsets if horizon + 30 < offset <= lookback]
    cutoffs = [cutoff - timedelta(days=offset) for offset in (0, horizon, *offsets)]
    daily_orders = aggregate_daily_orders(
        get_customer_orders(headers, last=cutoff + timedelta(days=horizon))
    )
    return materialize(
        with_account(
            build_account_snapshots(daily_orders, cutoffs, horizon), accounts, "segment"
        )
    )


def _split_snapshots(
    snapshots: DataFrame, cutoff: date, weight: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into training and scoring sets, target-encoding the segment from the training set."""
    is_training = F.col("cutoff") < cutoff
    categories = {"by_segment": ["segment"]}
    encoding = fit_target_encoding(
        snapshots.filter(is_training), categories, F.log1p("next_days"), weight=weight
    )
    encoded = encoding.add_to(snapshots)
    return encoded.filter(is_training), encoded.filter(~is_training)


def _features(cutoff: date) -> list[Column]:
    same_season = age_in_days("cutoff", cutoff) % YEAR_DAYS == 0
    return [*build_history_features(), F.col("by_segment"), same_season]
