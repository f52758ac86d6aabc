"""Forecast when open order lines will ship, using models trained on historical backlogs."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise
from math import log1p

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero
from orderloom.models.levels import fit_target_encoding
from orderloom.models.regression import clip, fit_glm
from orderloom.operators.joins import with_group_totals
from orderloom.plans.facts import get_orders_in_period, build_sales_lines, with_product
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

# Knots, in days, of the linear spline on log line age.
AGE_KNOTS = (0, 2, 7, 30, 90, 180)


def shipment_forecast(
    spark: SparkSession,
    data: DataSource,
    *,
    cutoff: date = AS_OF,
    horizons: Sequence[int] = (3, 7, 30),
    replays: int = 14,
    replay_gap_days: int = 13,
) -> DataFrame:
    """Predict the probability that each line open at the cutoff ships within each horizon (days).

    One logistic regression per interval between horizons estimates the probability of shipping in
    that interval given no earlier shipment, so probabilities never decrease with the horizon. The
    features are the line's age, its category's lead time, and the lead times of the other lines in
    its order. All training labels are known by the cutoff. `shipped` is the actual outcome.

    Training data is limited to `replays` full backlog snapshots, `replay_gap_days` apart. The
    default gap cycles through all weekdays, and more replays cover a longer history.
    """
    horizons = sorted(set(horizons))
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    sales_lines = materialize(
        build_sales_lines(lines, get_orders_in_period(headers, last=cutoff))
        .transform(with_product, products, "category")
        .select("order_id", "line_no", "order_date", "shipped_on", "category")
    )
    shipped_lines = sales_lines.filter(F.col("shipped_on") <= cutoff)
    encoding = fit_target_encoding(
        shipped_lines, {"slowness": ["category"]}, _log_lead_time()
    )
    replay_offsets = [horizons[-1] + replay_gap_days * i for i in range(replays)]
    snapshot_dates = [
        cutoff - timedelta(days=offset) for offset in (0, *replay_offsets)
    ]
    backlogs = materialize(
        _build_backlog_snapshots(
            encoding.add_to(sales_lines).drop("category"), snapshot_dates
        )
    )

    def shipped_within(horizon: int) -> Column:
        return F.coalesce(F.datediff("shipped_on", "day") <= horizon, F.lit(False))

    survival_prob, forecasts = F.lit(1.0), {}
    for prev_horizon, horizon in pairwise([0, *horizons]):
        training_df = backlogs.filter(
            (F.col("day") < cutoff) & ~shipped_within(prev_horizon)
        )
        survival_prob *= 1 - fit_glm(
            training_df, _features(), shipped_within(horizon), "binomial"
        )
        forecasts[f"within_{horizon}"] = F.struct(
            F.lit(horizon).alias("horizon_days"),
            (1 - survival_prob).alias("probability"),
            shipped_within(horizon).alias("shipped"),
        )
    # Add the forecasts as columns so they share features, which `inline` would recompute per use.
    open_lines = backlogs.filter(F.col("day") == cutoff).withColumns(forecasts)
    return open_lines.select("order_id", "line_no", F.inline(F.array(*forecasts)))


def _log_lead_time() -> Column:
    return F.log1p(F.greatest(F.datediff("shipped_on", "order_date"), F.lit(0)))


def _build_backlog_snapshots(lines: DataFrame, snapshot_dates: list[date]) -> DataFrame:
    """Return the lines open at the end of each `day`, with point-in-time order features.

    `pace` is the mean log lead time of the order's shipped lines, net of category `slowness`.
    """
    ship_date = F.coalesce("shipped_on", F.lit(date.max))
    is_open = ship_date > F.col("day")
    # Force a sort-merge join: materialized lines compress so well that Spark would otherwise
    # broadcast millions of rows.
    orders = with_group_totals(
        lines.hint("merge"), "order_id", F.max(ship_date).alias("closed_on")
    )
    # Sum as decimals so that `pace` does not depend on row order.
    lead_time_residual = (_log_lead_time() - F.col("slowness")).cast("decimal(12,6)")
    snapshots = materialize(
        orders.filter(F.col("closed_on") > min(snapshot_dates))
        .withColumn("day", F.explode(F.lit(snapshot_dates)))
        .filter(
            (F.col("order_date") <= F.col("day")) & (F.col("day") < F.col("closed_on"))
        )
        .drop("closed_on")
    )
    return with_group_totals(
        snapshots.hint("merge"),
        ["order_id", "day"],
        F.avg(F.when(~is_open, lead_time_residual)).cast("double").alias("pace"),
        F.min("slowness").alias("least_slowness"),
    ).filter(is_open)


def _features() -> list[Column]:
    log_age = F.log1p(F.datediff("day", "order_date"))
    age_decay = F.exp(-log_age / 2)
    category_lead_time = F.col("slowness")
    overdue = coalesce_zero(log_age - F.col("pace") - category_lead_time)
    return [
        *[F.greatest(log_age - log1p(knot), F.lit(0.0)) for knot in AGE_KNOTS],
        category_lead_time,
        category_lead_time * age_decay,
        F.col("least_slowness"),
        all_not_null("pace"),
        coalesce_zero("pace"),
        F.least(overdue, F.lit(0.0)),
        clip(overdue, 0.0, 1.0),
    ]
