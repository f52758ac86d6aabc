"""Conversion funnel and attribution. These batch jobs include all late-arriving events."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide, sum_or_zero
from orderloom.functions.money import money_as_double
from orderloom.operators.asof import asof_join
from orderloom.operators.joins import salted_join
from orderloom.operators.ordered import add_running_sums
from orderloom.operators.skew import deduplicate_hot_rows
from orderloom.plans.rules import TOUCH_TYPES
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import materialize


def get_distinct_purchases(events: DataFrame) -> DataFrame:
    """Return deduplicated purchase events."""
    purchases = events.filter(F.col("event_type") == "purchase")
    return purchases.select("event_id", "account_id", "event_time", "value").distinct()


def conversion_funnel(
    spark: SparkSession,
    data: DataSource,
    *,
    steps: Sequence[str] = ("view", "click", "purchase"),
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the customer count at each funnel step and the conversion rate from the first step.

    Each customer has one conversion window, starting at their earliest event for the first step.
    Each later step must occur strictly after the previous one and at most `within` after the start.
    """
    events = read_table(spark, data, "shop_events").filter(all_not_null("account_id"))
    events = deduplicate_hot_rows(
        events.select("account_id", "event_type", "event_time")
    )
    event_time = F.col("event_time")

    def get_step_events(step: str) -> DataFrame:
        return events.filter(F.col("event_type") == step).select(
            "account_id", "event_time"
        )

    entrants = (
        get_step_events(steps[0])
        .groupBy("account_id")
        .agg(F.min(event_time).alias("reached_at"))
    )
    accounts_by_step = [
        materialize(
            entrants.withColumn("deadline", F.col("reached_at") + F.lit(within))
        )
    ]
    for step in steps[1:]:
        accounts_by_step.append(
            salted_join(get_step_events(step), accounts_by_step[-1], "account_id")
            .filter(
                (event_time > F.col("reached_at")) & (event_time <= F.col("deadline"))
            )
            .groupBy("account_id", "deadline")
            .agg(F.min(event_time).alias("reached_at"))
            .transform(materialize)
        )
    step_counts = [
        accounts.agg(F.lit(step_number).cast("long"), F.lit(step), F.count("*"))
        for step_number, (step, accounts) in enumerate(
            zip(steps, accounts_by_step), start=1
        )
    ]
    funnel = reduce(DataFrame.union, step_counts).toDF("step", "event_type", "accounts")
    entrant_count = F.first("accounts").over(Window.orderBy("step"))
    return funnel.withColumn("share", safe_divide("accounts", entrant_count))


def last_touch(
    spark: SparkSession,
    data: DataSource,
    *,
    touch_types: Sequence[str] = TOUCH_TYPES,
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Attribute each purchase to the customer's latest touch in the `within` lookback window.

    A touch must occur strictly before the purchase, and ties are broken by the highest event id.
    Unattributed purchases, including guest purchases, are returned with null touch columns.
    """
    events = read_table(spark, data, "shop_events")
    touches = events.filter(F.col("event_type").isin(*touch_types))
    attributed_purchases = asof_join(
        get_distinct_purchases(events),
        touches.select("event_id", "account_id", "event_time", "event_type", "source"),
        ["account_id"],
        "event_time",
        "event_time",
        prefer="event_id",
        strict=True,
        within=within,
        like=events,
    )
    return attributed_purchases.select(
        "event_id",
        "account_id",
        "value",
        F.col("match.event_id").alias("touch_id"),
        F.col("match.event_type").alias("touch_type"),
        F.col("match.source").alias("touch_source"),
        F.col("match.event_time").alias("touch_time"),
    ).transform(money_as_double)


def multi_touch_attribution(
    spark: SparkSession,
    data: DataSource,
    *,
    touch_types: Sequence[str] = TOUCH_TYPES,
    days: int = 7,
) -> DataFrame:
    """Return purchases and revenue per day and source using linear attribution.

    Each purchase is split equally among the touches in the preceding `days` days. Purchases with no
    such touch go to the null source, so daily totals match the actual purchase count and revenue.
    """
    events = read_table(spark, data, "shop_events")
    purchases = get_distinct_purchases(events)
    touches = events.filter(
        F.col("event_type").isin(*touch_types) & all_not_null("account_id", "source")
    )
    fallback_rows = purchases.select(
        "event_id", F.to_date("event_time").alias("day"), "value"
    )

    purchase_window = Window.partitionBy("event_id")
    total_touches = F.sum("touches").over(purchase_window)
    share = F.when(total_touches.isNull(), 1.0).otherwise(
        safe_divide("touches", total_touches)
    )
    return (
        _count_touches_per_source(purchases, touches, days)
        .unionByName(fallback_rows, allowMissingColumns=True)
        .select(
            F.max("day").over(purchase_window).alias("day"),
            "source",
            share.alias("share"),
            F.max("value").over(purchase_window).alias("value"),
        )
        .filter(all_not_null("share"))
        .groupBy("day", "source")
        .agg(
            sum_or_zero("share").alias("purchases"),
            sum_or_zero(F.col("share") * F.col("value")).alias("revenue"),
        )
    )


def _count_touches_per_source(
    purchases: DataFrame, touches: DataFrame, days: int
) -> DataFrame:
    """Count the customer's touches per source in each purchase's lookback window.

    Returns (event_id, source, touches). To avoid joining purchases to individual touches, each count
    is the difference between the source's running touch counts at the window's end and start.
    """
    period = F.floor(F.unix_date(F.to_date("event_time")) / days)
    candidate_sources = touches.select(
        "account_id", "source", F.explode(F.array(period, period + 1)).alias("period")
    ).distinct()
    lookback_start = F.col("event_time") - F.lit(timedelta(days=days))
    boundaries = F.array(
        F.struct(lookback_start.alias("event_time"), F.lit(-1).alias("sign")),
        F.struct("event_time", F.lit(1).alias("sign")),
    )
    boundary_rows = (
        purchases.withColumn("period", period)
        .join(candidate_sources, ["account_id", "period"])
        .select("account_id", "source", "event_id", F.inline(boundaries))
    )
    touch_rows = touches.select(
        "account_id", "source", "event_id", "event_time", F.lit(0)
    ).distinct()
    timeline = add_running_sums(
        materialize(boundary_rows.union(touch_rows)).withColumn(
            "touch", 1 - F.abs("sign")
        ),
        ["account_id", "source"],
        ["event_time", "touch", "event_id"],
        {"touches": "touch"},
    )
    return (
        timeline.filter(F.col("touch") == 0)
        .groupBy("event_id", "source")
        .agg(F.sum(F.col("sign") * F.col("touches_before")).alias("touches"))
        .filter(F.col("touches") > 0)
    )
