"""Contact attempt metrics: success rates, callback adherence and contact frequency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, safe_divide
from orderloom.functions.dates import on_or_before
from orderloom.operators.asof import asof_join
from orderloom.operators.ordered import add_row_numbers
from orderloom.plans.rules import AS_OF, REACHED_OUTCOMES
from orderloom.sources.tables import DataSource, read_table


def contact_yield(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute campaign reach and acceptance rates by channel, hour and attempt number.

    Useful for choosing contact times and retry limits. Attempts are numbered per account and
    campaign, across channels. The denominator of `accept_rate` is the `reached` count.
    """
    raw_attempts = read_table(spark, data, "contact_attempts").filter(
        all_not_null("campaign_id")
    )
    partition_keys = ["account_id", "campaign_id"]
    sort_keys = ["started_at", "attempt_id"]
    attempts = raw_attempts.select(
        *partition_keys, *sort_keys, "channel", "outcome"
    ).distinct()
    return (
        add_row_numbers(attempts, partition_keys, sort_keys, like=raw_attempts)
        .groupBy(
            "channel",
            F.hour("started_at").cast("long").alias("start_hour"),
            F.col("position").alias("try_no"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("outcome").isin(*REACHED_OUTCOMES)).alias("reached"),
            F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        )
        .withColumn("reach_rate", safe_divide("reached", "attempts"))
        .withColumn("accept_rate", safe_divide("accepted", "reached"))
    )


def callback_follow_up(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    leeway: timedelta = timedelta(hours=1),
    patience: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count each rep's callbacks due by `as_of` as kept, early, late or missed.

    The follow-up is the next attempt on the same account by any rep. A callback is 'kept' if the
    follow-up is within `leeway` of the scheduled time, and 'missed' if it is more than `patience`
    late or there is no follow-up.
    """
    attempts = read_table(spark, data, "contact_attempts")
    due_callbacks = (
        attempts.filter(
            (F.col("outcome") == "callback") & on_or_before("callback_at", as_of)
        )
        .select("attempt_id", "account_id", "rep_id", "started_at", "callback_at")
        .distinct()
    )
    with_follow_up = asof_join(
        due_callbacks,
        attempts.select("account_id", "started_at"),
        ["account_id"],
        "started_at",
        "started_at",
        strict=True,
        forward=True,
        like=attempts,
    )
    delay = F.col("match.started_at") - F.col("callback_at")
    callback_status = (
        F.when(delay < F.lit(-leeway), "early")
        .when(delay <= F.lit(leeway), "kept")
        .when(delay <= F.lit(patience), "late")
        .otherwise("missed")
    )
    return with_follow_up.groupBy("rep_id").agg(
        F.count("*").alias("promises"),
        *[
            F.count_if(callback_status == status).alias(status)
            for status in ("kept", "early", "late", "missed")
        ],
    )


def contact_pressure(
    spark: SparkSession, data: DataSource, *, days: int = 7, max_attempts: int = 3
) -> DataFrame:
    """Return the accounts and days on which contact attempts exceeded the frequency cap.

    Campaigns and reps each see only their own attempts, so excessive contact can go unnoticed.
    `recent_attempts` counts attempts across all campaigns, reps and channels in a rolling window
    of `days` days ending on that day.
    """
    account_window = Window.partitionBy("account_id").orderBy(F.unix_date("day"))
    return (
        read_table(spark, data, "contact_attempts")
        .groupBy("account_id", F.to_date("started_at").alias("day"))
        .agg(F.count_distinct("attempt_id").alias("attempts"))
        .withColumn(
            "recent_attempts",
            F.sum("attempts").over(account_window.rangeBetween(1 - days, 0)),
        )
        .filter(F.col("recent_attempts") > max_attempts)
    )
