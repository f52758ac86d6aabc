"""Campaign lift, order attribution and holdout sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    coalesce_zero,
    integer_divide,
    safe_divide,
    sum_or_zero,
)
from orderloom.functions.money import money_as_double
from orderloom.operators.asof import asof_join
from orderloom.operators.ordered import add_row_numbers
from orderloom.plans.facts import get_customer_orders, aggregate_daily_orders
from orderloom.plans.rules import REACHED_OUTCOMES
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize

# An order counts as a response for this many days from the start of a campaign.
RESPONSE_DAYS = 30


def get_campaign_members(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return distinct members of known campaigns, with the campaign's `channel` and `starts_on`."""
    campaign_details = campaigns.select("campaign_id", "channel", "starts_on")
    return members.distinct().join(campaign_details, "campaign_id")


def has_responded(days: int) -> Column:
    """Return an aggregate testing if any `order_date` is in the first `days` days from `starts_on`."""
    return F.count_if(F.datediff("order_date", "starts_on").between(0, days - 1)) > 0


def campaign_lift(
    spark: SparkSession, data: DataSource, *, days: int = RESPONSE_DAYS
) -> DataFrame:
    """Compute each campaign's absolute conversion rate lift and its standard error.

    Targeted members are compared with the holdout group whether or not they were reached
    (intention-to-treat), which keeps the groups comparable. Both metrics are null if either group
    is empty.
    """
    campaigns, members, headers = read_tables(
        spark, data, "campaigns", "campaign_members", "order_headers"
    )
    is_holdout = F.col("holdout")
    has_converted = F.col("bought")
    group_counts = (
        get_campaign_members(members, campaigns)
        .join(
            aggregate_daily_orders(get_customer_orders(headers)), "account_id", "left"
        )
        .groupBy("campaign_id", "account_id", "holdout")
        .agg(has_responded(days).alias("bought"))
        .groupBy("campaign_id")
        .agg(
            F.count_if(~is_holdout).alias("targeted"),
            F.count_if(~is_holdout & has_converted).alias("targeted_buyers"),
            F.count_if(is_holdout).alias("held"),
            F.count_if(is_holdout & has_converted).alias("held_buyers"),
        )
    )
    p_treated = safe_divide("targeted_buyers", "targeted")
    p_control = safe_divide("held_buyers", "held")
    variance = safe_divide(p_treated * (1 - p_treated), "targeted") + safe_divide(
        p_control * (1 - p_control), "held"
    )
    return (
        campaigns.select("campaign_id")
        .join(group_counts, "campaign_id", "left")
        .fillna(0)
        .withColumns({"lift": p_treated - p_control, "std_error": F.sqrt(variance)})
    )


def campaign_attribution(
    spark: SparkSession, data: DataSource, *, within: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return each campaign's attempt count, cost, and attributed orders and booked value.

    Uses last-touch attribution: each order is attributed to the latest prior campaign attempt
    that reached the customer, with a lookback window of `within` (inclusive).
    """
    campaigns, attempts, headers = read_tables(
        spark, data, "campaigns", "contact_attempts", "order_headers"
    )
    is_reached = F.col("outcome").isin(*REACHED_OUTCOMES).alias("reached")
    campaign_attempts = materialize(
        attempts.select(
            "attempt_id", "account_id", "campaign_id", "started_at", is_reached
        )
        .distinct()
        .join(campaigns.select("campaign_id"), "campaign_id")
    )
    attributed_orders = asof_join(
        get_customer_orders(headers).select(
            "order_id", "account_id", "ordered_at", "total"
        ),
        campaign_attempts.filter("reached").drop("reached"),
        ["account_id"],
        "ordered_at",
        "started_at",
        prefer="attempt_id",
        strict=True,
        within=within,
    )
    order_totals = attributed_orders.groupBy("match.campaign_id").agg(
        F.count("*").alias("orders"), sum_or_zero("total").alias("booked")
    )
    attempt_counts = campaign_attempts.groupBy("campaign_id").agg(
        F.count("*").alias("attempts")
    )
    return (
        campaigns.join(attempt_counts, "campaign_id", "left")
        .join(order_totals, "campaign_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("attempts", "orders", "booked")}
        )
        .withColumn("cost", F.col("attempts") * F.col("attempt_cost"))
        .withColumn("booked_per_cost", safe_divide("booked", "cost"))
        .select(
            "campaign_id", "attempts", "orders", "booked", "cost", "booked_per_cost"
        )
        .transform(money_as_double)
    )


def holdout_sample(
    spark: SparkSession, data: DataSource, *, percent: int = 10, seed: int = 1
) -> DataFrame:
    """Flag `percent` percent of accounts as a control group, stratified by region and segment.

    Each stratum's sample size is exact, rounded to the nearest account. Accounts are ordered by a
    hash of the seed and account ID, so the sample is deterministic regardless of input order or
    partitioning.
    """
    accounts = read_table(spark, data, "accounts").select(
        "account_id", "region", "segment"
    )
    ranked_accounts = add_row_numbers(
        accounts.withColumn("lot", F.xxhash64(F.lit(seed), "account_id")),
        ["region", "segment"],
        ["lot", "account_id"],
        few_groups=True,
    )
    sample_size = integer_divide(F.col("group_size") * percent + 50, 100)
    return ranked_accounts.select(
        *accounts.columns, (F.col("position") <= sample_size).alias("holdout")
    )
