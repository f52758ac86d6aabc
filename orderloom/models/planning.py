"""Selection of accounts, channels and offers for the next campaign."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero, safe_divide, sum_or_zero
from orderloom.functions.dates import on_or_before, window_start
from orderloom.functions.money import money_as_double
from orderloom.models.history import (
    build_account_snapshots,
    mean_order_day_value,
    smoothed_order_day_value,
)
from orderloom.models.response import fit_uplift, build_member_histories
from orderloom.models.tastes import recommend_unpurchased_products
from orderloom.operators.knapsack import choose_within_limits
from orderloom.plans.facts import get_customer_orders, aggregate_daily_orders
from orderloom.plans.outreach.campaigns import RESPONSE_DAYS
from orderloom.plans.outreach.consent import get_permitted_channels
from orderloom.plans.outreach.leads import get_recently_contacted_accounts
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

# Preparation, dialling and wrap-up time per call, whether or not it is answered.
CALL_OVERHEAD_MINUTES = 2

PLAN_COLUMNS = (
    "account_id channel rep_id product_id offer_value uplift minutes cost".split()
)


def contact_plan(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    budget: float | None = None,
    seller_minutes: int = 120,
    margin: float = 0.3,
) -> DataFrame:
    """Select the accounts to contact after `as_of`, with a channel and product offer for each.

    A candidate's `expected_gain` is the predicted `uplift` in order probability times the order
    margin, minus the channel's historical cost per customer. The order value is the account's
    baseline plus `offer_value`, the offer's price times its purchase probability.
    The plan aims to maximise total gain subject to these constraints:

    * At most one contact per account, on a channel it has an address for and has not opted out of.
    * Accounts contacted in the last week or in an active campaign's control group are excluded.
      A campaign with no end date is still active.
    * Calls are made by the account's active sales rep, up to `seller_minutes` per rep.
    * Total cost stays within `budget`, which defaults to campaign spend over the last 30 days.

    Each account is offered the highest-value product it has not purchased. Prospects get the offer
    with the highest total value across existing customers.
    """
    accounts, headers = read_tables(spark, data, "accounts", "order_headers")
    campaigns, members, attempts = read_tables(
        spark, data, "campaigns", "campaign_members", "contact_attempts"
    )
    mature_campaigns = campaigns.filter(
        F.col("starts_on") <= window_start(as_of, RESPONSE_DAYS)
    )

    def estimate_baseline_value() -> tuple[DataFrame, Column]:
        daily_orders = aggregate_daily_orders(get_customer_orders(headers, last=as_of))
        snapshots = build_account_snapshots(daily_orders, [as_of], 0)
        histories, metrics = materialize_with_metrics(
            snapshots, typical=mean_order_day_value()
        )
        return histories, smoothed_order_day_value(metrics["typical"])

    cost_aggs = {
        "recent_spend": sum_or_zero("recent_spend"),
        "call_minutes": F.max("minutes"),
    }
    with_uplift, offers, (histories, baseline_value), (channel_costs, cost_metrics) = (
        run_concurrently(
            spark,
            lambda: fit_uplift(
                build_member_histories(
                    members, mature_campaigns, headers, accounts, RESPONSE_DAYS
                )
            ),
            lambda: _with_offers(
                get_eligible_channels(spark, data, as_of), data, as_of
            ),
            estimate_baseline_value,
            lambda: materialize_with_metrics(
                compute_channel_costs(attempts, campaigns, as_of), **cost_aggs
            ),
        )
    )
    order_margin = (baseline_value + F.col("offer_value")) * margin
    if budget is None:
        budget = cost_metrics["recent_spend"]

    candidates = materialize(
        offers.join(histories, "account_id", "left")
        .fillna(0, ["days_in_quarter", "days_in_year", "pace", "spend"])
        .join(channel_costs, "channel")
        .transform(with_uplift)
        .withColumn("gain", F.col("uplift") * order_margin - F.col("cost"))
        .filter(F.col("gain") > 0)
        .select(*PLAN_COLUMNS, "gain")
    )
    max_calls = int(
        seller_minutes // (cost_metrics["call_minutes"] or CALL_OVERHEAD_MINUTES)
    )
    selected = choose_within_limits(
        candidates, "account_id", "channel", budget, "rep_id", max_calls
    )
    return money_as_double(selected.withColumnRenamed("gain", "expected_gain"))


def compute_channel_costs(
    attempts: DataFrame, campaigns: DataFrame, as_of: date
) -> DataFrame:
    """Compute each channel's mean `cost` and rep `minutes` per contacted member, over all attempts.

    `recent_spend` is the channel's total cost over the last 30 days. Campaigns without a cost per
    attempt are excluded.
    """
    campaign_costs = campaigns.filter(F.col("attempt_cost") >= 0).select(
        "campaign_id", "attempt_cost"
    )
    past_attempts = attempts.filter(on_or_before("started_at", as_of)).select(
        "attempt_id", "account_id", "campaign_id", "channel", "started_at", "duration_s"
    )
    seconds = coalesce_zero("duration_s").cast("long") + 60 * CALL_OVERHEAD_MINUTES
    is_recent = F.to_date("started_at") >= window_start(as_of, 30)
    attempt_totals = (
        past_attempts.distinct()
        .groupBy("campaign_id", "channel")
        .agg(
            F.count_distinct("account_id").alias("contacted"),
            F.count("*").alias("tries"),
            F.count_if(is_recent).alias("recent_tries"),
            sum_or_zero(seconds, F.col("channel") == "phone").alias("seconds"),
        )
    )
    unit_cost = F.col("attempt_cost")
    contacted = sum_or_zero("contacted")
    return (
        attempt_totals.join(campaign_costs, "campaign_id")
        .groupBy("channel")
        .agg(
            safe_divide(sum_or_zero(unit_cost * F.col("tries")), contacted)
            .cast("decimal(19,4)")
            .alias("cost"),
            safe_divide(sum_or_zero("seconds"), 60 * contacted).alias("minutes"),
            sum_or_zero(unit_cost * F.col("recent_tries")).alias("recent_spend"),
        )
    )


def get_eligible_channels(
    spark: SparkSession, data: DataSource, as_of: date
) -> DataFrame:
    """Return (account_id, segment, channel, rep_id) for each eligible account and channel."""
    accounts, reps, campaigns, members = read_tables(
        spark, data, "accounts", "reps", "campaigns", "campaign_members"
    )
    attempts, consent = read_tables(spark, data, "contact_attempts", "consent_log")
    ends_on = F.coalesce("ends_on", F.lit(date.max))
    measurement_end = F.greatest(ends_on, F.date_add("starts_on", RESPONSE_DAYS - 1))
    active_campaigns = campaigns.filter(
        (F.col("starts_on") <= as_of) & (measurement_end > as_of)
    )
    holdouts = (
        members.filter("holdout")
        .join(active_campaigns, "campaign_id")
        .select("account_id")
        .distinct()
    )
    eligible_accounts = (
        accounts.filter(F.col("created_on") <= as_of)
        .join(
            get_recently_contacted_accounts(attempts, as_of), "account_id", "left_anti"
        )
        .join(holdouts, "account_id", "left_anti")
    )
    return get_permitted_channels(eligible_accounts, reps, consent, as_of)


def _with_offers(df: DataFrame, data: DataSource, as_of: date) -> DataFrame:
    """Add the recommended `product_id` and its `offer_value` for each row's account."""
    price = F.greatest("list_price", F.lit(0))
    offers = recommend_unpurchased_products(
        df.sparkSession, data, as_of, 1, price
    ).select(
        "account_id",
        "product_id",
        F.col("score").cast("decimal(19,6)").alias("offer_value"),
    )
    sort_order = [F.desc("offer_value"), "product_id"]
    offers, metrics = materialize_with_metrics(offers, buyers=F.count("*"))
    product_totals = offers.groupBy("product_id").agg(
        F.sum("offer_value").alias("offer_value")
    )
    fallback_product_id, total_value = product_totals.orderBy(*sort_order).first() or (
        None,
        0,
    )
    return df.join(offers, "account_id", "left").withColumns(
        {
            "product_id": F.coalesce("product_id", F.lit(fallback_product_id)),
            "offer_value": F.coalesce(
                "offer_value", F.lit(float(total_value) / (metrics["buyers"] or 1))
            ),
        }
    )
