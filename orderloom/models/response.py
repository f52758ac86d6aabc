"""Contact response and campaign uplift models."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, integer_divide
from orderloom.functions.dates import month_start
from orderloom.models.history import build_history_aggregates, build_history_features
from orderloom.models.levels import fit_target_encoding
from orderloom.models.regression import clip, fit_glm
from orderloom.plans.facts import (
    get_customer_orders,
    aggregate_daily_orders,
    with_account,
)
from orderloom.plans.outreach.campaigns import (
    RESPONSE_DAYS,
    get_campaign_members,
    has_responded,
)
from orderloom.plans.rules import REACHED_OUTCOMES
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

# Smoothing prior: an account's own response rate gets 50% weight at this many attempts.
PRIOR_ATTEMPTS = 5

# Uplift is a small difference between two noisy groups, so it needs far more shrinkage than a mean.
UPLIFT_RIDGE = 2000.0
UPLIFT_PRIOR_MEMBERS = 2000.0


def contact_response(
    spark: SparkSession, data: DataSource, *, first_scored: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict the probability that each attempt on or after `first_scored` reaches the customer.

    A logistic regression is trained on earlier attempts, using interactions of channel, hour and
    segment along with the account's response history. `reached` is the observed outcome.
    Attempts with a null outcome are excluded.
    """
    attempts, accounts = read_tables(spark, data, "contact_attempts", "accounts")
    day = F.to_date("started_at")
    labelled = materialize(
        attempts.filter(all_not_null("outcome"))
        .select(
            "attempt_id",
            "account_id",
            "channel",
            F.hour("started_at").alias("hour"),
            F.when(day < first_scored, month_start(day))
            .otherwise(first_scored)
            .alias("period"),
            F.col("outcome").isin(*REACHED_OUTCOMES).alias("reached"),
        )
        .distinct()
    )
    enriched = labelled.join(
        _build_response_history(labelled, accounts), ["account_id", "period"]
    )
    train_df = materialize(
        enriched.filter(F.col("period") < first_scored)
        .groupBy("channel", "segment", "hour", "hits", "misses", "reached")
        .count()
    )
    categories = {
        "by_channel": ["channel"],
        "by_hour": ["channel", "hour"],
        "by_segment": ["channel", "segment", integer_divide("hour", 4)],
    }
    encoding = fit_target_encoding(
        train_df, categories, "reached", weight=F.col("count"), prior=100
    )
    smoothed_attempts = F.col("hits") + F.col("misses") + PRIOR_ATTEMPTS
    features = [
        # Scale up the small encoded values, which regularisation would otherwise suppress.
        *[F.col(name) * 10 for name in categories],
        # The account's smoothed response rate, and the prior's weight given its attempt count.
        F.col("hits") / smoothed_attempts,
        PRIOR_ATTEMPTS / smoothed_attempts,
    ]
    encoded = encoding.add_to(train_df)
    probability = fit_glm(
        encoded, features, "reached", "binomial", weight=F.col("count")
    )
    scoring_df = encoding.add_to(enriched.filter(F.col("period") == first_scored))
    return scoring_df.select("attempt_id", probability.alias("probability"), "reached")


def build_member_histories(
    members: DataFrame,
    campaigns: DataFrame,
    headers: DataFrame,
    accounts: DataFrame,
    days: int,
) -> DataFrame:
    """Return campaign members with their segment, pre-campaign order history and `bought` label."""
    memberships = get_campaign_members(members, campaigns).withColumn(
        "cutoff", F.date_sub("starts_on", 1)
    )
    histories = (
        memberships.join(
            aggregate_daily_orders(get_customer_orders(headers)), "account_id", "left"
        )
        .groupBy(*memberships.columns)
        .agg(*build_history_aggregates(), has_responded(days).alias("bought"))
    )
    return materialize(with_account(histories, accounts, "segment"))


def fit_uplift(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Estimate the effect of targeting on purchase probability from `build_member_histories` rows.

    Uses the R-learner (Nie and Wager, Biometrika 2021). An outcome model first predicts purchases
    without the treatment indicator. The ratio of outcome residuals to treatment residuals is then
    regressed on the features, which removes most of the noise from the treatment-control comparison.
    Returns a function that adds `uplift` to a DataFrame with history, segment and channel columns.
    """
    member_count, holdout_count = train_df.agg(
        F.count("*"), F.count_if("holdout")
    ).first()
    if holdout_count in (0, member_count):
        return lambda df: df.withColumn("uplift", F.lit(0.0))

    categories = {"by_segment": ["segment"], "by_channel": ["channel"]}
    encoded = fit_target_encoding(train_df, categories, "bought").add_to(train_df)
    is_prospect = F.col("recency").isNull()
    history = [coalesce_zero(feature) for feature in build_history_features()]
    predicted = fit_glm(
        encoded, [*map(F.col, categories), is_prospect, *history], "bought", "binomial"
    )

    holdout_rate = holdout_count / member_count
    treatment_residual = holdout_rate - F.col("holdout").cast("double")
    weight = (
        treatment_residual * treatment_residual / (holdout_rate * (1 - holdout_rate))
    )
    outcome_residual = F.col("bought").cast("double") - predicted
    effects_df = materialize(
        encoded.withColumn("effect", outcome_residual / treatment_residual).drop(
            *categories
        )
    )
    features = [
        is_prospect,
        coalesce_zero(F.log1p(F.col("recency") / 30)),
        F.log1p("days_in_year"),
    ]
    effect = fit_glm(
        effects_df, features, "effect", "gaussian", weight=weight, ridge=UPLIFT_RIDGE
    )
    effect_residual = F.col("effect") - effect
    encoding = fit_target_encoding(
        effects_df,
        categories,
        effect_residual,
        weight=weight,
        prior=UPLIFT_PRIOR_MEMBERS,
    )
    uplift = clip(sum(map(F.col, categories), effect), -1.0, 1.0)
    return lambda df: encoding.add_to(df).withColumn("uplift", uplift).drop(*categories)


def campaign_uplift(
    spark: SparkSession,
    data: DataSource,
    *,
    trained_before: date = date(2025, 1, 1),
    first_scored: date = date(2025, 2, 1),
    days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Estimate the incremental effect of targeting on each campaign member's order probability.

    The model is trained on the treatment and control groups of campaigns that started before
    `trained_before`. Members of campaigns starting on or after `first_scored` get the `uplift` in
    their probability of ordering within `days`, alongside their `holdout` and `bought` flags.
    """
    if (first_scored - trained_before).days < days - 1:
        raise ValueError(
            "the training campaigns' outcomes must be complete before scoring starts"
        )
    tables = read_tables(
        spark, data, "campaign_members", "campaigns", "order_headers", "accounts"
    )
    members = build_member_histories(*tables, days)
    with_uplift = fit_uplift(members.filter(F.col("starts_on") < trained_before))
    scored = with_uplift(members.filter(F.col("starts_on") >= first_scored))
    return scored.select("campaign_id", "account_id", "uplift", "holdout", "bought")


def _build_response_history(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's segment and, per period, its `hits` and `misses` over all prior periods."""
    prior_periods = Window.partitionBy("account_id").orderBy("period")
    prior_periods = prior_periods.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        attempts.groupBy("account_id", "period")
        .agg(
            F.count_if("reached").alias("hits"),
            F.count_if(~F.col("reached")).alias("misses"),
        )
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(prior_periods))
                for name in ("hits", "misses")
            }
        )
    )
    return materialize(with_account(history, accounts, "segment"))
