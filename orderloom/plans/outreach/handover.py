"""Account reassignment from departed sales reps to active reps."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, integer_divide, sum_or_zero
from orderloom.functions.dates import year_before
from orderloom.operators.auction import solve_assignment
from orderloom.operators.joins import with_group_totals
from orderloom.operators.ranking import get_first_per_group
from orderloom.plans.facts import (
    get_orders_in_period,
    build_sales_lines,
    with_account,
    with_product,
    get_active_reps,
)
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize

MATCH_ATTRIBUTES = ("territory", "segment", "category")
# Maximum contribution of each match attribute to the fit score.
MAX_FIT_SCORE = 1000


def account_handover(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    slack_percent: int = 25
) -> DataFrame:
    """Reassign departed reps' accounts to the active reps with the most relevant sales history.

    A rep's `fit` for an account sums three shares of the rep's sales lines over the last year,
    each in integer thousandths: lines in the account's territory, in its segment, and in its top
    `category` by line count. Accounts are assigned within their region to maximize total fit, with
    each rep capped at `slack_percent` above an even split, rounded up. `rep_id` and `fit` are null
    if the region has no active reps.
    """
    accounts, reps, products = read_tables(spark, data, "accounts", "reps", "products")
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    orders = get_orders_in_period(
        headers, first=year_before(as_of) + timedelta(days=1), last=as_of
    )
    line_counts = materialize(
        with_product(build_sales_lines(lines, orders), products, "category")
        .groupBy("account_id", "rep_id", "category")
        .agg(F.count("*").alias("lines"))
        .transform(with_account, accounts, "territory", "segment")
    )
    departed_reps = reps.filter(F.col("left_on") <= as_of)
    orphaned_accounts = accounts.filter(F.col("created_on") <= as_of).join(
        departed_reps, "rep_id", "left_semi"
    )
    items = _group_by_profile(orphaned_accounts, line_counts)
    rep_capacities = _with_capacity(get_active_reps(reps, as_of), items, slack_percent)
    return solve_assignment(
        items, _score_seller_fit(items, rep_capacities, line_counts)
    ).select(
        F.col("item").alias("account_id"),
        "region",
        *MATCH_ATTRIBUTES,
        F.col("rep_id").alias("former_rep_id"),
        F.col("taker").alias("rep_id"),
        F.col("benefit").alias("fit"),
    )


def _group_by_profile(accounts: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add `kind`, the lowest ID among accounts with the same region and match attributes."""
    by_category = line_counts.filter(all_not_null("category")).groupBy(
        "account_id", "category"
    )
    top_categories = get_first_per_group(
        by_category.agg(sum_or_zero("lines").alias("lines")),
        ["account_id"],
        [F.desc("lines"), "category"],
    )
    account_profiles = materialize(
        accounts.join(top_categories, "account_id", "left")
        .select(
            F.col("account_id").alias("item"), "rep_id", "region", *MATCH_ATTRIBUTES
        )
        .withColumn("profile", F.struct("region", *MATCH_ATTRIBUTES))
    )
    with_profile_id = with_group_totals(
        account_profiles, "profile", F.min("item").alias("kind")
    )
    return materialize(with_profile_id.drop("profile"))


def _with_capacity(reps: DataFrame, items: DataFrame, slack_percent: int) -> DataFrame:
    with_team_size = with_group_totals(reps, "region", F.count("*").alias("team"))
    capacity = (
        integer_divide(F.col("count") * (100 + slack_percent) - 1, 100 * F.col("team"))
        + 1
    )
    with_account_count = with_team_size.join(items.groupBy("region").count(), "region")
    return with_account_count.select(
        "region", F.col("rep_id").alias("taker"), capacity.alias("capacity")
    )


def _score_seller_fit(
    items: DataFrame, rep_capacities: DataFrame, line_counts: DataFrame
) -> DataFrame:
    """Compute each rep's fit score for every account profile in their region."""
    rep_attributes = line_counts.select(
        F.col("rep_id").alias("taker"), "lines", _explode_attributes()
    )
    attribute_counts = rep_attributes.groupBy("taker", "trait", "value").agg(
        sum_or_zero("lines").alias("lines")
    )
    total_lines = integer_divide(F.sum("lines"), len(MATCH_ATTRIBUTES)).alias(
        "everything"
    )
    rep_experience = with_group_totals(
        materialize(attribute_counts), "taker", total_lines
    )
    return (
        items.filter(F.col("item") == F.col("kind"))
        .select("kind", "region", _explode_attributes())
        .join(rep_capacities, "region")
        .join(rep_experience, ["taker", "trait", "value"], "left")
        .groupBy(F.col("region").alias("market"), "kind", "taker", "capacity")
        .agg(
            sum_or_zero(
                integer_divide(F.col("lines") * MAX_FIT_SCORE, F.col("everything"))
            ).alias("benefit")
        )
    )


def _explode_attributes() -> Column:
    return F.posexplode(F.array(*MATCH_ATTRIBUTES)).alias("trait", "value")
