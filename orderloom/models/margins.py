"""Contact planning that values each offer at its margin over the current cost of goods."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import safe_divide
from orderloom.functions.dates import on_or_before, year_before
from orderloom.functions.money import money_as_double
from orderloom.operators.knapsack import choose_within_limits
from orderloom.operators.ranking import get_first_per_group, get_latest_per_group
from orderloom.plans.facts import (
    classified,
    get_orders_in_period,
    build_sales_lines,
    with_product,
)
from orderloom.plans.outreach.consent import get_permitted_channels
from orderloom.plans.rules import AS_OF
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize


def contact_plan_margins(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    budget_per_account: Decimal = Decimal("0.15"),
    calls_per_seller: int = 5,
    phone_cost: Decimal = Decimal("2.60"),
    sms_cost: Decimal = Decimal("0.10"),
    email_cost: Decimal = Decimal("0.04"),
) -> DataFrame:
    """Select contacts, channels and offers to maximise expected margin within budget and capacity.

    `gain` is the acceptance rate for the segment and channel, times the `worth` from
    `select_best_offers`, minus the channel's `cost`. Only positive gains are considered.
    An account gets at most one contact, on a channel it has an address for and has not opted out of.
    Calls are made by the account's active sales rep, up to `calls_per_seller` each. The budget is
    `budget_per_account` for every account created by `as_of`, whether or not it is contacted.
    """
    accounts, reps = read_tables(spark, data, "accounts", "reps")
    attempts, consent = read_tables(spark, data, "contact_attempts", "consent_log")
    accounts = accounts.filter(F.col("created_on") <= as_of)
    channel = F.col("channel")
    cost = F.when(channel == "phone", phone_cost).when(channel == "sms", sms_cost)
    candidates = materialize(
        get_permitted_channels(accounts, reps, consent, as_of)
        .withColumn("peers", F.struct("segment"))
        .join(compute_acceptance_rates(attempts, accounts, as_of), ["peers", "channel"])
        .join(select_best_offers(spark, data, as_of), "account_id")
        .withColumn("cost", cost.otherwise(email_cost))
        .withColumn("gain", F.col("response") * F.col("worth") - F.col("cost"))
        .filter(F.col("gain") > 0)
        .select("account_id", "channel", "rep_id", "product_id", "cost", "gain")
    )
    constraints = budget_per_account * accounts.count(), "rep_id", calls_per_seller
    return money_as_double(
        choose_within_limits(candidates, "account_id", "channel", *constraints)
    )


def compute_acceptance_rates(
    attempts: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Compute the acceptance rate per `channel` and `peers`, a struct of the nullable segment."""
    accepted = F.col("outcome").eqNullSafe("accepted").alias("accepted")
    past_attempts = attempts.filter(on_or_before("started_at", as_of))
    return materialize(
        past_attempts.select("attempt_id", "account_id", "channel", accepted)
        .distinct()
        .groupBy("account_id", "channel")
        .agg(F.count("*").alias("tries"), F.count_if("accepted").alias("hits"))
        .join(accounts, "account_id")
        .groupBy(F.struct("segment").alias("peers"), "channel")
        .agg(safe_divide(F.sum("hits"), F.sum("tries")).alias("response"))
    )


def select_best_offers(spark: SparkSession, data: DataSource, as_of: date) -> DataFrame:
    """Select each account's `product_id` with the highest `worth`: expected demand times margin.

    Demand is the account's units in the product's category over the last year, times the product's
    share of all units in that category. The top product per category is therefore the same for all
    accounts, so the full catalogue is evaluated without cross joining accounts and products.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    products, costs = read_tables(spark, data, "products", "product_costs")
    orders = get_orders_in_period(
        headers, first=year_before(as_of) + timedelta(days=1), last=as_of
    )
    units = F.sum("units").alias("units")
    purchases = materialize(
        build_sales_lines(lines.filter(F.col("quantity") > 0), orders)
        .groupBy("account_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .transform(classified, products, "category")
    )
    current_costs = get_latest_per_group(
        costs.filter(F.col("valid_from") <= as_of), ["product_id"], ["valid_from"]
    )
    total_margin = F.col("units") * (F.col("list_price") - F.col("unit_cost"))
    margin_then_lowest_id = F.struct(total_margin, F.bitwise_not("product_id"))
    top_products = materialize(
        with_product(
            purchases.groupBy("category", "product_id").agg(units),
            products,
            "list_price",
        )
        .join(current_costs, "product_id", "left")
        .groupBy("category")
        .agg(
            F.max_by("product_id", margin_then_lowest_id).alias("product_id"),
            safe_divide(F.max(total_margin), F.sum("units")).alias("worth_per_unit"),
        )
    )
    demand = (
        purchases.groupBy("account_id", "category")
        .agg(units)
        .join(top_products, "category")
    )
    expected_margin = (F.col("units") * F.col("worth_per_unit")).alias("worth")
    offers = demand.select("account_id", "product_id", expected_margin)
    return get_first_per_group(offers, ["account_id"], [F.desc("worth"), "product_id"])
