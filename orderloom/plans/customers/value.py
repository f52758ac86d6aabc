"""Customer value metrics: RFM scores, revenue concentration and period-over-period change."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide, safe_divide, sum_or_zero
from orderloom.functions.dates import age_in_days
from orderloom.functions.money import money_as_double
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.quantiles import discrete_quantile, rank_values
from orderloom.plans.customers.activity import lifecycle_state, order_window_flags
from orderloom.plans.facts import compute_buyer_rfm, get_customer_orders, with_account
from orderloom.plans.rules import AS_OF, WINDOW_DAYS
from orderloom.sources.tables import DataSource, read_table, read_tables
from orderloom.sources.workspace import materialize

QUINTILES = (20, 40, 60, 80)


def rfm_scores(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1, plus 1 for each full 20% of buyers with a strictly worse value, so ties share a
    score. This equals counting the exact quintile thresholds that the value exceeds, so only
    twelve thresholds are computed and no ranking has to be joined back to the buyers.
    """
    buyers = materialize(
        compute_buyer_rfm(read_table(spark, data, "order_headers"), as_of)
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("booked"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = (
        rank_values(unpivoted, ["score"], "merit")
        .groupBy("score")
        .agg(F.array(*[discrete_quantile("merit", percent) for percent in QUINTILES]))
    )
    thresholds = dict(quintiles.collect())

    def compute_score(name: str) -> Column:
        exceeded = [
            (metrics[name] > threshold).cast("long")
            for threshold in thresholds.get(name, [])
        ]
        return sum(exceeded, F.lit(1).cast("long"))

    return money_as_double(
        buyers.withColumns({name: compute_score(name) for name in metrics})
    )


def customer_concentration(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the cumulative share of booked value by buyer percentile.

    Buyers are ranked by descending booked value, with ties broken by the lower account id.
    """
    headers = read_table(spark, data, "order_headers")
    buyers = compute_buyer_rfm(headers, as_of).select("account_id", "booked")
    top_percent = integer_divide(F.col("position") * 100 - 1, F.col("group_size")) + 1
    running_window = Window.orderBy("top_percent")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("booked").over(running_window), F.sum("booked").over(total_window)
    )
    return (
        add_row_numbers(buyers, [], [F.desc("booked"), "account_id"])
        .groupBy(top_percent.alias("top_percent"))
        .agg(
            F.count("*").alias("buyers"),
            F.sum("booked").alias("booked"),
            F.min("booked").alias("lowest_booked"),
        )
        .withColumn("cumulative_share", share)
        .transform(money_as_double)
    )


def revenue_bridge(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    days: int = WINDOW_DAYS
) -> DataFrame:
    """Break down each region's change in booked value between the last two windows by movement.

    Accounts that ordered in both windows are classified as 'grown', 'shrunk' or 'flat'. The others
    are 'lost', 'new', or 'reactivated' after a longer period of inactivity.
    """
    headers, accounts = read_tables(spark, data, "order_headers", "accounts")
    age_days = age_in_days("order_date", as_of)
    account_totals = (
        get_customer_orders(headers, last=as_of)
        .groupBy("account_id")
        .agg(
            order_window_flags(as_of, days).alias("windows"),
            sum_or_zero("total", age_days.between(days, 2 * days - 1)).alias("prior"),
            sum_or_zero("total", age_days < days).alias("current"),
        )
    )
    state = lifecycle_state("windows")
    change = F.col("current") - F.col("prior")
    movement = (
        F.when(state == "lapsed", "lost")
        .when(state != "retained", state)
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
        .otherwise("flat")
    )
    return (
        with_account(account_totals.filter(state != "dormant"), accounts, "region")
        .groupBy("region", movement.alias("movement"))
        .agg(
            F.count("*").alias("accounts"),
            F.sum("prior").alias("prior_booked"),
            F.sum("current").alias("current_booked"),
            F.sum(change).alias("change"),
        )
        .transform(money_as_double)
    )
