"""Sales rep quotas and quota-based commissions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero, safe_divide, sum_or_zero
from orderloom.functions.dates import month_ends, month_start, quarter_bounds
from orderloom.functions.money import money_as_double
from orderloom.operators.graph import find_ancestors, build_parent_links
from orderloom.plans.facts import get_orders_in_period, build_sales_lines
from orderloom.plans.rules import AS_OF
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder

LEDGER_MONEY_TYPE = "decimal(24,2)"


def aggregate_monthly_quotas(quotas: DataFrame, first: date, last: date) -> DataFrame:
    """Sum the distinct quota lines in a period into a `quota` per rep and `month`."""
    return (
        quotas.filter(F.col("month").between(first, last))
        .select("quota_id", "rep_id", month_start("month").alias("month"), "amount")
        .distinct()
        .groupBy("rep_id", "month")
        .agg(sum_or_zero("amount").alias("quota"))
    )


def quota_attainment(
    spark: SparkSession, data: DataSource, *, as_of: date = date(2025, 5, 15)
) -> DataFrame:
    """Compute quarter-to-date quota attainment and the required daily pace per rep and team.

    A team is a rep plus all direct and indirect reports, each counted once, so one member's surplus
    offsets another's shortfall. Attainment and pace are null without a positive quota. Pace is also
    null on the last day of the quarter.
    """
    reps, quotas, headers = read_tables(
        spark, data, "reps", "rep_quotas", "order_headers"
    )
    start_date, end_date = quarter_bounds(as_of)
    bookings = get_orders_in_period(
        headers, first=start_date, last=as_of
    ).withColumnRenamed("total", "booked")
    metric_cols = ("quota", "booked")
    rep_totals = (
        aggregate_monthly_quotas(quotas, start_date, end_date)
        .unionByName(bookings, allowMissingColumns=True)
        .groupBy(F.col("rep_id").alias("node"))
        .agg(*[sum_or_zero(name).alias(name) for name in metric_cols])
    )

    def build_aggregates(prefix: str, member_filter: Column | None) -> list[Column]:
        quota, booked = (sum_or_zero(name, member_filter) for name in metric_cols)
        pace = safe_divide(
            F.greatest(quota - booked, F.lit(0)), F.lit((end_date - as_of).days)
        )
        return [
            quota.alias(f"{prefix}quota"),
            booked.alias(f"{prefix}booked"),
            F.when(quota > 0, safe_divide(booked, quota)).alias(f"{prefix}attainment"),
            F.when(quota > 0, pace).alias(f"{prefix}needed_per_day"),
        ]

    return money_as_double(
        find_ancestors(build_parent_links(reps, "rep_id", "manager_id"))
        .join(rep_totals, "node", "left")
        .groupBy(F.col("ancestor").alias("rep_id"))
        .agg(
            *build_aggregates("", F.col("distance") == 0),
            *build_aggregates("team_", None),
        )
    )


def commission_run(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
    rate: Decimal = Decimal("0.02"),
    quota_rate: Decimal = Decimal("0.03"),
) -> DataFrame:
    """Close each rep's commission statement for every month of the year that ends by `as_of`.

    Commission is `rate` times monthly net sales; `quota_rate` applies instead if sales including tax
    reach a positive quota. A statement pays the amount `earned` on lines posted by month end, plus
    an `adjustment`: the recalculated commission for earlier months minus what was already paid.
    This settles late-arriving lines without modifying closed statements.

    Each year has its own ledger. A rerun with the same `out` closes only the months still open.
    """
    lines, headers, reps, quotas = read_tables(
        spark, data, "order_lines", "order_headers", "reps", "rep_quotas"
    )
    (end_date,) = month_ends(as_of, 1)
    start_date = date(end_date.year, 1, 1)
    posted_lines = lines.filter(F.col("posted_on") <= end_date)
    postings = materialize(
        build_sales_lines(
            posted_lines,
            get_orders_in_period(headers, first=start_date, last=end_date),
            few_orders=True,
        )
        .withColumns(
            {"month": month_start("order_date"), "posted": month_start("posted_on")}
        )
        .groupBy("rep_id", "month", "posted")
        .agg(
            sum_or_zero("net").alias("net"),
            sum_or_zero(F.col("net") * (1 + coalesce_zero("tax"))).alias("gross"),
        )
        .join(
            aggregate_monthly_quotas(quotas, start_date, end_date),
            ["rep_id", "month"],
            "left",
        )
    )
    meets_quota = (F.max("quota") > 0) & (F.sum("gross") >= F.max("quota"))
    commission = F.round(
        F.sum("net") * F.when(meets_quota, quota_rate).otherwise(rate), 2
    )

    path = (
        f"{resolve_output_folder(spark, out, 'commission_run')}/ledger-{end_date.year}"
    )
    ledger = StoredTable(spark, path)
    for month in (
        start_date.replace(month=number) for number in range(1, end_date.month + 1)
    ):
        postings_to_date = postings.filter(
            (F.col("month") <= month) & (F.col("posted") <= month)
        )
        owed = postings_to_date.groupBy("rep_id", "month").agg(
            commission.cast(LEDGER_MONEY_TYPE).alias("amount")
        )
        ledger.append(_build_statements(reps, owed, ledger, month), month.isoformat())
    return money_as_double(ledger.read())


def _build_statements(
    reps: DataFrame, owed: DataFrame, ledger: StoredTable, month: date
) -> DataFrame:
    if ledger.exists():
        owed = owed.union(ledger.read().select("rep_id", "month", -F.col("payout")))
    aggregates = {
        "earned": sum_or_zero("amount", F.col("month") == month),
        "adjustment": sum_or_zero("amount", F.col("month") < month),
        "payout": sum_or_zero("amount"),
    }
    return (
        reps.join(owed, "rep_id", "left")
        .groupBy("rep_id")
        .agg(
            *[
                amount.cast(LEDGER_MONEY_TYPE).alias(name)
                for name, amount in aggregates.items()
            ]
        )
        .select("rep_id", F.lit(month).alias("month"), *aggregates)
    )
