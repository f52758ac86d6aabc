"""Order fulfilment metrics: shipping backlog, lead times and stalled orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import (
    all_not_null,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from orderloom.functions.dates import age_in_days, month_ends, month_start
from orderloom.functions.money import money_as_double
from orderloom.operators.calendar import explode_months, first_day, sum_active_spans
from orderloom.operators.quantiles import discrete_quantile, rank_values
from orderloom.plans.facts import (
    get_orders_in_period,
    deduplicate_lines,
    build_sales_lines,
)
from orderloom.plans.rules import AS_OF, OPEN_STATUSES
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize


def monthly_backlog(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the count and net value of unshipped order lines at each past month end.

    Uses order and ship dates rather than status, so each month is point-in-time correct. A line
    shipped on the last day of a month is excluded from that month's backlog; a line that never
    shipped remains in the backlog.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    (last_month_end,) = month_ends(as_of, 1)
    backlog_spans = (
        build_sales_lines(lines, get_orders_in_period(headers, last=last_month_end))
        .groupBy(
            month_start("order_date").alias("start"),
            month_start("shipped_on").alias("end"),
        )
        .agg(F.count("*").alias("lines"), F.sum("net").alias("net"))
    )
    calendar = explode_months(first_day(headers, "ordered_at"), last_month_end)
    backlog = sum_active_spans(backlog_spans, calendar, "month", ["lines", "net"])
    return money_as_double(
        backlog.select(F.last_day("month").alias("month_end"), "lines", "net")
    )


def fulfilment_lead_times(
    spark: SparkSession, data: DataSource, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute lead times in days from order to final shipment, by order month and channel.

    The median and 90th percentile are exact and cover fully shipped orders only. The denominator
    of `within_week_share` is all orders with lines, so incomplete orders lower the share.
    Negative lead times are clamped to 0.
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    completion_dates = lines.groupBy("order_id").agg(
        F.when(F.every(all_not_null("shipped_on")), F.max("shipped_on")).alias(
            "completed_on"
        )
    )
    lead_time = F.greatest(F.datediff("completed_on", "order_date"), F.lit(0)).cast(
        "long"
    )
    orders = completion_dates.join(
        get_orders_in_period(headers, last=as_of), "order_id"
    ).select(
        month_start("order_date").alias("month"),
        "channel",
        F.when(all_not_null("completed_on"), lead_time).alias("days"),
    )
    return (
        rank_values(orders, ["month", "channel"], "days")
        .groupBy("month", "channel")
        .agg(
            sum_or_zero("count").alias("orders"),
            sum_or_zero("count", all_not_null("days")).alias("complete_orders"),
            discrete_quantile("days", 50).alias("median_days"),
            discrete_quantile("days", 90).alias("p90_days"),
            safe_divide(
                sum_or_zero("count", F.col("days") <= 7), sum_or_zero("count")
            ).alias("within_week_share"),
        )
    )


def stalled_orders(
    spark: SparkSession,
    data: DataSource,
    *,
    as_of: date = AS_OF,
    percent: int = 90,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return open orders whose age exceeds the lead time percentile given by `percent`.

    `usual_days` is that percentile, computed over orders fully shipped by `as_of`. `reason` is
    'no_lines' (the order has no lines), 'not_closed' (fully shipped but still open) or
    'not_shipped' (at least one line is unshipped).
    """
    lines, headers = read_tables(spark, data, "order_lines", "order_headers")
    is_unshipped = ~all_not_null("shipped_on") | (F.col("shipped_on") > as_of)
    shipment_summary = materialize(
        deduplicate_lines(lines)
        .groupBy("order_id")
        .agg(
            F.count_if(is_unshipped).alias("waiting_lines"),
            sum_or_zero("net", is_unshipped).alias("waiting_net"),
            F.max("shipped_on").alias("last_shipped"),
        )
    )
    orders = get_orders_in_period(headers, last=as_of).join(
        shipment_summary, "order_id", "left"
    )
    is_complete = F.col("waiting_lines") == 0
    lead_time = F.greatest(F.datediff("last_shipped", "order_date"), F.lit(0)).alias(
        "days"
    )
    lead_times = rank_values(orders.filter(is_complete).select(lead_time), [], "days")
    threshold_days = F.lit(
        lead_times.agg(discrete_quantile("days", percent)).first()[0]
    ).cast("long")
    reason = (
        F.when(is_complete, "not_closed")
        .when(~is_complete, "not_shipped")
        .otherwise("no_lines")
    )
    return (
        orders.filter(
            F.col("status").isin(*open_statuses)
            & (age_in_days("order_date", as_of) > threshold_days)
        )
        .select(
            "order_id",
            "account_id",
            "rep_id",
            reason.alias("reason"),
            age_in_days("order_date", as_of).alias("age_days"),
            threshold_days.alias("usual_days"),
            *[
                coalesce_zero(name).alias(name)
                for name in ("waiting_lines", "waiting_net")
            ],
        )
        .transform(money_as_double)
    )
