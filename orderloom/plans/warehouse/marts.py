"""Data marts published for analysts and sales reps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, sum_or_zero
from orderloom.functions.dates import (
    in_date_range,
    month_start,
    on_or_before,
    window_start,
)
from orderloom.functions.money import money_as_double
from orderloom.operators.joins import filter_by_ids
from orderloom.operators.ranking import get_first_per_group
from orderloom.plans.facts import (
    classified,
    get_customer_orders,
    get_orders_in_period,
    aggregate_order_sales,
    build_sales_lines,
    with_account,
    with_product,
)
from orderloom.plans.rules import AS_OF, OPEN_STATUSES
from orderloom.sources import files
from orderloom.sources.publish import write_report
from orderloom.sources.stored import Partitioning, StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import resolve_output_folder

FACT_COLUMNS = (
    "order_id",
    "line_no",
    "order_date",
    "account_id",
    "segment",
    "region",
    "territory",
    "rep_id",
    "rep_name",
    "product_id",
    "brand",
    "category",
    "quantity",
    "net",
    "returned",
)


def sales_fact_build(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the sales fact table: each order line with its customer, rep, product and net amount.

    The table is partitioned by order month. Lines with unmatched dimension keys are kept with null
    attributes. Lines without an order header have no order date and go to a quarantine table.
    Each run fully overwrites both tables.
    """
    lines, headers, accounts, products, reps = read_tables(
        spark, data, "order_lines", "order_headers", "accounts", "products", "reps"
    )
    folder = resolve_output_folder(spark, out, "sales_fact_build")
    # Anti-join on the key alone to avoid shuffling the long remarks of non-orphan lines.
    unmatched_order_ids = (
        lines.select("order_id").distinct().join(headers, "order_id", "left_anti")
    )
    orphan_lines = filter_by_ids(lines, unmatched_order_ids).distinct()
    StoredTable(spark, f"{folder}/quarantine").replace(orphan_lines)

    orders = with_account(
        get_orders_in_period(headers, last=as_of),
        accounts,
        "segment",
        "region",
        "territory",
    ).join(reps.select("rep_id", "rep_name"), "rep_id", "left")
    facts = with_product(
        build_sales_lines(lines, orders), products, "brand", "category"
    )
    by_month = Partitioning("order_month", month_start("order_date"))
    table = StoredTable(spark, f"{folder}/sales_facts", partition=by_month)
    table.replace(facts.select(*FACT_COLUMNS))
    return money_as_double(table.read())


def build_monthly_report(order_sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up `aggregate_order_sales` output to `lines`, `orders` and `net` per month and region."""
    agg_exprs = [F.sum(name).alias(name) for name in ("lines", "orders", "net")]
    account_sales = (
        order_sales.withColumn("orders", F.lit(1))
        .groupBy(month_start("order_date").alias("month"), "account_id")
        .agg(*agg_exprs)
    )
    return (
        with_account(account_sales, accounts, "region")
        .groupBy("month", "region")
        .agg(*agg_exprs)
    )


def monthly_report_publish(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    closed_on: date = date(2025, 5, 10),
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish net sales per month and region without restating closed months.

    `closed_on` is the accounting close date for all earlier months. The initial run writes a snapshot
    of every month as of that date. Open months are then restated with everything posted since, and
    closed partitions are never rewritten. A later `closed_on` closes additional months as of that
    date; an earlier one raises ValueError.
    """
    lines, headers, accounts = read_tables(
        spark, data, "order_lines", "order_headers", "accounts"
    )
    folder = (
        f"{resolve_output_folder(spark, out, 'monthly_report_publish')}/monthly_report"
    )
    close_dates = [
        date.fromisoformat(day)
        for day in files.list_names(spark, f"{folder}/_closings")
    ]
    if close_dates and closed_on < close_dates[-1]:
        raise ValueError(
            f"the books were closed on {close_dates[-1]}, and cannot be reopened"
        )
    if closed_on not in close_dates:
        start = close_dates[-1].replace(day=1) if close_dates else None
        lines_at_close = lines.filter(F.col("posted_on") <= closed_on)
        sales = aggregate_order_sales(
            lines_at_close, get_orders_in_period(headers, first=start, last=as_of)
        )
        write_report(build_monthly_report(sales, accounts), folder, "month")
        files.make_folder(spark, f"{folder}/_closings/{closed_on}")
    open_month_orders = get_orders_in_period(
        headers, first=closed_on.replace(day=1), last=as_of
    )
    restated = build_monthly_report(
        aggregate_order_sales(lines, open_month_orders, few_orders=True), accounts
    )
    return money_as_double(write_report(restated, folder, "month"))


def customer_profile(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Publish one profile row per account to help reps prepare for calls.

    Each profile has order totals, open order value, the top category by line count, the last contact
    time and the 30-day shop event count. Each source is aggregated to one row per account before
    joining.
    """
    accounts, headers, lines, products = read_tables(
        spark, data, "accounts", "order_headers", "order_lines", "products"
    )
    attempts, events = read_tables(spark, data, "contact_attempts", "shop_events")
    orders = get_customer_orders(headers, last=as_of)
    order_metrics = orders.groupBy("account_id").agg(
        F.count("*").alias("orders"),
        sum_or_zero("total").alias("booked"),
        sum_or_zero("total", F.col("status").isin(*open_statuses)).alias("open_booked"),
        F.max("order_date").alias("last_order_date"),
    )
    by_category = classified(
        build_sales_lines(lines, orders), products, "category"
    ).groupBy("account_id", F.col("category").alias("top_category"))
    top_category = get_first_per_group(
        by_category.count(), ["account_id"], [F.desc("count"), "top_category"]
    )
    last_contact = (
        attempts.filter(on_or_before("started_at", as_of))
        .groupBy("account_id")
        .agg(F.max("started_at").alias("last_contact_at"))
    )
    event_counts = (
        events.filter(
            all_not_null("account_id")
            & in_date_range("event_time", window_start(as_of, 30), as_of)
        )
        .groupBy("account_id")
        .agg(F.count_distinct("event_id").alias("events_30d"))
    )
    profiles = accounts.select("account_id")
    for summary in (
        order_metrics,
        top_category.drop("count"),
        last_contact,
        event_counts,
    ):
        profiles = profiles.join(summary, "account_id", "left")

    table = StoredTable(
        spark, f"{resolve_output_folder(spark, out, 'customer_profile')}/profiles"
    )
    table.replace(money_as_double(profiles).fillna(0))
    return table.read()
