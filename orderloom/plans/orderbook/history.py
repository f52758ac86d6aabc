"""Order book history, reconstructed from a snapshot and the subsequent change log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, sum_or_zero
from orderloom.functions.dates import start_of_day, interval_to_seconds, on_or_before
from orderloom.functions.money import money_as_double
from orderloom.operators.calendar import (
    explode_days,
    sum_active_spans,
    create_values_df,
)
from orderloom.operators.ordered import carry_over
from orderloom.operators.quantiles import discrete_quantile, rank_values
from orderloom.operators.ranking import get_latest_per_group
from orderloom.plans.orderbook.book import (
    VERSION_COLUMNS,
    changes_to_versions,
    is_open,
    snapshot_to_versions,
)
from orderloom.plans.orderbook.open_orders import build_age_buckets
from orderloom.plans.rules import AGING_EDGES, OPEN_STATUSES
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder

# The snapshot reflects the order book at the start of this day (00:00).
SNAPSHOT_DAY = date(2025, 8, 1)


def build_status_periods(
    headers: DataFrame, changes: DataFrame, snapshot_day: date
) -> DataFrame:
    """Build each order's `state` periods, with `valid_from`, `valid_to` and `next_state`."""
    snapshot_ts = start_of_day(snapshot_day)
    state = F.when(F.col("deleted"), "deleted").otherwise(
        F.coalesce("status", F.lit("unknown"))
    )
    columns = [
        "order_id",
        F.coalesce("changed_at", snapshot_ts).alias("valid_from"),
        state.alias("state"),
    ]
    snapshot = snapshot_to_versions(headers).select(*columns, "change_id")
    updates = (
        changes_to_versions(changes)
        .filter(F.col("changed_at") >= snapshot_ts)
        .select(*columns, "change_id")
    )

    # Most orders never change, so split them out to avoid sorting them.
    changed_ids = materialize(updates.select("order_id").distinct())
    unchanged_orders = snapshot.join(changed_ids, "order_id", "left_anti")
    changed_orders = snapshot.join(changed_ids, "order_id", "left_semi").union(updates)
    versions = materialize(
        get_latest_per_group(changed_orders, ["order_id", "valid_from"], ["change_id"])
    )

    with_previous_state = carry_over(
        versions, ["order_id"], ["valid_from"], F.col("state"), "before"
    )
    period_starts = with_previous_state.filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    period_end = F.struct(
        F.col("valid_from").alias("valid_to"), F.col("state").alias("next_state")
    )
    periods = carry_over(
        period_starts,
        ["order_id"],
        ["valid_from"],
        period_end,
        "end",
        backward=True,
        like=versions,
    )
    return periods.unionByName(unchanged_orders, allowMissingColumns=True).select(
        "order_id", "valid_from", "end.valid_to", "state", "end.next_state"
    )


def order_status_history(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    snapshot_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Write order status history as an SCD Type 2 table for point-in-time lookups.

    Periods are contiguous and the last is open-ended. Only a status change starts a new period,
    and changes with the same timestamp are deduplicated to the highest `change_id`. Deleted
    orders have state 'deleted'; orders with a null status have state 'unknown'.
    """
    headers, changes = read_tables(spark, data, "order_headers", "order_changes")
    history = StoredTable(
        spark, f"{resolve_output_folder(spark, out, 'order_status_history')}/history"
    )
    history.replace(
        build_status_periods(headers, changes, snapshot_day).drop("next_state")
    )
    return history.read()


def order_stage_durations(
    spark: SparkSession, data: DataSource, *, snapshot_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute counts and duration percentiles per status transition to identify slow stages.

    Excludes open-ended periods and those already in progress at the snapshot, whose start time
    is unknown. Durations are rounded up to whole hours.
    """
    headers, changes = read_tables(spark, data, "order_headers", "order_changes")
    hours = F.ceil(
        interval_to_seconds(F.col("valid_to") - F.col("valid_from")) / 3600
    ).cast("long")
    transitions = (
        build_status_periods(headers, changes, snapshot_day)
        .filter(
            all_not_null("valid_to")
            & (F.col("valid_from") > start_of_day(snapshot_day))
        )
        .select("state", "next_state", hours.alias("hours"))
    )
    return (
        rank_values(transitions, ["state", "next_state"], "hours")
        .groupBy("state", "next_state")
        .agg(
            sum_or_zero("count").alias("moves"),
            discrete_quantile("hours", 50).alias("median_hours"),
            discrete_quantile("hours", 90).alias("p90_hours"),
        )
    )


def daily_open_book(
    spark: SparkSession,
    data: DataSource,
    *,
    first: date = SNAPSHOT_DAY,
    last: date = date(2025, 10, 31),
    edges: Sequence[int] = AGING_EDGES,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Return end-of-day open order counts and booked value per day and age bucket.

    Each day uses the order's latest change as of that day, falling back to its snapshot row.
    Orders with a null or later order date are excluded. Each version expands to one span per age
    bucket, so the work per version is independent of the number of days.
    """
    headers, changes = read_tables(spark, data, "order_headers", "order_changes")
    snapshot = snapshot_to_versions(headers).filter(is_open(open_statuses))
    versions = snapshot.union(
        changes_to_versions(changes).filter(on_or_before("changed_at", last))
    ).select(
        "order_id",
        F.greatest(F.to_date("changed_at"), F.lit(first)).alias("since"),
        F.when(is_open(open_statuses), F.to_date("ordered_at")).alias("open_from"),
        "total",
        *VERSION_COLUMNS,
    )
    next_version_date = F.lead("since").over(
        Window.partitionBy("order_id").orderBy("since")
    )
    open_spans = (
        get_latest_per_group(versions, ["order_id", "since"], VERSION_COLUMNS)
        .withColumn("until", next_version_date)
        .filter(all_not_null("open_from"))
        .groupBy("since", "until", "open_from")
        .agg(F.count("*").alias("open_orders"), sum_or_zero("total").alias("booked"))
    )

    buckets = build_age_buckets(edges)
    bucket_spans = [
        F.struct(
            F.lit(bucket.label).alias("bucket"),
            F.greatest("since", F.date_add("open_from", bucket.start)).alias("start"),
            F.least(
                "until", F.date_add("open_from", F.lit(bucket.end).cast("int"))
            ).alias("end"),
        )
        for bucket in buckets
    ]
    spans = open_spans.select("open_orders", "booked", F.inline(F.array(*bucket_spans)))
    labels = create_values_df(spark, "bucket", [bucket.label for bucket in buckets])
    calendar = explode_days(labels.withColumn("first_day", F.lit(first)), last)
    daily_totals = sum_active_spans(spans, calendar, "day", ["open_orders", "booked"])
    return money_as_double(
        daily_totals.select("day", "bucket", "open_orders", "booked")
    )
