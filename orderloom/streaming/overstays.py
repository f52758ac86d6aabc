"""Alerts on orders that remain in one open status for too long.

A change can arrive weeks late and rewrite an order's history, so a watermark cannot bound the state,
and a hot order could outgrow a single state store row. State is kept in stored tables instead. Each
micro-batch recomputes status intervals only for the affected orders, using skew-aware batch
operators. Timers for all other orders fire once the feed's latest arrival time passes them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.columns import all_not_null
from orderloom.functions.dates import start_of_day
from orderloom.operators.ordered import carry_over
from orderloom.operators.ranking import get_latest_per_group
from orderloom.plans.orderbook.book import (
    order_range_partitioning,
    changes_to_versions,
    snapshot_to_versions,
)
from orderloom.plans.orderbook.history import SNAPSHOT_DAY
from orderloom.plans.rules import OPEN_STATUSES
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from orderloom.streaming.feeds import start_stream
from orderloom.streaming.replay import DELIVERIES, replay_tables

MAX_STATUS_DURATION = timedelta(days=7)

ALERT_KEY = ["order_id", "entered_at"]
ALERT_DETAIL_COLUMNS = ("status", "rep_id", "due_at", "left_at")


@dataclass(frozen=True)
class StaleOrderMonitor:
    """Maintains the `alerts` table from an order book snapshot and its change feed.

    A status interval is a run of consecutive versions of an order with the same status. It is due
    `patience` after it starts, and an alert is raised once a change to any order arrives after that.
    Later changes can close the alert by setting `left_at`, correct it, or mark it as `withdrawn`.
    """

    spark: SparkSession
    folder: str
    patience: timedelta = MAX_STATUS_DURATION
    open_statuses: Sequence[str] = OPEN_STATUSES
    snapshot_day: date = SNAPSHOT_DAY

    @property
    def alerts(self) -> StoredTable:
        """The current state of every alert raised. Each batch upserts only the alerts it changes."""
        return StoredTable(
            self.spark, f"{self.folder}/alerts", ALERT_KEY, order_range_partitioning()
        )

    @property
    def timers(self) -> StoredTable:
        """The status intervals that will raise an alert unless a change ends them in time."""
        return StoredTable(self.spark, f"{self.folder}/timers")

    @property
    def versions(self) -> StoredTable:
        """The version history: open orders from the snapshot and all changes so far."""
        return StoredTable(
            self.spark, f"{self.folder}/versions", partition=order_range_partitioning()
        )

    def start(
        self, changes: DataFrame, headers: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the change feed. The snapshot is loaded only on the first run."""
        initial_versions = self._dated(snapshot_to_versions(headers)).filter(
            self._is_open()
        )
        self.versions.replace(initial_versions, "snapshot")
        open_intervals = initial_versions.withColumn(
            "left_at", F.lit(None).cast("timestamp_ntz")
        )
        self.timers.replace(self._overlong(open_intervals), "snapshot")
        return [
            start_stream(changes, f"{self.folder}/checkpoint", self._apply, every=every)
        ]

    def settle(self, until: date) -> DataFrame:
        """Fire all timers due before `until`, for example when the feed ends.

        Return all alerts due before that day, excluding withdrawn ones.
        """
        timers = self.timers.read()
        is_due = F.col("due_at") < start_of_day(until)
        self.alerts.upsert(timers.filter(is_due).withColumn("withdrawn", F.lit(False)))
        self.timers.replace(timers.filter(~is_due))
        self.timers.sweep()
        return self.alerts.read().filter(is_due & ~F.col("withdrawn")).drop("withdrawn")

    def _apply(self, batch_df: DataFrame, batch_name: str) -> bool:
        alerts = self.alerts
        timers = self.timers
        versions = self.versions
        if timers.has(batch_name):
            return False
        batch_df, metrics = materialize_with_metrics(
            batch_df,
            clock=F.max("received_at").cast("string"),
            ranges=F.collect_set(order_range_partitioning().value.cast("string")),
        )
        versions.append(self._dated(changes_to_versions(batch_df)), batch_name)
        versions.compact()
        affected_ids = batch_df.select("order_id").distinct()
        pending_timers = timers.read()
        history = versions.read(metrics["ranges"]).join(
            affected_ids, "order_id", "left_semi"
        )
        intervals = self._stays(history).unionByName(
            pending_timers.join(affected_ids, "order_id", "left_anti")
        )
        existing_alerts = intervals.limit(0)
        if alerts.exists():
            valid_alerts = alerts.read(metrics["ranges"]).filter(~F.col("withdrawn"))
            existing_alerts = valid_alerts.join(affected_ids, "order_id", "left_semi")

        def nest_details(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(
                *ALERT_KEY, F.struct(*ALERT_DETAIL_COLUMNS).alias(struct_name)
            )

        current_df = nest_details(intervals, "now")
        previous_df = nest_details(existing_alerts, "was")
        joined_df = materialize(current_df.join(previous_df, ALERT_KEY, "full"))
        # A batch of only duplicates has an old max arrival time, so existing alerts must stay raised.
        is_past_due = F.col("now.due_at") < F.lit(metrics["clock"]).cast(
            "timestamp_ntz"
        )
        is_alert = all_not_null("was") | is_past_due.eqNullSafe(True)
        alert_updates = joined_df.filter(
            is_alert & ~F.col("now").eqNullSafe(F.col("was"))
        ).withColumns(
            {"last": F.coalesce("now", "was"), "withdrawn": ~all_not_null("now")}
        )
        # Write the alerts first: a retry can recompute them only while the timers are unchanged.
        alerts.upsert(
            alert_updates.select(*ALERT_KEY, "last.*", "withdrawn"), batch_name
        )
        timers.replace(
            joined_df.filter(~is_alert).select(*ALERT_KEY, "now.*"), batch_name
        )
        timers.sweep()
        return True

    def _dated(self, versions: DataFrame) -> DataFrame:
        snapshot_start = start_of_day(self.snapshot_day)
        entered_at = F.coalesce("changed_at", snapshot_start).alias("entered_at")
        status = F.when(~F.col("deleted"), F.col("status")).alias("status")
        timestamped_df = versions.select(
            "order_id", entered_at, "change_id", status, "rep_id"
        )
        return timestamped_df.filter(F.col("entered_at") >= snapshot_start)

    def _stays(self, versions: DataFrame) -> DataFrame:
        deduplicated_df = materialize(
            get_latest_per_group(versions, ALERT_KEY, ["change_id"])
        )
        with_adjacent_value = partial(
            carry_over, keys=["order_id"], order=["entered_at"], like=deduplicated_df
        )
        lagged_df = with_adjacent_value(
            deduplicated_df, value=F.struct("status"), name="before"
        )
        transitions = lagged_df.filter(~F.col("before").eqNullSafe(F.struct("status")))
        intervals = with_adjacent_value(
            transitions, value=F.col("entered_at"), name="left_at", backward=True
        )
        return self._overlong(intervals)

    def _overlong(self, intervals: DataFrame) -> DataFrame:
        with_due_at = intervals.withColumn(
            "due_at", F.col("entered_at") + F.lit(self.patience)
        )
        is_alert_candidate = ~all_not_null("left_at") | (
            F.col("left_at") > F.col("due_at")
        )
        return with_due_at.filter(self._is_open() & is_alert_candidate).select(
            *ALERT_KEY, *ALERT_DETAIL_COLUMNS
        )

    def _is_open(self) -> Column:
        return F.col("status").isin(*self.open_statuses)


def live_overstay_alerts(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    until: date = date(2025, 11, 1),
    patience: timedelta = MAX_STATUS_DURATION,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    snapshot_day: date = SNAPSHOT_DAY,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream order changes into a table of alerts on orders stuck in one open status.

    A status that lasts longer than `patience` raises an alert even if the order never changes again.
    Changes can close, correct or withdraw an alert however late they arrive, and timestamp ties go
    to the highest change id. Snapshot orders enter their status at the start of `snapshot_day`, and
    earlier changes are ignored. When the feed ends, alerts due before `until` are raised and returned.
    """
    changes, headers = read_tables(spark, data, "order_changes", "order_headers")
    folder = resolve_output_folder(spark, out, "live_overstay_alerts")
    monitor = StaleOrderMonitor(spark, folder, patience, open_statuses, snapshot_day)
    replay_tables(
        [changes], folder, partial(monitor.start, headers=headers), deliveries
    )
    return monitor.settle(until)
