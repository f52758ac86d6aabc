"""Buffer rows until all events that could affect their result have arrived.

A stream-stream join would pair each row with every row of the same key and time range in a single
task, so one hot account could stall it. Instead, recent rows are buffered in a stored table and
evaluated by a regular batch plan once their context is complete.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import in_half_open_range
from orderloom.plans.rules import MAX_DELAY
from orderloom.sources.stored import StoredTable
from orderloom.streaming.feeds import is_on_time, start_stream


@dataclass(frozen=True)
class EventTimeBuffer:
    """Evaluates each on-time row of the input feeds once, using nearby rows in event time as context.

    `decide(due_df, context_df)` receives the deduplicated rows that are ready for evaluation, and
    the rows from `look_back` before them to `look_ahead` after them, which may contain duplicates.
    Its output is appended to the `results` table. Every feed needs `happened_at` and `received_at`.

    A feed with no new rows may be idle or lagging, so by default the others wait for it. With
    `max_lag`, it is assumed to be at most that far behind the fastest feed, so evaluation continues
    and the buffer stays small. If it does lag further, its rows are recorded in `overdue`.
    """

    spark: SparkSession
    folder: str
    decide: Callable[[DataFrame, DataFrame], DataFrame]
    feeds: int = 1
    look_back: timedelta = timedelta(0)
    look_ahead: timedelta = timedelta(0)
    max_delay: timedelta = MAX_DELAY
    max_lag: timedelta | None = None

    @property
    def results(self) -> StoredTable:
        """The results finalized so far."""
        return StoredTable(self.spark, f"{self.folder}/results")

    @property
    def waiting(self) -> StoredTable:
        """The buffer of recent rows. Periodic compaction evicts those no longer needed."""
        return StoredTable(self.spark, f"{self.folder}/waiting")

    @property
    def overdue(self) -> StoredTable:
        """New or redelivered rows that arrived after the results they affect were finalized.

        Populated only when `max_lag` is set.
        """
        return StoredTable(self.spark, f"{self.folder}/overdue")

    def start(
        self, *feeds: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start consuming the feeds. Progress is limited by the slowest feed, or by `max_lag`."""
        tagged_feeds = [
            feed.withColumn("feed", F.lit(index))
            for index, feed in zip(range(self.feeds), feeds, strict=True)
        ]
        merged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_feeds
        )
        on_time_df = merged_df.filter(is_on_time("happened_at", self.max_delay))
        return [
            start_stream(
                on_time_df, f"{self.folder}/checkpoint", self._admit, every=every
            )
        ]

    def outcome(self) -> DataFrame:
        """Return `results` plus provisional results for pending rows, as if the feeds ended now.

        The latter overwrite the separate `provisional` table, so the feeds can resume afterwards.
        """
        buffered_df = self.waiting.read()
        provisional = StoredTable(self.spark, f"{self.folder}/provisional")
        provisional.replace(
            self._decided(buffered_df, self._complete_until(buffered_df), None)
        )
        result_dfs = [
            table.read() for table in (self.results, provisional) if table.exists()
        ]
        return reduce(DataFrame.union, result_dfs)

    def _admit(self, batch_df: DataFrame, batch_name: str) -> bool:
        is_new_batch = self.waiting.append(
            batch_df.withColumn("batch", F.lit(batch_name)), batch_name
        )
        buffered_df = self.waiting.read()
        until = self._complete_until(buffered_df)
        if until:
            since = self._complete_until(
                buffered_df.filter(F.col("batch") != batch_name)
            )
            self.results.append(self._decided(buffered_df, since, until), batch_name)
            if self.max_lag is not None:
                is_overdue = (
                    F.col("happened_at") < str(since + self.look_ahead)
                    if since
                    else False
                )
                self.overdue.append(
                    buffered_df.filter((F.col("batch") == batch_name) & is_overdue),
                    batch_name,
                )
            self.waiting.compact(
                keep=in_half_open_range("happened_at", until - self.look_back, None)
            )
        return is_new_batch

    def _decided(
        self, buffered_df: DataFrame, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        due_df = (
            buffered_df.filter(in_half_open_range("happened_at", since, until))
            .drop("batch")
            .distinct()
        )
        context_df = buffered_df.filter(
            in_half_open_range("happened_at", since and since - self.look_back, None)
        )
        return self.decide(due_df, context_df)

    def _complete_until(self, buffered_df: DataFrame) -> datetime | None:
        """Return the event time before which rows have complete context, or None if not yet known.

        The row that determines this watermark is too recent to be evicted, so the watermark can
        always be recomputed from `waiting`.
        """
        latest_arrivals = [
            ts
            for _, ts in buffered_df.groupBy("feed").agg(F.max("received_at")).collect()
        ]
        cutoffs = [min(latest_arrivals)] if len(latest_arrivals) == self.feeds else []
        if latest_arrivals and self.max_lag is not None:
            cutoffs.append(max(latest_arrivals) - self.max_lag)
        return max(cutoffs) - self.max_delay - self.look_ahead if cutoffs else None
