"""Shared streaming utilities: late-data filtering and exactly-once micro-batch writes."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import to_instant
from orderloom.session import is_local, overridden, shuffle_partitions
from orderloom.sources import files
from orderloom.sources.workspace import scratch_scope

# Spark drops rows that fall exactly on the watermark, so add a small margin to the watermark delay.
WATERMARK_SLACK = timedelta(seconds=1)

# On a local file system, Spark's default checkpoint manager spawns several processes per rename.
CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def is_on_time(time_col: str, max_delay: timedelta) -> Column:
    """Return whether a row arrived no earlier than `time_col` and at most `max_delay` after it.

    The check depends only on the row itself. Relying on the watermark instead would make results
    depend on micro-batch boundaries.
    """
    delay = F.col("received_at") - F.col(time_col)
    return delay.between(F.lit(timedelta(0)), F.lit(max_delay))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def get_on_time_events(
    events: DataFrame, max_delay: timedelta, *columns: str
) -> DataFrame:
    """Select `columns` from the on-time shop events, deduplicated and watermarked on `instant`."""
    return (
        events.filter(is_on_time("event_time", max_delay))
        .select("event_id", to_instant("event_time").alias("instant"), *columns)
        .withWatermark("instant", format_duration(max_delay + WATERMARK_SLACK))
        .dropDuplicatesWithinWatermark(["event_id"])
    )


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], bool],
    *,
    mode: str = "append",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` with a retry-stable batch name.

    `write_batch` returns False if it skipped reading the rows because an earlier attempt wrote them.
    `every` is the trigger interval. If omitted, the query processes the available data and stops,
    which suits a scheduled run. In both cases it resumes from its checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            if not write_batch(batch_df, f"batch-{batch_id}"):
                # Spark commits a batch's state only when its rows are consumed.
                batch_df.write.save(format="noop", mode="append")

    trigger = (
        {"processingTime": format_duration(every)} if every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with overridden(
        stream_df.sparkSession,
        _build_stream_settings(stream_df.sparkSession, mode, checkpoint),
    ):
        return writer.start()


def _build_stream_settings(
    spark: SparkSession, mode: str, checkpoint: str
) -> dict[str, str]:
    settings = {
        # Also merge sessions before the shuffle, so a hot account cannot overload a single task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Update mode emits changes immediately, so no-data micro-batches would produce no output.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(mode != "update"),
    }
    if is_local(spark):
        # Each partition commits state after every batch, so more than one per core is pure overhead.
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        if files.qualify_path(spark, checkpoint).startswith("file:"):
            settings |= CHECKPOINT_MANAGER_SETTINGS
    return settings
