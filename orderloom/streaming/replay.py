"""Backfill a stream by replaying stored tables in their original arrival order."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.skew import deduplicate_hot_rows
from orderloom.session import shuffle_partitions
from orderloom.sources import files
from orderloom.sources.workspace import materialize_with_metrics

DELIVERIES = 3
POLL = timedelta(milliseconds=20)

# A stream holds state for every row in a batch, so large tables are split into more batches. Batch
# boundaries are chosen from quantiles of the arrival time.
MAX_ROWS_PER_PARTITION = 1_000_000
QUANTILES = 720


def replay_tables(
    tables: Sequence[DataFrame],
    folder: str,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    min_batches: int = DELIVERIES,
) -> None:
    """Replay each table as a stream into the queries from `start_queries(*streams, every=...)`.

    Each table has an id as its first column, and a landing directory that retains delivered rows.
    Undelivered rows of all tables are split at the same arrival times, chosen to divide the first
    table's rows evenly into at least `min_batches` batches. Each batch is delivered in full and
    processed before the next. A later replay into the same folder therefore resumes an interrupted
    run, or adds the rows that have arrived since.
    """
    spark = tables[0].sparkSession
    landing_dirs = [f"{folder}/inbox-{index}" for index in range(len(tables))]
    # Streaming deduplication runs after the shuffle, which heavy duplication in a batch would stall.
    tables = [
        deduplicate_hot_rows(_get_undelivered_rows(*pair))
        for pair in zip(tables, landing_dirs)
    ]
    batch_number_col = _delivery_number(tables[0], min_batches)
    run_id = uuid4().hex
    streams, dirs_by_batch = [], {}
    for table, landing_dir in zip(tables, landing_dirs):
        table.withColumn("turn", batch_number_col).write.parquet(
            f"{landing_dir}/drafts/{run_id}", partitionBy="turn"
        )
        partition_names = [
            name
            for name in files.list_names(spark, f"{landing_dir}/drafts/{run_id}")
            if "=" in name
        ]
        for name in partition_names:
            dirs_by_batch.setdefault(int(name.removeprefix("turn=")), []).append(
                landing_dir
            )
        if not partition_names:
            # Deliver a batch even for an empty feed, so that the stream's output tables are created.
            deliver_batch(table, landing_dir, "empty")
        streams.append(
            spark.readStream.schema(table.schema).parquet(f"{landing_dir}/ready/*")
        )

    queries = start_queries(*streams, every=POLL)
    try:
        for batch_number, target_dirs in sorted(dirs_by_batch.items()) or [(0, [])]:
            for landing_dir in target_dirs:
                staging_path = f"{landing_dir}/drafts/{run_id}/turn={batch_number}"
                files.rename(
                    spark, staging_path, f"{landing_dir}/ready/{run_id}-{batch_number}"
                )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def deliver_batch(df: DataFrame, landing_dir: str, batch_name: str) -> None:
    """Atomically publish rows to `<landing_dir>/ready/<batch_name>`, unless that path exists."""
    spark = df.sparkSession
    ready_path = f"{landing_dir}/ready/{batch_name}"
    if not files.exists(spark, ready_path):
        staging_path = f"{landing_dir}/drafts/{uuid4().hex}"
        df.write.parquet(staging_path)
        files.rename(spark, staging_path, ready_path)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _get_undelivered_rows(table: DataFrame, landing_dir: str) -> DataFrame:
    """Return rows with undelivered ids. Raise if any arrived before the latest delivered row."""
    spark = table.sparkSession
    if not files.list_names(spark, f"{landing_dir}/ready"):
        return table
    delivered_df = spark.read.schema(table.schema).parquet(f"{landing_dir}/ready/*")
    arrival_time = F.col("received_at").cast("string")
    undelivered_df, metrics = materialize_with_metrics(
        table.join(delivered_df, table.columns[0], "left_anti"),
        first=F.min(arrival_time),
    )
    (last_arrival,) = delivered_df.agg(F.max(arrival_time)).first()
    if metrics["first"] and last_arrival and metrics["first"] < last_arrival:
        raise ValueError(
            f"new rows arrived from {metrics['first']} on, but the stream has already passed {last_arrival};"
            " replay all rows into a new folder"
        )
    return undelivered_df


def _delivery_number(table: DataFrame, min_batches: int) -> Column:
    """Return an expression that assigns each row a batch number based on its arrival time."""
    percentages = F.expr(
        f"array({', '.join(f'{step / QUANTILES}D' for step in range(QUANTILES))})"
    )
    quantiles = F.percentile_approx("received_at", percentages, QUANTILES).cast(
        "array<string>"
    )
    row_count, quantile_times = table.agg(F.count("*"), quantiles).first()
    max_batch_rows = MAX_ROWS_PER_PARTITION * shuffle_partitions(table.sparkSession)
    num_batches = max(min_batches, ceil(row_count / max_batch_rows)) if row_count else 0
    boundaries = sorted(
        {quantile_times[QUANTILES * i // num_batches] for i in range(1, num_batches)}
    )
    boundary_times = F.lit(boundaries).cast("array<timestamp_ntz>")
    return F.size(
        F.filter(boundary_times, lambda boundary: boundary <= F.col("received_at"))
    )
