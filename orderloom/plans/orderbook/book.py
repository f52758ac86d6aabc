"""The stored order book, maintained from the order system's change data capture (CDC) feed.

Changes can be late, out of order or duplicated. Each stored order therefore records the version of
its last change, and deleted orders are kept as tombstones, so that a stale change can neither
overwrite a newer one nor restore a deleted order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide
from orderloom.functions.money import money_as_double
from orderloom.sources.batches import split_into_arrival_batches
from orderloom.sources.stored import Partitioning, StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import resolve_output_folder

ORDER_COLUMNS = (
    "order_id",
    "account_id",
    "rep_id",
    "channel",
    "ordered_at",
    "status",
    "total",
)

# Both are null for snapshot rows, so any change takes precedence over the snapshot.
VERSION_COLUMNS = ("changed_at", "change_id")

# Most changes affect recent orders, so the book is partitioned by id range. Ranges are taken modulo
# NUM_RANGES, which bounds the partition count regardless of the id distribution.
IDS_PER_RANGE = 1 << 20
NUM_RANGES = 1024


def snapshot_to_versions(headers: DataFrame) -> DataFrame:
    """Convert snapshot orders to the schema returned by `changes_to_versions`."""
    return headers.select(
        *ORDER_COLUMNS,
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change to a version row holding the full order state after that change."""
    return changes.select(
        *ORDER_COLUMNS, (F.col("op") == "D").alias("deleted"), *VERSION_COLUMNS
    )


def is_open(open_statuses: Sequence[str]) -> Column:
    """Return whether an order version is not deleted and has an open status."""
    return ~F.col("deleted") & F.col("status").isin(*open_statuses)


def order_range_partitioning() -> Partitioning:
    """Return the id range partitioning for tables that are updated by order id."""
    return Partitioning(
        "id_range", F.pmod(integer_divide("order_id", IDS_PER_RANGE), F.lit(NUM_RANGES))
    )


def get_or_create_order_book(headers: DataFrame, path: str) -> StoredTable:
    """Return the order book at `path`, initializing it from the snapshot on first use."""
    book = StoredTable(
        headers.sparkSession, path, ["order_id"], order_range_partitioning()
    )
    book.replace(snapshot_to_versions(headers), "snapshot")
    return book


def merge_changes(book: StoredTable, changes: DataFrame, batch_id: str) -> None:
    """Apply a batch of inserts, updates and deletes, writing only the changed orders."""
    if not book.has(batch_id):
        book.upsert(
            book.newer(changes_to_versions(changes), VERSION_COLUMNS).drop("replaced"),
            batch_id,
        )


def get_current_orders(book: StoredTable) -> DataFrame:
    """Return the orders that are not deleted, each with the id of its last change."""
    current_orders = book.read().filter(~F.col("deleted"))
    return current_orders.select(
        *ORDER_COLUMNS, F.col("change_id").alias("last_change_id")
    )


def order_book_merge(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    batch_cuts: Sequence[date] = (date(2025, 9, 1), date(2025, 10, 1)),
) -> DataFrame:
    """Merge the change feed into the stored order book and return the current orders.

    Changes are applied in batches by arrival time. The latest `changed_at` wins for each order, with
    ties broken by the higher `change_id`. A rerun with the same `out` resumes after the last
    completed batch. Batch boundaries do not affect the result.
    """
    headers, changes = read_tables(spark, data, "order_headers", "order_changes")
    book = get_or_create_order_book(
        headers, f"{resolve_output_folder(spark, out, 'order_book_merge')}/book"
    )
    batches = split_into_arrival_batches(
        changes, ["change_id"], "received_at", batch_cuts
    )
    for batch_id, batch_changes in batches.items():
        merge_changes(book, batch_changes, batch_id)
    return money_as_double(get_current_orders(book))
