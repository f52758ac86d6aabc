"""Open-order totals per seller, updated incrementally from the order system's change feed."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.columns import sum_or_zero
from orderloom.functions.money import money_as_double
from orderloom.plans.orderbook.book import (
    VERSION_COLUMNS,
    changes_to_versions,
    is_open,
    get_or_create_order_book,
)
from orderloom.plans.rules import OPEN_STATUSES
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder
from orderloom.streaming.feeds import start_stream
from orderloom.streaming.replay import DELIVERIES, replay_tables


def start_open_orders(
    changes: DataFrame,
    headers: DataFrame,
    folder: str,
    *,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Maintain the order `book` and per-seller `totals` tables, initialized from the snapshot.

    Changes can arrive weeks late, so a watermark cannot bound the state; it is kept in the stored
    order book instead. Each applied change adds its version to the totals and subtracts the version
    it replaces.
    """
    book = get_or_create_order_book(headers, f"{folder}/book")
    totals = StoredTable(headers.sparkSession, f"{folder}/totals")

    def build_deltas(versions: DataFrame, sign: int) -> DataFrame:
        return versions.filter(is_open(open_statuses)).select(
            "rep_id",
            F.lit(sign).alias("open_orders"),
            (F.col("total") * sign).alias("booked"),
        )

    def apply_changes(batch_df: DataFrame, batch_name: str) -> bool:
        updates = materialize(book.newer(batch_df, VERSION_COLUMNS))
        deltas = build_deltas(updates, 1).union(
            build_deltas(updates.select("replaced.*"), -1)
        )
        # Write the totals first: a retry can recompute them only while the book is unchanged.
        totals.replace(_aggregate_by_seller(totals.read().union(deltas)), batch_name)
        return book.upsert(updates.drop("replaced"), batch_name)

    totals.replace(_aggregate_by_seller(build_deltas(book.read(), 1)), "snapshot")
    return [
        start_stream(
            changes_to_versions(changes),
            f"{folder}/checkpoint",
            apply_changes,
            every=every,
        )
    ]


def live_open_orders(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Stream order changes into a table of open-order count and value per seller.

    Closing, reassigning or deleting an order subtracts it from the seller's totals. Changes are
    never dropped as late, and duplicate or stale ones have no effect. Sellers with no open orders
    are omitted.
    """
    changes, headers = read_tables(spark, data, "order_changes", "order_headers")
    folder = resolve_output_folder(spark, out, "live_open_orders")
    start_queries = partial(
        start_open_orders, headers=headers, folder=folder, open_statuses=open_statuses
    )
    replay_tables([changes], folder, start_queries, deliveries)
    return money_as_double(StoredTable(spark, f"{folder}/totals").read())


def _aggregate_by_seller(df: DataFrame) -> DataFrame:
    sums = [sum_or_zero(name).alias(name) for name in ("open_orders", "booked")]
    return df.groupBy("rep_id").agg(*sums).filter(F.col("open_orders") > 0)
