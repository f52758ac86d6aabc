"""Incremental refresh of the daily sales table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import money_as_double
from orderloom.plans.facts import get_orders_in_period, build_sales_lines, with_product
from orderloom.sources.batches import split_into_arrival_batches
from orderloom.sources.stored import Partitioning, StoredTable
from orderloom.sources.tables import DataSource, read_tables
from orderloom.sources.workspace import materialize, resolve_output_folder

DAILY_KEY = ["order_date", "category"]


class DailySales:
    """Sales aggregated by order date and category, backed by a journal of processed lines.

    Each batch is appended to the journal, then merged into the affected daily totals. Both tables
    track committed batches, so the next run recovers from a failure between the two steps.
    Both are partitioned by order month, and a batch reads only the partitions for its orders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        by_month = Partitioning("order_month", month_start("order_date"))
        self.journal = StoredTable(spark, f"{folder}/journal", partition=by_month)
        self.daily = StoredTable(spark, f"{folder}/daily_sales", DAILY_KEY, by_month)

    def load(self, lines: DataFrame, batch_id: str) -> None:
        """Load deduplicated sales lines with their category, skipping lines already processed."""
        self._post_latest()
        if not self.journal.has(batch_id):
            self.journal.compact()
            self.journal.append(self._unseen(lines), batch_id)
            self._post_latest()

    def _unseen(self, lines: DataFrame) -> DataFrame:
        """Return new lines, flagged `counted` if their order is already counted in their category."""
        lines = lines.select("order_id", "line_no", *DAILY_KEY, "quantity", "net")
        if not self.journal.exists():
            return lines.withColumn("counted", F.lit(False))
        lines = materialize(lines)
        # Filter the journal to this batch's orders right after the scan to limit downstream work.
        existing_lines = materialize(
            self.journal.beside(lines).join(lines, "order_id", "left_semi")
        )
        join_key = F.struct("order_id", "category").alias("cell")
        counted_keys = existing_lines.select(
            join_key, F.lit(True).alias("counted")
        ).distinct()
        return (
            lines.join(existing_lines, ["order_id", "line_no"], "left_anti")
            .select("*", join_key)
            .join(counted_keys, "cell", "left")
            .drop("cell")
            .fillna(False, "counted")
        )

    def _post_latest(self) -> None:
        batch_id = self.journal.last_batch()
        if not batch_id or self.daily.has(batch_id):
            return
        new_order_id = F.when(~F.col("counted"), F.col("order_id"))
        increments = (
            self.journal.written_by(batch_id)
            .groupBy(DAILY_KEY)
            .agg(
                F.count("*").alias("lines"),
                F.count_distinct(new_order_id).alias("orders"),
                F.sum("quantity").alias("units"),
                F.sum("net").alias("net"),
            )
        )
        self.daily.accumulate(increments, batch_id)


def daily_sales_refresh(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    batch_cuts: Sequence[date] = (date(2025, 6, 1), date(2025, 7, 1)),
) -> DataFrame:
    """Incrementally update the stored daily sales per category with the lines posted so far.

    Lines are loaded in batches by posting date. A late-arriving line restates only its own order
    date, however old. The result always matches a full load of the same lines, and a rerun with
    the same `out` resumes after the last committed batch.
    """
    lines, headers, products = read_tables(
        spark, data, "order_lines", "order_headers", "products"
    )
    daily_sales = DailySales(
        spark, resolve_output_folder(spark, out, "daily_sales_refresh")
    )
    batches = split_into_arrival_batches(
        lines, ["order_id", "line_no"], "posted_on", batch_cuts
    )
    for batch_id, batch_lines in (batches or {"empty": lines}).items():
        sales_lines = build_sales_lines(batch_lines, get_orders_in_period(headers))
        daily_sales.load(with_product(sales_lines, products, "category"), batch_id)
    return money_as_double(daily_sales.daily.read())
