"""Ingestion of external files into typed tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null
from orderloom.functions.money import money_as_double
from orderloom.functions.records import parse_csv_record, parse_json_record
from orderloom.functions.text import blank_as_null
from orderloom.sources.formats import FILE_FORMATS, export_table, load_table
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
)

# Fields of a reseller order record, in CSV column order.
ORDER_FIELDS = ("order_ref", "buyer", "order_date", "total")
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TOTAL_PATTERN = r"\A-?[0-9]{1,13}([.][0-9]{1,2})?\z"


def parse_orders(inbox: DataFrame) -> DataFrame:
    """Parse raw records into typed order fields, or set a rejection `reason` if they are invalid."""
    payload = F.col("payload")
    file_format = F.col("file_format")
    record = F.when(file_format == "csv", parse_csv_record(payload, ORDER_FIELDS)).when(
        file_format == "json", parse_json_record(payload, ORDER_FIELDS)
    )
    raw_fields = {name: blank_as_null(F.col("record")[name]) for name in ORDER_FIELDS}

    def cast_if_valid(name: str, pattern: str, data_type: str) -> Column:
        return F.when(
            raw_fields[name].rlike(pattern), raw_fields[name].try_cast(data_type)
        )

    rejection_reason = (
        F.when(~all_not_null("record"), "malformed")
        .when(~all_not_null("order_ref"), "no_ref")
        .when(~all_not_null("order_date"), "bad_date")
        .when(~all_not_null("total"), "bad_total")
    )
    return (
        inbox.withColumn("record", record)
        .withColumns(
            {
                **raw_fields,
                "order_date": cast_if_valid("order_date", DATE_PATTERN, "date"),
                "total": cast_if_valid("total", TOTAL_PATTERN, "decimal(15,2)"),
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumns(
            {
                name: F.when(~all_not_null("reason"), F.col(name))
                for name in ORDER_FIELDS
            }
        )
        .drop("record")
    )


def order_file_intake(
    spark: SparkSession, data: DataSource, *, out: str | None = None
) -> DataFrame:
    """Ingest resellers' CSV and JSON order records and return the status of each.

    Invalid records are quarantined with their file, line, payload and reason: 'malformed',
    'no_ref', 'bad_date' or 'bad_total'. Valid records are deduplicated by `order_ref`: the latest to
    arrive is 'accepted' and upserted into the orders table, and the others are 'superseded'.

    Only records missing from the log are parsed. The log is written last and the other two writes
    are idempotent, so rerunning after a failure neither loses nor duplicates records.
    """
    inbox = read_table(spark, data, "order_inbox")
    folder = resolve_output_folder(spark, out, "order_file_intake")
    orders = StoredTable(spark, f"{folder}/orders", key=["order_ref"])
    quarantine = StoredTable(spark, f"{folder}/quarantine", key=["record_id"])
    log = StoredTable(spark, f"{folder}/log")

    new_records = (
        inbox.join(log.read(), "record_id", "left_anti") if log.exists() else inbox
    )
    parsed = materialize(parse_orders(new_records))
    valid_records = parsed.filter(~all_not_null("reason")).select(
        *ORDER_FIELDS, "received_at", "record_id"
    )
    orders.upsert(
        orders.newer(valid_records, ["received_at", "record_id"]).drop("replaced")
    )
    quarantine.upsert(parsed.filter(all_not_null("reason")).drop(*ORDER_FIELDS))
    log.append(parsed.select("record_id", "reason", *ORDER_FIELDS))

    accepted = orders.read().select("record_id", F.lit("accepted").alias("standing"))
    status = F.coalesce("reason", "standing", F.lit("superseded")).alias("verdict")
    logged_records = log.read().join(accepted, "record_id", "left")
    return money_as_double(logged_records.select("record_id", status, *ORDER_FIELDS))


def typed_table_load(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    table: str = "orders",
    file_formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Export a table in each file format and read each export back with its declared schema.

    Writes files for data exchange and returns the reloaded rows, once per `file_format`, so the
    round trip can be checked for data loss. Existing exports are never overwritten.
    """
    source_df = read_table(spark, data, table)
    folder = resolve_output_folder(spark, out, "typed_table_load")

    def export_and_reload(file_format: str) -> DataFrame:
        path = f"{folder}/{table}.{file_format}"
        export_table(source_df, path, file_format)
        reloaded_df = load_table(spark, path, SCHEMAS[table], file_format)
        return reloaded_df.select(F.lit(file_format).alias("file_format"), "*")

    round_trips = [
        partial(export_and_reload, file_format) for file_format in file_formats
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *round_trips))
