"""Data retention: erase the personal data (PII) of long-inactive customers."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null
from orderloom.functions.dates import start_of_day, year_before
from orderloom.plans.rules import AS_OF, OPEN_STATUSES
from orderloom.sources.stored import StoredTable, swept
from orderloom.sources.tables import DataSource, read_table
from orderloom.sources.workspace import materialize, resolve_output_folder

PURGED_TABLES = ("accounts", "contact_attempts", "shop_events", "order_lines")
ERASED_NAME = "erased"
# Contact attempt outcomes that indicate continued interest.
INTERESTED_OUTCOMES = ("accepted", "callback")

Tables = Mapping[str, DataFrame]


def find_expired_accounts(
    tables: Tables, since: date, open_statuses: Sequence[str]
) -> DataFrame:
    """Return IDs of accounts created before `since` with no open order or activity since then."""
    cutoff = start_of_day(since)
    is_interested = F.col("outcome").isin(*INTERESTED_OUTCOMES)
    filters = {
        "order_headers": F.col("status").isin(*open_statuses)
        | (F.col("ordered_at") >= cutoff),
        "shop_events": F.col("event_time") >= cutoff,
        "contact_attempts": is_interested & (F.col("started_at") >= cutoff),
    }
    active_ids = [
        tables[name].filter(cond).select("account_id") for name, cond in filters.items()
    ]
    candidates = (
        tables["accounts"].filter(F.col("created_on") < since).select("account_id")
    )
    return candidates.join(
        reduce(DataFrame.union, active_ids).distinct(), "account_id", "left_anti"
    )


def retention_purge(
    spark: SparkSession,
    data: DataSource,
    *,
    out: str | None = None,
    as_of: date = AS_OF,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Write copies of the tables without the personal data of customers inactive for a year.

    Erases each expired account's name, email, phone, contact attempts, shop events and order line
    remarks. Sales figures are preserved and the input is not modified. The `erased_accounts` and
    `erasures` tables log the account IDs and the number of rows deleted or changed per table. A
    rerun overwrites all outputs. Returns per-account counts of the data remaining in the copies.

    Superseded and uncommitted copies still contain personal data. Those written by this Spark
    application are deleted, even if the job fails. Those from other applications are only listed
    in a warning, and the purge is not complete until the storage owner has removed them.
    """
    tables = {
        name: read_table(spark, data, name)
        for name in (*PURGED_TABLES, "order_headers")
    }
    since = year_before(as_of) + timedelta(days=1)
    expired_ids = materialize(find_expired_accounts(tables, since, open_statuses))
    affected_orders = tables["order_headers"].join(
        expired_ids, "account_id", "left_semi"
    )
    order_ids = materialize(affected_orders.select("order_id"))
    outputs = {
        **_apply_erasure(tables, expired_ids, order_ids),
        "erased_accounts": expired_ids,
        "erasures": _count_erasures(tables, expired_ids, order_ids),
    }
    folder = resolve_output_folder(spark, out, "retention_purge")
    targets = {name: StoredTable(spark, f"{folder}/{name}") for name in outputs}
    with swept(*targets.values()):
        for name, df in outputs.items():
            targets[name].replace(df)
    return _summarise_tables(
        tables | {name: target.read() for name, target in targets.items()}
    )


def _apply_erasure(
    tables: Tables, expired_ids: DataFrame, order_ids: DataFrame
) -> dict[str, DataFrame]:
    def mask_if_erased(name: str, replacement: str | None = None) -> Column:
        return F.when(F.col("erased"), replacement).otherwise(F.col(name))

    accounts = tables["accounts"]
    lines = tables["order_lines"]
    masked_cols = {name: mask_if_erased(name) for name in ("email", "phone")}
    masked_cols["account_name"] = mask_if_erased("account_name", ERASED_NAME)
    # Most lines have no remark, so they bypass the join.
    lines_with_remarks = _flag_erased_rows(
        lines.filter(all_not_null("remark")), order_ids
    )
    purged = {
        "accounts": _flag_erased_rows(accounts, expired_ids).withColumns(masked_cols),
        "contact_attempts": tables["contact_attempts"].join(
            expired_ids, "account_id", "left_anti"
        ),
        "shop_events": tables["shop_events"].join(
            expired_ids, "account_id", "left_anti"
        ),
        "order_lines": lines.filter(~all_not_null("remark")).unionByName(
            lines_with_remarks.withColumn("remark", mask_if_erased("remark")).drop(
                "erased"
            )
        ),
    }
    return {name: df.select(tables[name].columns) for name, df in purged.items()}


def _flag_erased_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    flags = ids.withColumn("erased", F.lit(True))
    return df.join(flags, ids.columns, "left").fillna(False, "erased")


def _count_erasures(
    tables: Tables, expired_ids: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Count the rows that the purge deletes or changes per table, as (table, action, rows)."""

    def count_affected(
        table: str, action: str, ids: DataFrame, has_pii: Column
    ) -> DataFrame:
        affected = tables[table].filter(has_pii).join(ids, ids.columns, "left_semi")
        return affected.agg(F.lit(table), F.lit(action), F.count("*"))

    account_has_pii = (
        (F.col("account_name") != ERASED_NAME)
        | all_not_null("email")
        | all_not_null("phone")
    )
    counts = [
        count_affected("accounts", "changed", expired_ids, account_has_pii),
        count_affected("contact_attempts", "deleted", expired_ids, F.lit(True)),
        count_affected("shop_events", "deleted", expired_ids, F.lit(True)),
        count_affected("order_lines", "changed", order_ids, all_not_null("remark")),
    ]
    return reduce(DataFrame.union, counts).toDF("table", "action", "rows")


def _summarise_tables(tables: Tables) -> DataFrame:
    lines = tables["order_lines"].select(
        "order_id", all_not_null("remark").alias("remarked")
    )
    aggregations = [
        (tables["contact_attempts"], [F.count("*").alias("attempts")]),
        (tables["shop_events"], [F.count("*").alias("events")]),
        (
            lines.join(tables["order_headers"], "order_id"),
            [F.count("*").alias("lines"), F.count_if("remarked").alias("remarks")],
        ),
    ]
    accounts = _flag_erased_rows(tables["accounts"], tables["erased_accounts"])
    summary = accounts.select("account_id", "erased", "account_name", "email", "phone")
    for df, agg_exprs in aggregations:
        summary = summary.join(
            df.groupBy("account_id").agg(*agg_exprs), "account_id", "left"
        )
    return summary.fillna(0)
