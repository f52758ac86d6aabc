"""Tests for persisted batch job output, including reruns and failure recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.catalog import get_reference_sql
from orderloom.plans.finance.quotas import commission_run
from orderloom.plans.orderbook.book import (
    IDS_PER_RANGE,
    get_current_orders,
    merge_changes,
    order_book_merge,
    get_or_create_order_book,
)
from orderloom.plans.outreach.leads import call_list_publish
from orderloom.plans.warehouse.daily_sales import daily_sales_refresh
from orderloom.plans.warehouse.marts import (
    customer_profile,
    monthly_report_publish,
    sales_fact_build,
)
from orderloom.plans.warehouse.retention import PURGED_TABLES, retention_purge
from orderloom.sources.stored import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import load_dataframes, stopped_before_filing


def list_partition_files(folder: Path) -> dict[str, set[str]]:
    return {
        part.name: {file.name for file in part.iterdir()} for part in folder.glob("*=*")
    }


def test_sales_fact_rebuilds_all_month_partitions_and_quarantines_orphans(
    spark, odd, tmp_path
):
    tables = load_dataframes(spark, odd)
    five_years_earlier = F.col("ordered_at") - F.expr("INTERVAL 5 YEARS")
    backdated_headers = tables["order_headers"].withColumn(
        "ordered_at", five_years_earlier
    )
    sales_fact_build(
        spark, {**tables, "order_headers": backdated_headers}, out=str(tmp_path)
    )
    rebuilt = sales_fact_build(spark, odd, out=str(tmp_path))
    assert_matches_sql(rebuilt, get_reference_sql(sales_fact_build), odd)
    assert "order_month=2025-06-01" in {
        Path(file).parent.name for file in rebuilt.inputFiles()
    }
    quarantine = StoredTable(spark, f"{tmp_path}/sales_fact_build/quarantine").read()
    orphans_sql = (
        "SELECT DISTINCT * FROM order_lines ANTI JOIN order_headers USING (order_id)"
    )
    assert assert_matches_sql(quarantine, orphans_sql, odd) > 0


def test_rerun_does_not_rewrite_closed_months(spark, odd, tmp_path):
    folder = tmp_path / "monthly_report_publish/monthly_report"
    monthly_report_publish(spark, odd, out=str(tmp_path))
    before = list_partition_files(folder)
    rerun_result = monthly_report_publish(spark, odd, out=str(tmp_path))
    rewritten = {
        name
        for name, files in list_partition_files(folder).items()
        if files != before[name]
    }
    assert rewritten == {"month=2025-05-01", "month=2025-06-01"}
    assert_matches_sql(rerun_result, get_reference_sql(monthly_report_publish), odd)


def test_advancing_close_date_fully_recomputes_newly_closed_month(spark, odd, tmp_path):
    def publish(posted_by: str, closed_on: date, out: str | None = str(tmp_path)):
        tables = load_dataframes(spark, odd)
        tables["order_lines"] = tables["order_lines"].filter(
            F.col("posted_on") <= posted_by
        )
        return monthly_report_publish(
            spark, tables, out=out, closed_on=closed_on
        ).collect()

    may, june = date(2025, 5, 1), date(2025, 6, 10)
    closed_rows = [
        row for row in publish("2025-05-20", date(2025, 5, 10)) if row.month < may
    ]
    recomputed_rows = [
        row for row in publish("2025-12-31", june, out=None) if row.month >= may
    ]
    assert_same_rows(publish("2025-12-31", june), closed_rows + recomputed_rows)
    with pytest.raises(ValueError, match="cannot be reopened"):
        publish("2025-12-31", date(2025, 5, 10))


def test_empty_call_list_overwrites_only_its_date_partition(spark, odd, tmp_path):
    out = str(tmp_path)
    tables = load_dataframes(spark, odd)
    earlier_count = call_list_publish(
        spark, tables, out=out, as_of=date(2025, 6, 1)
    ).count()
    assert call_list_publish(spark, tables, out=out).count() > 0
    call_list_publish(spark, {**tables, "reps": tables["reps"].limit(0)}, out=out)
    call_lists = spark.read.parquet(f"{out}/call_list_publish/call_lists")
    assert call_lists.groupBy("list_date").count().collect() == [
        (date(2025, 6, 1), earlier_count)
    ]


def test_rerun_overwrites_customer_profiles(spark, odd, tmp_path):
    customer_profile(spark, odd, out=str(tmp_path), as_of=date(2025, 1, 1))
    customer_profile(spark, odd, out=str(tmp_path))
    profiles = StoredTable(spark, f"{tmp_path}/customer_profile/profiles").read()
    assert_matches_sql(profiles, get_reference_sql(customer_profile), odd)


def test_order_book_merge_recovers_from_failure_and_is_idempotent(spark, odd, tmp_path):
    out = str(tmp_path)
    tables = load_dataframes(spark, odd)
    book = get_or_create_order_book(
        tables["order_headers"], f"{out}/order_book_merge/book"
    )
    with stopped_before_filing("book/receipts/0000000002"):
        order_book_merge(spark, odd, out=out)
    committed_changes = tables["order_changes"].filter(
        F.col("received_at") < "2025-09-01"
    )
    expected = order_book_merge(spark, {**tables, "order_changes": committed_changes})
    assert_same_rows(
        get_current_orders(book).drop("total").collect(),
        expected.drop("total").collect(),
    )

    assert_matches_sql(
        order_book_merge(spark, odd, out=out), get_reference_sql(order_book_merge), odd
    )
    assert len(book.batches()) == 4
    merge_changes(book, committed_changes, "august once more")
    assert book.written_by("august once more").count() == 0


def test_merge_applies_different_extracts_of_equal_size(spark, odd, tmp_path):
    def merge_extract(min_id: int, max_id: int, out: str | None):
        tables = load_dataframes(spark, odd)
        extract = (
            tables["order_changes"]
            .filter(F.col("change_id").between(min_id, max_id))
            .distinct()
        )
        return order_book_merge(
            spark, {**tables, "order_changes": extract}, out=out, batch_cuts=()
        )

    merge_extract(1, 100, str(tmp_path))
    assert_same_rows(
        merge_extract(101, 200, str(tmp_path)).collect(),
        merge_extract(1, 200, None).collect(),
    )


def test_single_order_merge_reads_and_writes_only_its_partition(spark, odd, tmp_path):
    scaled_id = F.col("order_id") * (IDS_PER_RANGE // 100)
    tables = load_dataframes(spark, odd)
    book = get_or_create_order_book(
        tables["order_headers"].withColumn("order_id", scaled_id), str(tmp_path)
    )
    # Corrupt the other partitions so that any attempt to read them fails.
    other_partition_files = list(tmp_path.glob("data/*/id_range=[1-9]/*.parquet"))
    for file in other_partition_files:
        file.write_text("not to be read")
    change = (
        tables["order_changes"].filter("order_id = 1").withColumn("order_id", scaled_id)
    )
    merge_changes(book, change, "one order")
    (written_file,) = book.written_by("one order").inputFiles()
    assert len(other_partition_files) == 3 and "/id_range=0/" in written_file


def test_commission_months_are_committed_once_across_failures_and_reruns(
    spark, odd, tmp_path
):
    out = str(tmp_path)
    ledger = StoredTable(spark, f"{tmp_path}/commission_run/ledger-2025")
    commission_run(spark, odd, out=out, as_of=date(2025, 3, 30))
    closed_month_files = ledger.read().inputFiles()
    assert ledger.batches() == ["2025-01-01", "2025-02-01"]
    with stopped_before_filing("receipts/0000000004"):
        commission_run(spark, odd, out=out)
    for _ in range(2):
        assert_matches_sql(
            commission_run(spark, odd, out=out), get_reference_sql(commission_run), odd
        )
    assert set(closed_month_files) < set(ledger.read().inputFiles())


def test_retention_purge_resumes_logs_erasures_and_is_idempotent(
    spark, small, tmp_path
):
    def read_output(run: str, name: str):
        return StoredTable(spark, f"{tmp_path}/{run}/retention_purge/{name}").read()

    tables = load_dataframes(spark, small)
    with stopped_before_filing("shop_events/receipts"):
        retention_purge(spark, tables, out=f"{tmp_path}/first")
    result = retention_purge(spark, tables, out=f"{tmp_path}/first")
    purged_tables = {name: read_output("first", name) for name in PURGED_TABLES}
    for name, _, erased_count in read_output("first", "erasures").collect():
        assert purged_tables[name].dtypes == tables[name].dtypes
        assert tables[name].exceptAll(purged_tables[name]).count() == erased_count
    assert (
        read_output("first", "erased_accounts").count()
        == result.filter("erased").count()
        > 0
    )

    rerun_result = retention_purge(
        spark, tables | purged_tables, out=f"{tmp_path}/second"
    )
    assert_same_rows(rerun_result.collect(), result.collect())
    assert {row.rows for row in read_output("second", "erasures").collect()} == {0}


def test_daily_sales_refresh_resumes_and_restates_only_affected_days(
    spark, odd, tmp_path
):
    out = str(tmp_path)
    tables = load_dataframes(spark, odd)
    daily_sales = StoredTable(spark, f"{out}/daily_sales_refresh/daily_sales")
    is_late_line = (F.col("order_id") == 1) & (F.col("line_no") == 7)
    initial_tables = {
        **tables,
        "order_lines": tables["order_lines"].filter(~is_late_line),
    }
    with stopped_before_filing("daily_sales/receipts/0000000001"):
        daily_sales_refresh(spark, initial_tables, out=out)
    daily_sales_refresh(spark, initial_tables, out=out)
    assert len(daily_sales.batches()) == 3

    for _ in range(2):
        result = daily_sales_refresh(spark, odd, out=out)
        assert_matches_sql(result, get_reference_sql(daily_sales_refresh), odd)
    (restatement,) = daily_sales.batches()[3:]
    assert daily_sales.written_by(restatement).count() == 1
