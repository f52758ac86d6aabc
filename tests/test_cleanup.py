"""Test file cleanup after superseded versions, interrupted runs and account erasure."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from orderloom.plans.warehouse.retention import PURGED_TABLES, retention_purge
from orderloom.sources.stored import StoredTable
from tests.tables import stopped_before_filing


def count_rows_on_disk(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_later_purge_removes_old_versions_even_if_interrupted(spark, tiny, tmp_path):
    def has_only_current_versions() -> bool:
        table_dirs = [tmp_path / "retention_purge" / name for name in PURGED_TABLES]
        return all(
            count_rows_on_disk(path) == StoredTable(spark, str(path)).read().count()
            for path in table_dirs
        )

    output_dir = str(tmp_path)
    later_date = date(2026, 6, 30)
    initial_erased_count = (
        retention_purge(spark, tiny, out=output_dir).filter("erased").count()
    )
    with stopped_before_filing("shop_events/receipts"):
        retention_purge(spark, tiny, out=output_dir, as_of=later_date)
    assert has_only_current_versions()
    erased_df = retention_purge(spark, tiny, out=output_dir, as_of=later_date).filter(
        "erased"
    )
    assert has_only_current_versions() and erased_df.count() > initial_erased_count
    pii_columns = "account_name email phone attempts events remarks".split()
    assert erased_df.select(pii_columns).distinct().collect() == [
        ("erased", None, None, 0, 0, 0)
    ]
