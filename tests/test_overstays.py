"""Test stale order alerts per batch: raised on timeout, then closed, corrected and withdrawn."""

from datetime import date, datetime, timedelta

from orderloom.sources.schemas import SCHEMAS
from orderloom.streaming.overstays import StaleOrderMonitor
from orderloom.streaming.replay import deliver_batch, await_queries
from tests.tables import table


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2025, 8, 1) + timedelta(offset)


def expected_alert(
    order: int, entered: int, status: str, rep_id: int, left=None, withdrawn=False
) -> tuple:
    return order, day(entered), status, rep_id, day(entered + 7), day(left), withdrawn


def test_each_batch_writes_only_changed_alerts(spark, tmp_path):
    monitor = StaleOrderMonitor(spark, str(tmp_path))
    input_dir = f"{tmp_path}/inbox"
    sent_batches = []
    snapshot = [(1, "O", 10), (2, "O", 20), (3, "P", 30), (4, "F", 40)]
    headers = table(spark, "order_headers", "order_id status rep_id", *snapshot)

    def run_batch(*changes: tuple) -> list:
        """Restart the stream with (id, order, op, status, rep, changed day, received day) changes."""
        rows = [(*change[:5], day(change[5]), day(change[6])) for change in changes]
        columns = "change_id order_id op status rep_id changed_at received_at"
        deliver_batch(
            table(spark, "order_changes", columns, *rows),
            input_dir,
            str(len(sent_batches)),
        )
        change_stream = spark.readStream.schema(SCHEMAS["order_changes"]).parquet(
            f"{input_dir}/ready/*"
        )
        await_queries(monitor.start(change_stream, headers))
        sent_batches.append(changes)
        return sorted(
            monitor.alerts.written_by(f"batch-{len(sent_batches) - 1}").collect()
        )

    assert run_batch((1, 5, "I", "O", 50, 2, 2), (2, 3, "U", "F", 30, 7, 7)) == []
    assert run_batch((3, 6, "I", "O", 60, 10, 10), (4, 5, "U", "O", 51, 10, 10)) == [
        expected_alert(1, 0, "O", 10),
        expected_alert(2, 0, "O", 20),
        expected_alert(5, 2, "O", 50),
    ]
    assert run_batch(*sent_batches[0]) == []
    closing_update = (5, 1, "U", "F", 10, 11, 12)
    late_delete = (6, 2, "D", "O", 20, 3, 12)
    assert run_batch(closing_update, late_delete, (7, 5, "I", "O", 52, 1, 12)) == [
        expected_alert(1, 0, "O", 10, left=11),
        expected_alert(2, 0, "O", 20, withdrawn=True),
        expected_alert(5, 1, "O", 52),
        expected_alert(5, 2, "O", 50, withdrawn=True),
    ]
    final_alerts = [
        expected_alert(1, 0, "O", 10, left=11),
        expected_alert(5, 1, "O", 52),
        expected_alert(6, 10, "O", 60),
    ]
    assert sorted(monitor.settle(date(2025, 8, 18)).collect()) == [
        row[:6] for row in final_alerts[:2]
    ]
    assert sorted(monitor.settle(date(2025, 8, 19)).collect()) == [
        row[:6] for row in final_alerts
    ]
    assert (
        monitor.timers.read().count() == 0 and monitor.timers.obsolete_folders() == []
    )
