"""Test reseller order ingestion. All payloads are synthetic, and many are intentionally invalid."""

import csv
import json
import re
from datetime import date, datetime

import pyarrow.parquet as pq

from orderloom.plans.warehouse.intake import (
    ORDER_FIELDS,
    order_file_intake,
    parse_orders,
)
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import stopped_before_filing, table


def expected_parse_result(record: dict) -> tuple:
    try:
        if record["file_format"] == "csv":
            ref, buyer, date_str, total = next(
                csv.reader([record["payload"]], strict=True)
            )
        else:
            ref, buyer, date_str, total = map(
                json.loads(record["payload"]).get, ORDER_FIELDS
            )
    except (csv.Error, ValueError, TypeError):
        return "malformed", None, None, None, None
    ref, buyer, date_str, total = [
        (text or "").strip(" ") for text in (ref, buyer, date_str, total)
    ]
    if not ref:
        return "no_ref", None, None, None, None
    try:
        ordered_on = date.fromisoformat(date_str)
    except ValueError:
        return "bad_date", None, None, None, None
    if not re.fullmatch(r"-?[0-9]{1,13}([.][0-9]{1,2})?", total):
        return "bad_total", None, None, None, None
    return "accepted", ref, buyer or None, ordered_on, float(total)


def expected_verdicts(folder: str) -> list[tuple]:
    records = pq.read_table(f"{folder}/order_inbox.parquet").to_pylist()
    verdicts, seen_refs = [], set()
    for record in sorted(
        records, key=lambda r: (r["received_at"], r["record_id"]), reverse=True
    ):
        verdict, ref, *rest = expected_parse_result(record)
        verdict = "superseded" if ref and ref in seen_refs else verdict
        verdicts.append((record["record_id"], verdict, ref, *rest))
        seen_refs.add(ref)
    return verdicts


def test_verdicts_on_typical_records(spark, small):
    assert_same_rows(
        order_file_intake(spark, small).collect(), expected_verdicts(small)
    )


def test_interruptions_and_reruns_do_not_lose_or_duplicate_records(
    spark, odd, tmp_path
):
    output_dir = str(tmp_path)
    expected = expected_verdicts(odd)
    first_batch_df = read_table(spark, odd, "order_inbox").filter(
        "day(received_at) = 2"
    )
    order_file_intake(spark, {"order_inbox": first_batch_df}, out=output_dir)
    with stopped_before_filing("/log/"):
        order_file_intake(spark, odd, out=output_dir)
    for _ in range(2):
        assert_same_rows(
            order_file_intake(spark, odd, out=output_dir).collect(), expected
        )

    quarantine_df = StoredTable(
        spark, f"{output_dir}/order_file_intake/quarantine"
    ).read()
    assert {"file_name", "line_no", "payload"} < set(quarantine_df.columns)
    rejected = [row[:2] for row in expected if row[2] is None]
    assert len({verdict for _, verdict in rejected}) == 4
    assert_same_rows(quarantine_df.select("record_id", "reason").collect(), rejected)


def test_parse_orders_strictly_validates_record_format(spark):
    json_fields = '"order_ref": "A", "order_date": "2025-06-01", "total": "1"'
    cases = [
        ("csv", "A,,2025-06-01,1\r\n", None),
        ("csv", 'A,"' + 'x"",' * 50_000 + '",2025-06-01,1', None),
        ("csv", 'A,b"c,2025-06-01,1', "malformed"),
        ("csv", "A,b\nc,2025-06-01,1", "malformed"),
        ("csv", " ,b,nonsense,nonsense", "no_ref"),
        ("csv", "A,b,0000-01-01,1", "bad_date"),
        ("csv", "A,b,2025-06-01T10,1", "bad_date"),
        ("csv", 'A,b,2025-06-01,"1\n"', "bad_total"),
        ("csv", "A,b,2025-06-01,1.", "bad_total"),
        ("CSV", "A,b,2025-06-01,1", "malformed"),
        (
            "json",
            f' {{{json_fields}, "buyer": null, "extra": [1, {{}}], "_broken": "x"}} ',
            None,
        ),
        ("json", f'{{{json_fields}, "buyer": 7}}', "malformed"),
        ("json", f"[{{{json_fields}}}]", "malformed"),
        ("json", f"{{{json_fields}}}]", "malformed"),
        ("json", f"{{{json_fields}}}".replace('"', "'"), "malformed"),
        ("json", "null", "malformed"),
        ("json", "{}", "no_ref"),
    ]
    rows = [
        (n, file_format, payload, datetime(2025, 6, 1))
        for n, (file_format, payload, _) in enumerate(cases)
    ]
    inbox_df = table(
        spark, "order_inbox", "record_id file_format payload received_at", *rows
    )
    reasons = [
        row.reason for row in parse_orders(inbox_df).orderBy("record_id").collect()
    ]
    assert reasons == [reason for *_, reason in cases]
