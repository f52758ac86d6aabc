"""Tests for WARC round trips and for payloads that look like WARC records."""

from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest

from orderloom.llm.queries import archived_pages
from orderloom.llm.warc_reader import list_archives, read_warc
from orderloom.llm.warc_records import serialize_record
from orderloom.llm.warc_writer import write_warc
from orderloom.session import overridden
from tests.llm.corpora import generate_text, create_df_with_conflicts

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def build_resource_record(
    name: object, block: bytes, gzip_level: int | None = None
) -> bytes:
    return serialize_record({"WARC-Type": "resource", "Name": name}, block, gzip_level)


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(0, 300_000)
    rows = [
        (1, "http://a/", large_html),
        (9, None, large_html),
        (5, "a b\r\nWARC-Type: x", large_html),
    ]
    rows += [
        (2, "", small_html),
        (3, "", small_html),
        (4, "", None),
        (6, "", ""),
        (7, "", long_html),
    ]
    pages_df = create_df_with_conflicts(
        spark, PAGE_SCHEMA, [*rows, rows[0], (None, "", large_html)]
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (1, 5)
        type_and_reference = ("revisit", 9) if is_revisit else ("response", None)
        return page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference

    actual = archived_pages(spark, {"pages": pages_df}, out=str(tmp_path)).collect()
    assert sorted(actual) == sorted(
        build_expected_row(page_id, html) for page_id, _, html in [*rows, rows[0]]
    )
    with pytest.raises(FileExistsError):
        archived_pages(spark, {"pages": pages_df}, out=str(tmp_path))


@pytest.mark.parametrize("html", [None, "x" * 1000], ids=["empty", "large"])
def test_skewed_duplicate_pages_are_written_by_multiple_tasks(
    spark, spread, tmp_path, html
):
    rows = [(n, "", html) for n in range(900)] + [
        (n, "", "y" * 1000) for n in (900, 901)
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archives = write_warc(
            create_df_with_conflicts(spark, PAGE_SCHEMA, rows), f"{tmp_path}/flood"
        )
    records = read_warc(archives).collect()
    assert max(Counter(record.path for record in records).values()) < len(rows) / 2
    reference_counts = Counter(
        record.fields.get("warc-refers-to-page-id") for record in records
    )
    assert reference_counts == (
        {"899": 899, "901": 1, None: 2} if html else {"901": 1, None: 901}
    )


def test_uncompressed_files_roll_over_and_revisits_reference_their_response(
    spark, tmp_path
):
    rows = [
        (n, f"http://a/{n} ü", build_resource_record(n % 10, b"y" * 1000).decode())
        for n in range(30)
    ]
    options = {"captured_at": datetime(2025, 1, 2, tzinfo=UTC), "gzip_level": None}
    pages_df = create_df_with_conflicts(spark, PAGE_SCHEMA, rows).coalesce(1)
    archives = write_warc(
        pages_df, f"{tmp_path}/new folder", file_bytes=5000, **options
    )
    records = read_warc(archives, split_bytes=2000).collect()
    records_by_page = {int(record.fields["warc-page-id"]): record for record in records}
    assert len(records) == 30 and len({record.path for record in records}) > 3
    assert (records_by_page[23].payload, records_by_page[3].payload) == (
        rows[23][2].encode(),
        b"",
    )
    assert (
        records_by_page[3].fields["warc-refers-to"]
        == records_by_page[23].fields["warc-record-id"]
    )
    assert records_by_page[3].fields["warc-target-uri"] == "http://a/3%20%C3%BC"
    assert records_by_page[3].fields["warc-date"] == "2025-01-02T00:00:00Z"


@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_magic_bytes_in_payloads_are_not_treated_as_record_boundaries(
    spark, tmp_path, split_bytes
):
    # Synthetic false boundaries: nested archives, a fake record that ends where a real one starts, and invalid lengths.
    blocks = [
        b"".join(build_resource_record(f"inner {n}", b"z" * 40) for n in range(12)),
        b"".join(build_resource_record(f"inner {n}", b"z" * 40, 6) for n in range(6)),
        build_resource_record("flush with the end", b"z" * 150)[:-4],
        b"WARC/1.0\r\nContent-Length: 999999999999999999\r\n\r\n"
        + b"WARC/1.1\r\n" * 20,
        b"\x1f\x8b\x08" * 50,
        b"",
    ]
    # Level 0 stores payloads uncompressed, so the false boundaries also appear in the gzipped file.
    for filename, gzip_level in [("plain.warc", None), ("packed.warc.gz", 0)]:
        content = b"".join(
            build_resource_record(n, block, gzip_level)
            for n, block in enumerate(blocks)
        )
        (tmp_path / filename).write_bytes(content)
    (tmp_path / "empty.warc").touch()
    records = read_warc(
        list_archives(spark, str(tmp_path)), split_bytes=split_bytes
    ).collect()
    actual = [(int(record.fields["name"]), record.payload) for record in records]
    assert sorted(actual) == sorted([*enumerate(blocks)] * 2)


def test_truncated_archive_raises_if_strict_else_returns_complete_records(
    spark, tmp_path
):
    # The second record is deliberately truncated.
    first_record = build_resource_record("folded\r\n over two lines", b"whole")
    (tmp_path / "cut.warc").write_bytes(
        first_record
        + build_resource_record(2, build_resource_record(3, b"inner") + b"end")[:-6]
    )
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(ValueError, match=f"at offset {len(first_record)}"):
        read_warc(archives)
    (record,) = read_warc(archives, strict=False).collect()
    assert (record.fields["name"], record.payload) == (
        "folded over two lines",
        b"whole",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        archived_pages(
            spark, {"pages": create_df_with_conflicts(spark, PAGE_SCHEMA, [])}
        ).collect()
        == []
    )
