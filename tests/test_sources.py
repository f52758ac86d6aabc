"""Tests for schema-enforced loading, stored tables and scratch storage."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.session import overridden
from orderloom.sources import files
from orderloom.sources.formats import FILE_FORMATS, export_table, load_table
from orderloom.sources.stored import Partitioning, StoredTable
from orderloom.sources.workspace import (
    materialize,
    scratch_scope,
    get_shared_folder,
    run_concurrently,
)
from tests.compare import assert_same_rows
from tests.odd_data import EDGE_CASE_STRINGS
from tests.tables import create_df, stopped_before_filing

SCHEMA = "id BIGINT, note STRING, price DOUBLE, at TIMESTAMP_NTZ, last STRING"
KEY_VALUE_SCHEMA = "key STRING, value BIGINT"

texts = (
    st.none()
    | st.sampled_from(EDGE_CASE_STRINGS)
    | st.text(' ",\\\r\n\t#aé\0')
    | st.text()
)
times = st.none() | st.datetimes(datetime(1900, 1, 1))
records = st.tuples(
    st.integers(-(2**63), 2**63 - 1), texts, st.none() | st.floats(), times, texts
)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(records, min_size=25, max_size=40))
def test_export_load_round_trip_preserves_values(
    spark, tmp_path_factory, file_format, rows
):
    path = str(tmp_path_factory.mktemp("export") / "rows")
    export_table(create_df(spark, SCHEMA, rows), path, file_format)
    assert_same_rows(load_table(spark, path, SCHEMA, file_format).collect(), rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = '"\0,\\\r\n a'
    strings = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [(row_id, text, None, None, text) for row_id, text in enumerate(strings)]
    export_table(create_df(spark, SCHEMA, rows), f"{tmp_path}/rows", "csv")
    assert_same_rows(
        load_table(spark, f"{tmp_path}/rows", SCHEMA, "csv").collect(), rows
    )


# Synthetic, intentionally malformed files.
@pytest.mark.parametrize(
    "file_format, content",
    [
        ("csv", "key,value\na,seven\n"),
        ("csv", "key,value\na,1.5\n"),
        ("csv", "key,value\na\n"),
        ("csv", "key,value\na,1,2\n"),
        ("csv", 'key,value\n"a,1\n'),
        ("csv", 'key,value\n"a"b,1\n'),
        ("csv", "value,key\n1,2\n"),
        ("csv", "a,1\nkey,value\n"),
        ("csv", "key,value\na,1\nkey,value\n"),
        ("json", '{"key": "a", "value": "seven"}\n'),
        ("json", '{"key": "a", "value": 99999999999999999999}\n'),
        ("json", '{"key": "a", "val\n'),
        ("json", '{"key": "a", "value": 1}{"key": "b", "value": 2}\n'),
        ("json", '{"key": "a", "value": 1} garbage\n'),
        ("json", '{"key": "a", "value": 1}\n[]\n'),
        ("json", '[{"key": "a", "value": 1}]\n'),
        ("json", '[{"key": "a", "value": 1}, {"key": "b", "value": 2}]\n'),
        ("json", '{"key": {"nested": 1}, "value": 1}\n'),
        ("json", "null\n"),
    ],
)
def test_load_rejects_malformed_records(spark, tmp_path, file_format, content):
    (tmp_path / "rows").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_table(spark, str(tmp_path), KEY_VALUE_SCHEMA, file_format)


# Synthetic boundary cases: a valid value at the limit of each type and an invalid one just past it.
@pytest.mark.parametrize(
    "file_format, line", [("csv", "v\n%s\n"), ("json", '{"v":%s}\n')]
)
@pytest.mark.parametrize(
    "kind, good, value, bad",
    [
        ("INT", "2147483647", 2**31 - 1, "2147483648"),
        ("BIGINT", "-9223372036854775808", -(2**63), "9223372036854775808"),
        ("DOUBLE", "1.5E-7", 1.5e-7, "1.5E"),
        ("DECIMAL(3,2)", "9.99", Decimal("9.99"), "9.999"),
        ("DATE", "2000-02-29", date(2000, 2, 29), "2100-02-29"),
        (
            "TIMESTAMP_NTZ",
            "2025-04-30 23:59:00",
            datetime(2025, 4, 30, 23, 59),
            "2025-04-31",
        ),
    ],
)
def test_load_enforces_data_type_limits(
    spark, tmp_path, file_format, line, kind, good, value, bad
):
    def load_value(text: str):
        needs_quotes = file_format == "json" and isinstance(value, date)
        (tmp_path / "rows").write_text(line % (f'"{text}"' if needs_quotes else text))
        return load_table(spark, str(tmp_path), f"v {kind}", file_format)

    assert load_value(good).collect() == [(value,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_value(bad)


# Synthetic, intentionally corrupted strings.
@pytest.mark.parametrize("text", [b"\xff", b"a\tb", b"\\x", b"\\u12"])
def test_load_rejects_invalid_json_strings(spark, tmp_path, text):
    (tmp_path / "rows").write_bytes(b'{"key":"%s","value":1}\n' % text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_table(spark, str(tmp_path), KEY_VALUE_SCHEMA, "json")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_well_formed_files_are_validated_in_one_pass(spark, tmp_path, file_format):
    def get_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    rows = [
        (1, 'a, "é"\t\\', -1.5e-7, datetime(2024, 2, 29, 23, 59, 59, 999999), ""),
        (1, "", 12345678.9, datetime(1999, 12, 31), " "),
        (None, None, None, None, None),
    ] * 1000
    export_table(
        create_df(spark, SCHEMA, rows).repartition(3), f"{tmp_path}/rows", file_format
    )
    size = sum(part.stat().st_size for part in tmp_path.glob("rows/part-*"))
    before = get_bytes_read()
    loaded = load_table(spark, f"{tmp_path}/rows", SCHEMA, file_format)
    assert size <= get_bytes_read() - before < 1.5 * size
    assert_same_rows(loaded.collect(), rows)


def test_load_rejects_unclosed_quote_in_last_column(spark, tmp_path):
    # Intentionally malformed: the next two rows would be parsed as part of the quoted field.
    (tmp_path / "rows").write_text('value,key\n1,"a\n2,b\n3,c\n')
    with pytest.raises(ValueError, match="unclosed quote"):
        load_table(spark, str(tmp_path), "value BIGINT, key STRING", "csv")


@pytest.mark.parametrize("key, is_split", [('a, "b"', True), ("a\nb", False)])
def test_csv_file_is_split_unless_it_has_multiline_records(
    spark, tmp_path, key, is_split
):
    rows = [
        (key, 0),
        ("", 1),
        (None, 2),
        *((" padded ", value) for value in range(2000)),
    ]
    export_table(
        create_df(spark, KEY_VALUE_SCHEMA, rows).coalesce(1), f"{tmp_path}/rows", "csv"
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        loaded = load_table(spark, f"{tmp_path}/rows", KEY_VALUE_SCHEMA, "csv")
        assert_same_rows(loaded.collect(), rows)
        assert (
            loaded.select(F.spark_partition_id()).distinct().count() > 4
        ) == is_split


def test_unknown_file_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown file format"):
        load_table(spark, str(tmp_path), KEY_VALUE_SCHEMA, "xml")
    with pytest.raises(ValueError, match="unknown file format"):
        export_table(spark.range(1), str(tmp_path), "orc")


def test_upsert_replaces_rows_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "max_folders", 2)
    table = StoredTable(spark, str(tmp_path), key=["key"])
    expected = {}
    for value, keys in enumerate([["a", None], ["b"], [None, "b"], ["a"], ["c", None]]):
        table.upsert(
            create_df(spark, KEY_VALUE_SCHEMA, [(key, value) for key in keys]),
            f"day/{value}",
        )
        expected |= dict.fromkeys(keys, value)
        assert_same_rows(
            StoredTable(spark, str(tmp_path)).read().collect(), expected.items()
        )
    assert len(table.obsolete_folders()) == 3
    assert table.written_by("day/1").collect() == [("b", 1)]


def test_batch_reads_and_compacts_only_affected_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(StoredTable, "max_folders", 1)
    table = StoredTable(
        spark, str(tmp_path), ["key"], Partitioning("size", F.length("key"))
    )
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("b", 0), ("cc", 0)]))
    unaffected_files = table.read(["2"]).inputFiles()
    for value in (1, 2, 3):
        updates = table.newer(
            create_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), ["value"]
        )
        assert not set(unaffected_files) & set(updates.inputFiles())
        table.upsert(updates.drop("replaced"))
    assert (
        table.read(["2"]).inputFiles() == unaffected_files
        and table.read(["9"]).count() == 0
    )
    assert_same_rows(table.read().collect(), [("a", 3), ("b", 0), ("cc", 0)])
    with pytest.raises(ValueError, match="partitioned by size"):
        StoredTable(spark, str(tmp_path), ["key"]).upsert(table.read())


def test_commit_cost_does_not_grow_with_batch_history(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = spark.range(1).coalesce(1)
    paths_by_batch = []
    for batch_number in range(8):
        with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
            table.replace(df, f"batch {batch_number}")
        paths_by_batch.append([call.args[1] for call in locate_spy.call_args_list])
    assert len({len(paths) for paths in paths_by_batch[1:]}) == 1
    assert not [
        path
        for path in paths_by_batch[-1]
        if path.endswith(("/receipts", "/batches", "/data"))
    ]
    assert StoredTable(spark, str(tmp_path)).has("batch 2")


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert [table.append(df, "first"), table.append(df, "first")] == [True, False]
    with stopped_before_filing("receipts/0000000001"):
        table.append(df, "second")
    snapshot = table.read()
    table.append(df, "second")
    assert (snapshot.count(), table.read().count(), table.batches()) == (
        1,
        2,
        ["first", "second"],
    )


def test_special_characters_in_paths_and_batch_names_do_not_cause_collisions(
    spark, tmp_path
):
    table = StoredTable(spark, f"{tmp_path}/my tables, é")
    batches = ["a-1", "a,1", "a/1:}", "a%2F"]
    for batch in batches * 2:
        table.append(spark.range(1), batch)
    assert (table.batches(), table.read().count()) == (batches, 4)


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(
            path.exists() and path.is_relative_to(shared_folder)
            for path in scoped_paths
        )
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in outer_paths)


def test_nested_scratch_scope_transfers_result_to_parent_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            result = retain(materialize(spark.range(3)))
        assert result.count() == 3
    assert not any(Path(urlparse(uri).path).exists() for uri in result.inputFiles())


def test_concurrent_steps_share_scratch_scope(spark):
    with scratch_scope(spark):
        df, number = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: 7
        )
        scratch_file = df.inputFiles()[0]
        assert (df.count(), number) == (3, 7)
    assert not files.exists(spark, scratch_file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_overridden_settings_are_restored(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
