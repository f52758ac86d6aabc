"""Read WARC archives of any size in parallel, with verified record boundaries.

A task that starts mid-file can only search for a record's magic bytes, but payloads may also
contain those bytes, or even entire archives. Reading therefore takes three steps:

1. Each task lists the candidate records in its split, along with the offset at which each one's
   successor should start.
2. Pointer jumping finds the candidates reachable from the start of the file: first within each
   split, then across splits in a logarithmic number of joins. Only reachable candidates are real
   records; false matches inside payloads are skipped.
3. Tasks read the verified chain, one byte range per split. Payloads are never shuffled.
"""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import chain
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.columns import sum_or_zero
from orderloom.llm import task_files
from orderloom.llm.runtime import Batches, distribute_reads, map_batches
from orderloom.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    read_record,
    skip_record,
)
from orderloom.sources.workspace import materialize, working_space

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "declared_bytes": pa.int64(),
    }
)
BUFFER_BYTES = 1 << 20
RECORD_KEYS = ["path", "offset"]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the .warc and .warc.gz files under `folder` as (path, length)."""
    options = {"pathGlobFilter": "*.warc{,.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path", "length")


def read_warc(
    archives: DataFrame, *, split_bytes: int = 1 << 23, strict: bool = True
) -> DataFrame:
    """Read the (path, length) files into (path, offset, fields, payload, declared_bytes) records.

    `fields` maps lowercase header names to values. For HTTP messages, `payload` is the stored body
    and `declared_bytes` is the Content-Length; revisit records declare a length but have no body.
    Files may be uncompressed or gzipped per record. Empty files and rows with nulls are skipped,
    and the file list is deduplicated. If a record chain breaks before the end of its file, a
    ValueError reports the path and offset; with `strict=False`, the preceding records are returned.
    """
    archives = (
        archives.select("path", "length").dropna().where(F.col("length") > 0).distinct()
    )
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    num_splits, max_splits, total_bytes = archives.agg(
        sum_or_zero(splits_per_file), F.max(splits_per_file), sum_or_zero("length")
    ).first()
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.withColumn("start", F.explode(starts)).withColumn(
        "end", F.least(F.col("start") + split_bytes, "length")
    )
    with working_space(archives.sparkSession) as persist_result:
        schema = "path string, length long, offset long, successor long, exit long"
        candidates = materialize(
            map_batches(
                distribute_reads(splits, num_splits, total_bytes),
                _scan_candidate_records,
                schema,
            )
        )
        byte_ranges = persist_result(
            _find_split_entry_points(candidates, max_splits or 1)
        )
    if strict:
        _validate_archive_coverage(archives, byte_ranges)
    return map_batches(
        distribute_reads(byte_ranges, num_splits, total_bytes),
        _parse_records,
        from_arrow_schema(RECORDS_SCHEMA),
    )


def _scan_candidate_records(batches: Batches) -> Batches:
    """Yield each candidate's offset, successor and `exit` (where its chain ends for this split)."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        start, end, links = split["start"], split["end"], []
        with _open_archive(split["path"]) as (stream, gzipped):
            magic = GZIP_MAGIC if gzipped else PLAIN_MAGIC
            stream.seek(start)
            for match in re.finditer(
                re.escape(magic), stream.read(end - start + len(magic) - 1)
            ):
                offset = stream.seek(start + match.start())
                with suppress(InvalidRecordError):
                    skip_record(stream, gzipped)
                    links.append((offset, stream.tell()))
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(split[name], len(links))
                    for name in ("path", "length")
                },
                "offset": offsets,
                "successor": successors,
                "exit": successors[_find_chain_ends(offsets, successors)],
            }
        )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate in a split, find the index of its chain's last node by pointer jumping."""
    has_successor = np.isin(successors, offsets)
    target = np.where(
        has_successor, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    while (target != target[target]).any():
        target = target[target]
    return target


def _find_split_entry_points(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return (path, offset, exit) of each split's first candidate reachable from the file start.

    Each iteration marks the targets of reached nodes as reached, then doubles the jump distance.
    """
    is_file_start = F.col("offset") == 0
    exits = candidates.select("path", F.col("exit").alias("offset")).distinct()
    entries = candidates.where(is_file_start).unionByName(
        candidates.join(exits, RECORD_KEYS, "left_semi")
    )
    nodes = entries.select(
        *RECORD_KEYS,
        "exit",
        F.col("exit").alias("target"),
        is_file_start.alias("reached"),
    )
    for _ in range(ceil(log2(max_splits))):
        nodes = materialize(nodes)
        reached_targets = (
            nodes.where("reached")
            .select("path", "target", "reached")
            .toDF(*RECORD_KEYS, "marked")
        )
        next_hops = nodes.select(*RECORD_KEYS, "target").toDF(
            "path", "target", "beyond"
        )
        nodes = (
            nodes.join(next_hops, ["path", "target"], "left")
            .join(reached_targets, RECORD_KEYS, "left")
            .select(
                *RECORD_KEYS,
                "exit",
                F.col("beyond").alias("target"),
                F.coalesce("marked", "reached").alias("reached"),
            )
        )
    return nodes.where("reached").select(*RECORD_KEYS, "exit")


def _validate_archive_coverage(archives: DataFrame, byte_ranges: DataFrame) -> None:
    coverage = byte_ranges.groupBy("path").agg(F.max("exit").alias("covered"))
    files = archives.join(coverage, "path", "left").fillna({"covered": 0})
    if corrupt_file := files.where(F.col("covered") != F.col("length")).first():
        raise ValueError(
            f"{corrupt_file.path} has no whole WARC record at offset {corrupt_file.covered}"
        )


def _parse_records(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_archive(byte_range["path"]) as (stream, gzipped):
            stream.seek(byte_range["offset"])
            while (offset := stream.tell()) < byte_range["exit"]:
                record = read_record(stream, gzipped)
                rows.append(
                    (byte_range["path"], offset, record.fields, *record.payload())
                )
                buffered_bytes += len(record.block) + sum(
                    map(len, record.fields.values())
                )
                if buffered_bytes >= BUFFER_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=RECORDS_SCHEMA)


class _RangeReader(io.RawIOBase):
    """A stream over an Arrow file that allows seeking past EOF, as an invalid length may require."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = offset + (0, self._at, self._size)[whence]
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = max(0, min(len(buffer), self._size - self._at))
        if num_bytes:
            buffer[:num_bytes] = self._file.read_at(num_bytes, self._at)
        self._at += num_bytes
        return num_bytes


@contextmanager
def _open_archive(path: str) -> Iterator[tuple[io.BufferedReader, bool]]:
    with task_files.open_file(path) as file:
        gzipped = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        yield io.BufferedReader(_RangeReader(file), BUFFER_BYTES), gzipped
