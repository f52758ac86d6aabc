"""Write web pages to WARC archives, deduplicating large payloads."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import task_files
from orderloom.llm.documents import text_or_empty
from orderloom.llm.runtime import Batches, map_batches
from orderloom.llm.warc_records import serialize_record
from orderloom.operators.joins import SALTS_PER_PARTITION
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize, working_space

ARCHIVE_SCHEMA = "path string, length long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# URI reserved characters, plus '%' to preserve existing percent-encoding.
URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder; return (path, length) per file.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `revisit_bytes` are deduplicated: the page with the largest id is written as the response, and
    the others as revisit records that reference it. Page ids are stored in the WARC-Page-ID and
    WARC-Refers-To-Page-ID fields. Null URLs become about:blank, and invalid URL characters are
    percent-encoded. Rows with a null id are dropped, duplicate rows are each written, and empty
    input produces no archives. `captured_at` defaults to the current time.

    Duplicates are detected by digest alone, with counts pre-aggregated within each task. Pages are
    shuffled only if there are too many duplicate digests to broadcast. The join key is salted by
    page id to avoid skew from common payloads, such as empty pages or a shared error page.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_archives,
        folder=task_files.resolve_new_folder(spark, folder),
        date=f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        gzip_level=gzip_level,
        file_bytes=file_bytes,
    )
    payload = text_or_empty("html").cast("binary")
    num_salts = F.lit(shuffle_partitions(spark) * SALTS_PER_PARTITION)
    captures = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("identity"),
        F.pmod(F.xxhash64("page_id"), num_salts).alias("salt"),
    )
    digest_window = Window.partitionBy("identity")
    with working_space(spark):
        canonical_pages = materialize(
            captures.filter(F.length("payload") >= revisit_bytes)
            .groupBy("identity", "salt")
            .agg(
                F.max(F.max("page_id")).over(digest_window).alias("original"),
                F.sum(F.count("*")).over(digest_window).alias("copies"),
            )
            .filter(F.col("copies") > 1)
        )
        refers_to = F.nullif("original", "page_id")
        records = captures.join(canonical_pages, ["identity", "salt"], "left").select(
            "page_id",
            "url",
            F.sha1("payload").alias("digest"),
            F.length("payload").alias("size"),
            refers_to.alias("refers_to"),
            F.when(refers_to.isNull(), F.col("payload")).alias("payload"),
        )
        task_files.write_manifest(
            map_batches(records, write_partition, ARCHIVE_SCHEMA), folder
        )
    return task_files.read_manifest(spark, folder, ARCHIVE_SCHEMA)


def _write_archives(
    batches: Batches, folder: str, date: str, gzip_level: int | None, file_bytes: int
) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    records: Iterator[bytes] = (
        serialize_record(*_build_capture_record(date, **row), gzip_level)
        for row in rows
    )
    for file_idx, first_record in enumerate(records):
        file_name = task_files.part_name(
            file_idx, ".warc" if gzip_level is None else ".warc.gz"
        )
        bytes_written = 0
        with task_files.create(folder, file_name) as stream:
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"path": [f"{folder}/{file_name}"], "length": [bytes_written]}
        )


def _build_capture_record(
    date: str,
    page_id: int,
    url: str | None,
    digest: str,
    size: int,
    refers_to: int | None,
    payload: bytes | None,
) -> tuple[dict[str, object], bytes]:
    def build_record_id(target_page_id: int) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(refers_to)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    return fields, HTTP_HEADER_TEMPLATE.format(size).encode() + (payload or b"")
