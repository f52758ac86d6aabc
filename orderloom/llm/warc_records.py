"""Parse and serialize WARC records (ISO 28500), uncompressed or one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

# A header that exceeds these limits is treated as a false match.
MAX_LINE_BYTES = 1 << 24
MAX_HEADER_LINES = 1024

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)\r\n", re.DOTALL)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE
)


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid WARC record."""


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> tuple[bytes, int | None]:
        """Return the block with any HTTP header stripped, and the HTTP Content-Length or None."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block, None
        header, _, body = self.block.partition(BLANK_LINE)
        length_match = _HTTP_LENGTH_PATTERN.search(header)
        return body, length_match and int(length_match[1])


def serialize_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a complete record, gzip-compressed unless `gzip_level` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    uncompressed = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        uncompressed
        if gzip_level is None
        else zlib.compress(uncompressed, gzip_level, GZIP_WBITS)
    )


def skip_record(stream: BinaryIO, gzipped: bool) -> None:
    """Advance the stream past the current record without loading the record into memory."""
    if gzipped:
        for _ in _decompress_gzip_member(stream):
            pass
    else:
        stream.seek(int(_read_header_fields(stream)["content-length"]), 1)
        _read_record_terminator(stream)


def read_record(stream: BinaryIO, gzipped: bool) -> WarcRecord:
    """Read the record at the stream's current position."""
    source = BytesIO(b"".join(_decompress_gzip_member(stream))) if gzipped else stream
    fields = _read_header_fields(source)
    block = source.read(int(fields["content-length"]))
    _read_record_terminator(source)
    if gzipped and source.read(1):
        raise InvalidRecordError(
            "a gzip member holds more than one record, so the file cannot be split"
        )
    return WarcRecord(fields, block)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_PATTERN.fullmatch(stream.readline(len("WARC/1.1\r\n"))):
        raise InvalidRecordError("no version line")
    fields, name = {}, None
    for _ in range(MAX_HEADER_LINES):
        line = stream.readline(MAX_LINE_BYTES).decode(errors="replace")
        if field_match := _FIELD_PATTERN.fullmatch(line):
            name = field_match[1].lower()
            value = field_match[2].rstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif line == "\r\n" and _LENGTH_PATTERN.fullmatch(
            fields.get("content-length", "")
        ):
            return fields
        else:
            break
    raise InvalidRecordError("malformed header")


def _read_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")


def _decompress_gzip_member(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    while not decompressor.eof:
        compressed = stream.read(4096)
        if not compressed:
            raise InvalidRecordError("the gzip member is cut short")
        try:
            yield decompressor.decompress(compressed)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    stream.seek(-len(decompressor.unused_data), 1)
