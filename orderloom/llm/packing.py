"""Pack documents into fixed-length training sequences using harmonic bin packing.

Implements HARMONIC from Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece
with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that
class holds exactly k pieces. The last class covers all smaller pieces and uses next-fit packing.
Partitions are packed independently, so no shuffle is needed and each task keeps only one open
sequence per size class.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.buffers import lengths_to_bounds
from orderloom.llm.documents import texts_by_id
from orderloom.llm.runtime import Batches, map_batches
from orderloom.llm.tokenizer import EncodedBatch, encode_documents, broadcast_vocabulary

SEQUENCES_SCHEMA = """
    token_ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""


class Piece(NamedTuple):
    """A contiguous slice of a document's `doc_tokens` token ids, beginning at index `start`."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class HarmonicPackingConfig:
    """Settings for splitting documents into pieces and assigning size classes.

    A document is first split into full-capacity pieces. The remainder stays intact if it leaves at
    most `slack` tokens of its slot unused; otherwise a piece that fills the next smaller slot is
    split off. Higher slack means fewer splits and more padding.
    """

    capacity: int = 1024
    classes: int = 12
    slack: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1:
            raise ValueError("capacity and classes must be at least 1")

    def class_of(self, length: int) -> int:
        """Return the size class: pieces of this length per sequence, capped at `classes`."""
        return min(self.capacity // length, self.classes)

    def cut(self, num_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document of `num_tokens` tokens."""
        while num_tokens:
            length = min(num_tokens, self.capacity)
            size_class = self.class_of(length)
            if (
                size_class < self.classes
                and self.capacity // size_class - length > self.slack
            ):
                length = self.capacity // (size_class + 1)
            yield length
            num_tokens -= length

    def padded_length(self, length: int) -> int:
        """Return the capacity, or `length` if it is a power of two and already batches well."""
        return self.capacity if length & (length - 1) else length


def pack_sequences(
    docs: DataFrame,
    rule: HarmonicPackingConfig = HarmonicPackingConfig(),
    *,
    end_id: int,
    pad_id: int = 0,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into (sequence_id, token_ids, pieces) rows.

    Every document token is packed exactly once. `token_ids` holds little-endian uint32 values,
    padded with `pad_id`. `pieces` maps each `offset` to its document slice. `end_id` is appended to
    every document, so a null or empty text produces one token. Rows with a null id are dropped, and
    duplicate rows are packed separately. Sequence ids are unique but not consecutive. Rows are
    sorted within each partition so that task retries are deterministic.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)
    pack = partial(
        _pack_partition, rule=rule, vocabulary=vocabulary, end_id=end_id, pad_id=pad_id
    )
    sorted_docs = texts_by_id(docs).sortWithinPartitions("doc_id", "text")
    sequences = map_batches(sorted_docs, pack, SEQUENCES_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


class OpenSequences:
    """Per-task buffer holding one partially filled sequence for each size class."""

    def __init__(self, rule: HarmonicPackingConfig):
        self.rule = rule
        self._open: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece and yield any sequence completed as a result."""
        size_class = self.rule.class_of(piece.length)
        if size_class == self.rule.classes:
            yield from self._add_to_last_class(piece)
            return
        self._open.setdefault(size_class, []).append(piece)
        if len(self._open[size_class]) == size_class:
            yield self._open.pop(size_class)

    def close(self) -> Iterator[list[Piece]]:
        """Flush the remaining pieces of all size classes using next-fit decreasing packing."""
        remaining = [piece for sequence in self._open.values() for piece in sequence]
        self._open = {}
        for piece in sorted(remaining, key=lambda piece: -piece.length):
            yield from self._add_to_last_class(piece)
        yield from self._open.values()

    def _add_to_last_class(self, piece: Piece) -> Iterator[list[Piece]]:
        last_class = self.rule.classes
        used_tokens = sum(
            buffered.length for buffered in self._open.get(last_class, ())
        )
        if used_tokens + piece.length > self.rule.capacity:
            yield self._open.pop(last_class)
        self._open.setdefault(last_class, []).append(piece)


def _pack_partition(
    batches: Batches,
    rule: HarmonicPackingConfig,
    vocabulary: Broadcast,
    end_id: int,
    pad_id: int,
) -> Batches:
    sequences = OpenSequences(rule)
    for encoded in encode_documents(batches, vocabulary, end_id):
        completed = [
            sequence
            for piece in _split_into_pieces(encoded, rule)
            for sequence in sequences.add(piece)
        ]
        yield _build_sequence_batch(completed, rule, pad_id)
    yield _build_sequence_batch(list(sequences.close()), rule, pad_id)


def _split_into_pieces(
    encoded: EncodedBatch, rule: HarmonicPackingConfig
) -> Iterator[Piece]:
    bounds = encoded.bounds.tolist()
    for doc_id, doc_start, doc_end in zip(encoded.doc_ids.tolist(), bounds, bounds[1:]):
        offset = doc_start
        for length in rule.cut(doc_end - doc_start):
            token_ids = encoded.tokens[offset : offset + length].tobytes()
            yield Piece(
                doc_id, offset - doc_start, length, doc_end - doc_start, token_ids
            )
            offset += length


def _build_sequence_batch(
    sequences: list[list[Piece]], rule: HarmonicPackingConfig, pad_id: int
) -> pa.RecordBatch:
    padding = pad_id.to_bytes(4, "little")
    token_ids, piece_rows = [], []
    for sequence in sequences:
        offset = 0
        for piece in sequence:
            piece_rows.append((*piece[:-1], offset))
            offset += piece.length
        content = b"".join(piece.token_ids for piece in sequence)
        token_ids.append(content + padding * (rule.padded_length(offset) - offset))
    field_names = [*Piece._fields[:-1], "offset"]
    field_arrays = np.array(piece_rows, np.int64).reshape(-1, len(field_names)).T
    pieces = pa.ListArray.from_arrays(
        lengths_to_bounds([len(sequence) for sequence in sequences]),
        pa.StructArray.from_arrays(list(field_arrays), field_names),
    )
    return pa.record_batch(
        {"token_ids": pa.array(token_ids, pa.binary()), "pieces": pieces}
    )
