"""Read and write a corpus as binary token files with compressed document boundaries.

A folder holds files in ascending `doc_id` order, and a manifest with one row per file. File layout:

    ids         concatenated token ids of all documents: unsigned, little-endian, 2 or 4 bytes each
    boundaries  Elias-Fano: each document's start offset in the ids, then the last one's end offset
    documents   Elias-Fano: each doc_id minus the first doc_id
    footer      see FOOTER

The token ids come first so that a training data loader can memory-map them as a plain array.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.llm import task_files
from orderloom.llm.buffers import binary_array, lengths_to_bounds, run_starts
from orderloom.llm.documents import texts_by_id
from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.runtime import Batches, distribute_reads, map_batches
from orderloom.llm.tokenizer import (
    EncodedBatch,
    encode_documents,
    encoder_for,
    broadcast_vocabulary,
)
from orderloom.operators.ordered import add_running_sums
from orderloom.sources import files
from orderloom.sources.workspace import materialize, working_space

# The first doc_id, the byte sizes of the two Elias-Fano sections, the bytes per token, and MAGIC.
FOOTER = struct.Struct("<qIIB8s")
MAGIC = b"OLTOKEN1"
MANIFEST_SCHEMA = """
    name string, first_doc_id long, last_doc_id long, documents long, tokens long, start long"""
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

READ_DOCUMENTS = 1 << 14
READ_TOKENS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer: str | None = None,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids to a new folder in doc_id order.

    A null or empty text encodes to just `end_id`. Rows with a null doc_id are dropped, and rows
    sharing a doc_id are all written, ordered by text. Files roll over soon after `file_tokens`
    tokens, but never within a document. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write_files,
        folder=task_files.resolve_new_folder(spark, folder),
        vocabulary=broadcast_vocabulary(spark, tokenizer),
        end_id=end_id,
        file_tokens=file_tokens,
    )
    sorted_docs = (
        texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with working_space(spark):
        file_stats = materialize(
            map_batches(
                sorted_docs, write_partition, MANIFEST_SCHEMA.rpartition(",")[0]
            )
        )
        with_offsets = add_running_sums(file_stats, [], ["name"], {"tokens": "tokens"})
        manifest = with_offsets.select(
            *file_stats.columns, F.col("tokens_before").alias("start")
        )
        task_files.write_manifest(manifest, folder)


def read_token_files(
    spark: SparkSession, folder: str, *, doc_id: int | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, token_ids) for all documents in a folder, or for one `doc_id`.

    `start` is the document's global token offset, and `token_ids` holds unsigned little-endian
    32-bit integers. A `doc_id` lookup uses Elias-Fano select queries and reads only that
    document's tokens.
    """
    manifest = task_files.read_manifest(spark, folder, MANIFEST_SCHEMA)
    if doc_id is not None:
        in_range = F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        manifest = manifest.filter(in_range)
    n_files, n_tokens = manifest.agg(F.count("*"), sum_or_zero("tokens")).first()
    read_partition = partial(
        _read_files, folder=files.qualify_path(spark, folder), doc_id=doc_id
    )
    return map_batches(
        distribute_reads(manifest, n_files, 4 * n_tokens),
        read_partition,
        DOCUMENTS_SCHEMA,
    )


class TokenFile:
    """Random-access reader for an open token file. Only the compressed index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = file.size() - FOOTER.size
        footer = FOOTER.unpack(file.read_at(FOOTER.size, footer_offset))
        self.first_doc_id, boundary_bytes, document_bytes, self.width, magic = footer
        if magic != MAGIC:
            raise ValueError("not a complete token file")
        index = file.read_at(
            boundary_bytes + document_bytes,
            footer_offset - boundary_bytes - document_bytes,
        )
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self.documents = EliasFano.from_bytes(index[boundary_bytes:])

    def find(self, doc_id: int) -> range:
        """Return the index range of the documents with this id."""
        relative_id = doc_id - self.first_doc_id
        return range(
            bisect_left(self.documents, relative_id),
            bisect_right(self.documents, relative_id),
        )

    def read(self, doc_indices: range) -> Iterator[tuple[int, EncodedBatch]]:
        """Yield (token offset in the file, batch) pairs for the documents at `doc_indices`."""
        for first in doc_indices[::READ_DOCUMENTS]:
            stop = min(first + READ_DOCUMENTS, doc_indices.stop)
            doc_ids = (
                self.documents.values(first, stop).view(np.int64) + self.first_doc_id
            )
            bounds = self.boundaries.values(first, stop + 1).astype(np.int64)
            split_points = [*run_starts(bounds[:-1] // READ_TOKENS), len(doc_ids)]
            for low, high in zip(split_points, split_points[1:]):
                token_offset = bounds[low]
                batch_bounds = bounds[low : high + 1] - bounds[low]
                content = self.file.read_at(
                    batch_bounds[-1] * self.width, token_offset * self.width
                )
                tokens = np.frombuffer(content, f"<u{self.width}").astype("<u4")
                yield token_offset, EncodedBatch(
                    doc_ids[low:high], tokens, batch_bounds
                )


def _write_files(
    batches: Batches, folder: str, vocabulary: Broadcast, end_id: int, file_tokens: int
) -> Batches:
    encoded_batches = encode_documents(batches, vocabulary, end_id)
    for file_index, first_batch in enumerate(encoded_batches):
        max_token_id = max(
            encoder_for(vocabulary.value).tokenizer.get_vocab_size() - 1, end_id
        )
        name = task_files.part_name(file_index, ".tokens")
        with task_files.create(folder, name) as stream:
            width = 2 if max_token_id < 1 << 16 else 4
            summary = _write_file(
                stream, chain([first_batch], encoded_batches), width, file_tokens
            )
        yield pa.RecordBatch.from_pylist([{"name": name, **summary}])


def _write_file(
    stream: pa.NativeFile,
    encoded_batches: Iterator[EncodedBatch],
    width: int,
    file_tokens: int,
) -> dict[str, int]:
    doc_ids, lengths = [], []
    for batch in encoded_batches:
        stream.write(batch.tokens.astype(f"<u{width}").tobytes())
        doc_ids.append(batch.doc_ids.copy())
        lengths.append(np.diff(batch.bounds))
        if stream.tell() >= file_tokens * width:
            break
    doc_ids = np.concatenate(doc_ids)
    bounds = lengths_to_bounds(np.concatenate(lengths))
    boundaries = EliasFano.encode(bounds).to_bytes()
    documents = EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
    stream.write(boundaries + documents)
    stream.write(FOOTER.pack(doc_ids[0], len(boundaries), len(documents), width, MAGIC))
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "tokens": bounds[-1],
    }


def _read_files(batches: Batches, folder: str, doc_id: int | None) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with task_files.open_file(f"{folder}/{entry['name']}") as handle:
            token_file = TokenFile(handle)
            doc_indices = (
                range(len(token_file.documents))
                if doc_id is None
                else token_file.find(doc_id)
            )
            for token_offset, encoded_batch in token_file.read(doc_indices):
                yield pa.record_batch(
                    {
                        "doc_id": encoded_batch.doc_ids,
                        "start": entry["start"]
                        + token_offset
                        + encoded_batch.bounds[:-1],
                        "n_tokens": np.diff(encoded_batch.bounds),
                        "token_ids": binary_array(
                            encoded_batch.tokens, 4 * encoded_batch.bounds
                        ),
                    }
                )
