"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A byte is removed if it is covered by a window of `window` UTF-8 bytes that also occurs earlier: in
a document with a smaller id, or at a smaller offset in the same document. Windows are matched
against the original input, may overlap, and never cross document boundaries.

Each suffix array covers a single shard, so text is partitioned to co-locate identical windows:

1. Texts are split into segments, each with an anchor that identical windows share (see `anchors`).
   A segment with a unique anchor cannot contain a duplicate, so its text is not shuffled.
2. All segments of an anchor go to one bucket (the `home` column), keyed by the block of text
   containing one of them. A duplicated passage is thus shuffled as few rows, and buckets stay small.
3. Each task concatenates whole buckets into shards, builds their suffix arrays, and finds
   duplicates from the longest common prefixes.
4. An anchor that is too frequent for one bucket is a hot key. Its identical segments are
   deduplicated to the earliest, and steps 1 to 3 are repeated on the distinct segments with whole
   windows as anchors.

Hashes are only used for partitioning. Windows are always compared by their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.anchors import (
    anchor_bytes,
    split_into_segments,
    find_periodic_duplicates,
)
from orderloom.llm.buffers import (
    binary_array,
    lengths_to_bounds,
    iter_chunks,
    flatten_bytes,
    merge_spans,
    group_indices,
    concat_ranges,
    run_starts,
)
from orderloom.llm.documents import text_or_empty, texts_by_id
from orderloom.llm.runtime import Batches, map_batches, map_texts
from orderloom.llm.suffix_array import permuted_common_prefixes, suffix_array
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    working_space,
)

# Long texts are processed in overlapping pieces of this size.
PIECE_BYTES = 1 << 18
# A bucket holds the anchors from 2 ** BUCKET_BITS bytes of one text.
BUCKET_BITS = 10
SHARD_BYTES = 1 << 19

# `version` is a hash of the text. It distinguishes different texts that share an id.
DOCUMENT_KEYS = ["doc_id", "version"]
SPAN_SCHEMA = "doc_id long, version long, start long, end long"


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, *, crowd: int = 1024
) -> DataFrame:
    """Remove duplicate substrings, returning (doc_id, n_bytes, spans, kept) per row with an id.

    `spans` holds the maximal removed byte ranges [start, end), and `kept` the remaining bytes,
    which may not be valid UTF-8. Nothing is removed from null or short texts. Rows with the same id
    and text count as one document, and each gets its result; different texts with the same id are
    ordered by window offset only. Other columns are ignored, and empty input returns no rows.
    `crowd` is the hot-key threshold and only affects partitioning: see the module docstring.
    """
    docs_with_spans = _with_spans(texts_by_id(docs, as_stored=True), window, crowd)
    content = F.col("doc.text").cast("binary")
    retained = map_texts(
        _remove_spans_from_bytes, "binary", _bytes_if_has_spans(content), F.col("spans")
    )
    return docs_with_spans.select(
        "doc.doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(retained, content).alias("kept"),
    )


def remove_repeated_text(
    docs: DataFrame, window: int = 100, *, crowd: int = 1024
) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_substrings`, preserving all rows and columns.

    A character split by a span boundary is removed entirely. Null text stays null.
    """
    retained = map_texts(
        _remove_spans_from_text,
        "string",
        _bytes_if_has_spans(F.col("doc.text")),
        F.col("spans"),
    )
    cleaned = F.col("doc").withField("text", F.coalesce(retained, "doc.text"))
    return _with_spans(docs, window, crowd).select(cleaned.alias("doc")).select("doc.*")


def _with_spans(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each row as a `doc` struct with its duplicate `spans`, or null if it has none."""
    if window < 1 or crowd < 1:
        raise ValueError("window and crowd must be at least 1")
    with working_space(docs.sparkSession) as keep:
        duplicate_spans = _find_duplicate_spans(
            _split_into_pieces(docs, window), window, anchor_bytes(window), crowd
        )
        spans = keep(_merge_document_spans(duplicate_spans))
    keyed_docs = docs.select(
        F.struct("*").alias("doc"), "doc_id", _text_version_hash().alias("version")
    )
    return keyed_docs.join(spans, DOCUMENT_KEYS, "left").select("doc", "spans")


def _text_version_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _split_into_pieces(docs: DataFrame, window: int) -> DataFrame:
    last_start = F.octet_length("text").cast("long") - window
    offsets = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(PIECE_BYTES))
    )
    docs_with_offsets = texts_by_id(docs, as_stored=True).select(
        "doc_id",
        _text_version_hash().alias("version"),
        F.col("text").cast("binary").alias("content"),
        offsets.alias("offsets"),
    )
    piece = F.substring(
        "content", F.col("offset").cast("int") + 1, PIECE_BYTES + window - 1
    )
    exploded = docs_with_offsets.withColumn("offset", F.explode("offsets"))
    return exploded.select(*DOCUMENT_KEYS, "offset", piece.alias("content"))


def _find_duplicate_spans(
    pieces: DataFrame, window: int, anchor: int, crowd: int
) -> DataFrame:
    """Return spans that together cover exactly the windows with an earlier occurrence."""
    regions, has_hot_anchors = _find_shared_regions(pieces, window, anchor, crowd)
    bucketed_regions = regions.filter(F.col("home").isNotNull())
    shards = bucketed_regions.repartition("home").sortWithinPartitions(
        "home", "doc_id", "offset"
    )
    spans = map_batches(shards, partial(_search_shards, window=window), SPAN_SCHEMA)
    if not has_hot_anchors:
        return spans
    hot_regions = regions.filter(F.col("home").isNull())
    earliest = F.min(F.struct("doc_id", "offset", "version")).alias("first")
    first_occurrences = materialize(hot_regions.groupBy("content").agg(earliest))
    is_later = F.struct("doc_id", "offset") > F.struct("first.doc_id", "first.offset")
    duplicates = hot_regions.join(first_occurrences, "content").filter(is_later)
    spans = spans.union(
        duplicates.select(
            *DOCUMENT_KEYS, "offset", F.col("offset") + F.length("content")
        )
    )
    if anchor == window:
        return spans
    return spans.union(
        _find_duplicate_spans(
            first_occurrences.select("first.*", "content"), window, window, crowd
        )
    )


def _find_shared_regions(
    pieces: DataFrame, window: int, anchor: int, crowd: int
) -> tuple[DataFrame, bool]:
    """Return the regions around repeated anchors, and whether any anchor is a hot key.

    The `home` column holds each region's bucket, and is null for hot anchors.
    """
    pieces = pieces.withColumn("piece", F.xxhash64(*DOCUMENT_KEYS, "offset"))
    with working_space(pieces.sparkSession) as keep:
        segment_fn = partial(_segment_rows, window=window, anchor=anchor)
        schema = "piece long, anchor long, start int, end int"
        segments = materialize(
            map_batches(pieces.select("piece", "content"), segment_fn, schema)
        )
        bucket_id = F.shiftright("piece", 24).bitwiseXOR(
            F.shiftright("start", BUCKET_BITS)
        )
        anchor_buckets, metrics = materialize_with_metrics(
            segments.filter(F.col("anchor").isNotNull())
            .groupBy("anchor")
            .agg(F.count("*").alias("uses"), F.min(bucket_id).alias("home"))
            .filter(F.col("uses") > 1)
            .select(
                "anchor", F.when(F.col("uses") <= crowd, F.col("home")).alias("home")
            ),
            crowded=F.count_if(F.col("home").isNull()),
        )
        periodic = segments.filter(F.col("anchor").isNull()).withColumn(
            "home", bucket_id
        )
        segment_range = F.struct(
            "start", "end", "home", F.col("anchor").isNull().alias("echo")
        )
        ranges_by_piece = materialize(
            segments.join(anchor_buckets, "anchor")
            .unionByName(periodic)
            .groupBy("piece")
            .agg(F.sort_array(F.collect_set(segment_range)).alias("cuts"))
        )
        schema = "doc_id long, version long, offset long, content binary, home long, echo boolean"
        regions = keep(
            map_batches(pieces.join(ranges_by_piece, "piece"), _region_rows, schema)
        )
    return regions, metrics["crowded"] > 0


def _segment_rows(batches: Batches, window: int, anchor: int) -> Batches:
    """Yield each piece's segments. Runs of periodic duplicates are merged, with a null anchor."""
    for chunk in iter_chunks(batches, "content"):
        data, bounds = flatten_bytes(chunk["content"])
        segments = split_into_segments(data, bounds, window, anchor)
        is_periodic = find_periodic_duplicates(data, segments)
        first_indices, ends = merge_spans(
            segments.starts,
            segments.ends,
            segments.texts,
            is_periodic,
            np.cumsum(~is_periodic),
        )
        text_indices = segments.texts[first_indices]
        yield pa.record_batch(
            {
                "piece": chunk["piece"].take(text_indices),
                "anchor": pa.array(
                    segments.anchors[first_indices], mask=is_periodic[first_indices]
                ),
                "start": (segments.starts[first_indices] - bounds[text_indices]).astype(
                    np.int32
                ),
                "end": (ends - bounds[text_indices]).astype(np.int32),
            }
        )


def _region_rows(batches: Batches) -> Batches:
    """Extract the byte ranges in each piece's `cuts`, merging adjacent ones in the same bucket."""
    for chunk in iter_chunks(batches, "content"):
        data, bounds = flatten_bytes(chunk["content"])
        starts, ends, buckets, is_periodic = chunk["cuts"].flatten().flatten()
        piece_indices = group_indices(chunk["cuts"].value_lengths().to_numpy())
        sizes = np.diff(bounds)[piece_indices]
        starts = np.minimum(starts, sizes)
        ends = np.minimum(ends, sizes)
        is_hot = np.asarray(buckets.is_null())
        merge_keys = (
            np.asarray(buckets.fill_null(0)),
            np.asarray(is_periodic),
            is_hot,
            np.cumsum(is_hot),
        )
        first_indices, ends = merge_spans(starts, ends, piece_indices, *merge_keys)
        piece_indices, starts = piece_indices[first_indices], starts[first_indices]
        content = data[concat_ranges(bounds[piece_indices] + starts, ends - starts)]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(piece_indices) for name in DOCUMENT_KEYS},
                "offset": chunk["offset"].to_numpy()[piece_indices] + starts,
                "content": binary_array(content, lengths_to_bounds(ends - starts)),
                "home": buckets.take(first_indices),
                "echo": is_periodic.take(first_indices),
            }
        )


def _search_shards(batches: Batches, window: int) -> Batches:
    for shard in _rebatch_by_bucket(batches):
        lengths = np.diff(flatten_bytes(shard["content"])[1])
        is_duplicate = np.asarray(shard["echo"]) | _find_duplicate_regions(shard)
        yield _build_span_batch(shard.filter(is_duplicate), 0, lengths[is_duplicate])
        shard = shard.filter(~is_duplicate)
        region_indices, starts = _find_duplicate_windows(shard, window)
        first_indices, ends = merge_spans(starts, starts + window, region_indices)
        yield _build_span_batch(
            shard.drop_columns("content").take(region_indices[first_indices]),
            starts[first_indices],
            ends,
        )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Rebatch rows sorted by bucket into shards of about SHARD_BYTES, never splitting a bucket."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket_starts = run_starts(rows["home"].to_numpy())
        shard_starts = bucket_starts[
            run_starts(flatten_bytes(rows["content"])[1][bucket_starts] // SHARD_BYTES)
        ]
        for start, stop in zip(shard_starts, shard_starts[1:]):
            yield rows[start:stop]
        pending = [rows[start:] for start in shard_starts[-1:]]
    yield from pending


def _region_sort_keys(shard: pa.RecordBatch) -> np.ndarray:
    """Return an integer key for each region's start that sorts by doc_id, then by offset."""
    doc_ranks = np.unique(shard["doc_id"], return_inverse=True)[1]
    return (doc_ranks << 32) + shard["offset"].to_numpy()


def _find_duplicate_regions(shard: pa.RecordBatch) -> np.ndarray:
    """Flag exact duplicates of earlier regions, which can be left out of the suffix array."""
    sort_keys = _region_sort_keys(shard)
    return sort_keys > sort_keys[pc.index_in(shard["content"], shard["content"])]


def _find_duplicate_windows(
    shard: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the region index and relative offset of each window that occurs earlier in the shard.

    Identical windows are adjacent in the suffix array and share a prefix of at least `window` bytes.
    """
    data, bounds = flatten_bytes(shard["content"])
    order = suffix_array(data)
    groups = np.cumsum((permuted_common_prefixes(data, order) < window)[order])
    region_indices = group_indices(np.diff(bounds))
    starts = np.arange(len(data)) - bounds[region_indices]
    sort_keys = _region_sort_keys(shard)[region_indices] + starts
    is_full_window = (starts + window <= np.diff(bounds)[region_indices])[order]
    order = order[is_full_window]
    group_starts = run_starts(groups[is_full_window])
    sort_keys = sort_keys[order]
    earliest = np.repeat(
        np.minimum.reduceat(sort_keys, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    duplicate_positions = np.sort(order[sort_keys > earliest])
    return region_indices[duplicate_positions], starts[duplicate_positions]


def _build_span_batch(
    regions: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    offsets = regions["offset"].to_numpy()
    key_columns = {name: regions[name] for name in DOCUMENT_KEYS}
    return pa.record_batch(
        {**key_columns, "start": offsets + starts, "end": offsets + ends}
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into one array, merging adjacent and overlapping spans.

    With starts and ends sorted independently, a merged span closes wherever the next start is
    greater than the current end.
    """
    sorted_bounds = [
        F.sort_array(F.collect_list(edge)).alias(f"{edge}s")
        for edge in ("start", "end")
    ]
    last_index = F.size("ends") - 1
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: (i == last_index) | (end < F.get("starts", i + 1))
    )
    merged = F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))
    return (
        spans.groupBy(*DOCUMENT_KEYS)
        .agg(*sorted_bounds)
        .select(*DOCUMENT_KEYS, merged.alias("spans"))
    )


def _bytes_if_has_spans(text: Column) -> Column:
    return F.when(F.col("spans").isNotNull(), text.cast("binary"))


def _remove_spans_from_bytes(contents: pa.Array, spans: pa.Array) -> pa.Array:
    rows = _iter_retained_parts(contents, spans)
    return pa.array([parts and b"".join(parts) for parts in rows], pa.binary())


def _remove_spans_from_text(contents: pa.Array, spans: pa.Array) -> pa.Array:
    rows = _iter_retained_parts(contents, spans)
    texts = [
        parts and "".join(part.decode(errors="ignore") for part in parts)
        for parts in rows
    ]
    return pa.array(texts, pa.string())


def _iter_retained_parts(
    contents: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for content, doc_spans in zip(contents.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in doc_spans or [] for bound in span.values()),
            None,
        ]
        yield doc_spans and [
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
