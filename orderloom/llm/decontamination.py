"""Detect benchmark contamination in documents using only DataFrame functions.

An item has leaked into a document if the document contains at least a `threshold` fraction of the
item's word shingles. Jaccard similarity is unsuitable, since a short item scores low against a long
document that contains it. Following LSH Ensemble (Zhu et al., VLDB 2016), items are partitioned by
size and each partition is probed with its own MinHash signatures (a set's smallest hashes).

- A short item's signature has more hashes than a match can be missing. A long item's only needs
  enough to keep the false negative probability within MISS_PROBABILITY, so it stays bounded.
- A partition's `ceiling` is the largest hash that any of its items needs. Document signatures are
  truncated there, so partitions with longer items use a smaller fraction of a document's hashes.
- Boilerplate shared by many items, such as an instruction, would pair them all with every document
  that contains it. It is included in a signature only if it is enough for a match on its own. This
  loses no matches, since the bound holds for any subset of an item's shingles.

Pairs with enough signature overlap become candidates and are verified against the actual shingles.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide, safe_divide
from orderloom.llm.documents import text_or_empty, texts_by_id, exclude_documents
from orderloom.llm.words import UNSPACED_BLOCKS
from orderloom.operators.joins import filter_by_ids, with_group_totals
from orderloom.operators.ranking import get_first_per_group
from orderloom.sources.workspace import materialize, working_space

_UNSPACED = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_BLOCKS.values()
)
_SPACED = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]"
WORD = rf"{_SPACED}+|[\p{{L}}\p{{M}}\p{{N}}]"

# Maximum ratio between the shingle counts of a partition's largest and smallest items.
PARTITION_SPAN = 4
MISS_PROBABILITY = 1e-9
# Require one extra matching hash per this many shingles, where the ceiling allows.
SHINGLES_PER_HIT = 16
# Shingles that occur in more items than this are treated as non-distinctive boilerplate.
MAX_DISTINCTIVE_FREQUENCY = 8
# Partitions are broadcast while their cumulative size, including shingles, is within this limit.
BROADCAST_BYTES = 64 << 20


def find_leaks(
    docs: DataFrame, items: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each (item_id, text) item found in a document.

    Words are lowercased runs of letters, digits and marks; in scripts without spaces, each
    character is a word. An item shorter than `width` words is a single shingle and matches wherever
    its words appear consecutively. Null texts and texts without words never match. Duplicate rows
    count once, and the best match is reported for an id with several texts. A null `item_id` is
    treated as a regular id, while rows with a null `doc_id` are skipped. Other columns are ignored,
    and the result is empty if either input is empty.

    The corpus is scanned twice, and the first pass shuffles only candidate ids. Partitions too
    large to broadcast require an extra scan that shuffles the signatures.
    """
    with working_space(docs.sparkSession) as persist_result:
        item_ids = _get_nonempty_items(items).select("item", "item_id").distinct()
        return persist_result(
            _overlaps(_get_text_versions(docs), items, width, threshold)
            .filter("leaked")
            .join(item_ids, "item")
            .groupBy("doc_id", "item_id")
            .agg(F.max("containment").alias("containment"))
        )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    uncut: DataFrame | None = None,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows whose id is reported by `find_leaks`, preserving all columns.

    Passage deduplication can hide a leak by removing an item's boilerplate instruction but leaving
    its question. If `uncut` provides the original documents, any that originally contained an item
    is also dropped, unless none of the item's shingles remain and a better or earlier copy survived
    deduplication. Only the `uncut` texts that have since changed need a separate search.
    """
    texts = _get_text_versions(docs)
    with working_space(docs.sparkSession) as persist_result:
        if uncut is not None:
            texts = texts.unionByName(_get_previous_versions(texts, uncut))
        overlaps = (
            _overlaps(texts, items, width, threshold)
            .groupBy("doc_id", "item")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("leaked", "current", "containment")
                ]
            )
        )
        leaks = materialize(overlaps.filter("leaked"))
        best_matches = get_first_per_group(
            leaks, ["item"], [F.desc("containment"), "doc_id"]
        )
        leaked_ids = persist_result(
            leaks.filter("current").union(best_matches).select("doc_id").distinct()
        )
    return exclude_documents(docs, leaked_ids)


def _get_text_versions(docs: DataFrame, current: bool = True) -> DataFrame:
    return texts_by_id(docs).withColumns(
        {"version": F.xxhash64("text"), "current": F.lit(current)}
    )


def _get_previous_versions(texts: DataFrame, uncut: DataFrame) -> DataFrame:
    """Return the versions in `uncut` whose id is still in `texts` but whose text has changed."""
    previous = _get_text_versions(uncut, current=False)
    key = ["doc_id", "version"]
    current_keys = materialize(texts.select(key))
    retained = previous.select(key).join(current_keys, "doc_id", "left_semi")
    return materialize(
        filter_by_ids(previous, retained.join(current_keys, key, "left_anti"))
    )


def _overlaps(
    texts: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compute `containment` and the `leaked` flag for each candidate pair and document version."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and width at least 1"
        )
    index, partitions = _build_item_index(items, width, Fraction(str(threshold)))
    cumulative_bytes = accumulate(partition.bytes for partition in partitions)
    n_broadcast = sum(size <= BROADCAST_BYTES for size in cumulative_bytes)

    def probe_partitions(
        group: list[Row], hint: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        group_items = index.filter(
            F.col("partition").isin([row.partition for row in group])
        )
        probes = group_items.select(
            "partition", "item", "hits_needed", F.explode("signature")
        )
        probes = hint(probes.withColumnRenamed("col", "minimum"))
        return _document_signatures(texts, group).join(probes, ["partition", "minimum"])

    join_plans = (partitions[:n_broadcast], F.broadcast), (
        partitions[n_broadcast:],
        lambda df: df,
    )
    candidates = materialize(
        reduce(DataFrame.union, [probe_partitions(*plan) for plan in join_plans])
        .groupBy("doc_id", "item", "hits_needed")
        .agg(F.count_distinct("minimum").alias("hits"))
        .filter(F.col("hits") >= F.col("hits_needed"))
        .select("doc_id", "item")
    )
    widths = {partition.width for partition in partitions} or {width}
    shingles = _bind_once(
        _words(), lambda words: F.concat(*[_shingles(words, n) for n in widths])
    )
    doc_shingles = filter_by_ids(texts, candidates.select("doc_id").distinct())
    doc_shingles = doc_shingles.select(
        "doc_id", "version", "current", shingles.alias("shingles")
    )
    # Use explode_outer so Spark does not recompute the shingles just to check for an empty array.
    doc_shingles = doc_shingles.withColumn("shingle", F.explode_outer("shingles")).drop(
        "shingles"
    )
    if n_broadcast == len(partitions):
        item_shingles = index.select(F.explode("shingles").alias("shingle"))
        doc_shingles = doc_shingles.join(
            F.broadcast(item_shingles), "shingle", "left_semi"
        )
    return _verify_candidates(candidates.join(index, "item"), doc_shingles)


def _verify_candidates(candidates: DataFrame, doc_shingles: DataFrame) -> DataFrame:
    """Count shared shingles with a join, so a text is read once however many items it matches."""
    shared = F.col("count")
    shingle = F.explode("shingles").alias("shingle")
    return (
        candidates.select("doc_id", "item", "needed", "size", shingle)
        .join(doc_shingles.distinct(), ["doc_id", "shingle"])
        .groupBy("doc_id", "version", "current", "item", "needed", "size")
        .count()
        .withColumns(
            {"containment": shared / F.col("size"), "leaked": shared >= F.col("needed")}
        )
    )


def _get_nonempty_items(items: DataFrame) -> DataFrame:
    """Return the items that contain words. Items with identical text share one `item` key."""
    text = F.make_valid_utf8(text_or_empty())
    keyed_items = items.select(
        "item_id", F.xxhash64(text).alias("item"), text.alias("text")
    )
    return keyed_items.filter(F.col("text").rlike(WORD))


def _build_item_index(
    items: DataFrame, width: int, share: Fraction
) -> tuple[DataFrame, list[Row]]:
    """Index each distinct item's shingles and signature, with the match count required for each.

    Also return the partitions in ascending byte size. There are at most `width` plus a few.
    """
    size = F.col("size")
    n_distinctive = F.col("telling")
    max_missing = F.col("size") - F.col("needed")
    # A match is very unlikely to miss a whole band of distinctive hashes, even over `size` trials.
    band = F.ceil(
        safe_divide(
            F.log(size) - log(MISS_PROBABILITY),
            F.log(safe_divide(n_distinctive, max_missing)),
        )
    )
    band = (
        F.when(n_distinctive > max_missing, F.least(band, max_missing + 1))
        .otherwise(max_missing + 1)
        .cast("int")
    )
    size_class = F.floor(
        F.log(float(PARTITION_SPAN), F.greatest(n_distinctive, F.lit(1)) + 0.5)
    )
    index = materialize(
        _hash_items(items, width)
        .withColumn(
            "needed", integer_divide(size * share.numerator - 1, share.denominator) + 1
        )
        .withColumns(
            {"band": band, "partition": (F.col("width") + size_class).cast("int")}
        )
    )
    ceiling = F.max(F.array_max(F.slice("hashes", 1, F.col("band")))).alias("ceiling")
    partitions = sorted(
        index.groupBy("partition", "width")
        .agg(F.sum("bytes").alias("bytes"), ceiling)
        .collect(),
        key=lambda partition: (partition.bytes, partition.partition),
    )
    ceilings = {partition.partition: partition.ceiling for partition in partitions}
    ceiling_lookup = F.lit(
        [ceilings.get(i, 0) for i in range(max(ceilings, default=0) + 1)]
    )
    target_length = F.least(
        n_distinctive, max_missing + 1 + integer_divide(size, SHINGLES_PER_HIT)
    ).cast("int")
    eligible_hashes = F.filter(
        F.slice("hashes", 1, target_length),
        lambda h: h <= F.get(ceiling_lookup, "partition"),
    )
    length = F.greatest(F.size(eligible_hashes), "band")
    signatures = {
        "signature": F.slice("hashes", 1, length),
        "hits_needed": F.greatest(
            length - max_missing, integer_divide(length, F.col("band"))
        ),
    }
    return index.withColumns(signatures), partitions


def _hash_items(items: DataFrame, width: int) -> DataFrame:
    """Compute each item's shingle `hashes`: distinctive ones ascending, then boilerplate ones."""
    tokenized = (
        _get_nonempty_items(items)
        .select("item", "text")
        .distinct()
        .withColumn("words", _words())
    )
    with_width = tokenized.withColumn("width", F.least(F.size("words"), F.lit(width)))
    words = F.col("words")
    item_width = F.col("width")
    size = F.size("shingles").cast("long")
    hashes = _bind_once(
        _hash_words(words), lambda hashed: _map_ngrams(hashed, item_width, F.xxhash64)
    )
    item_hashes = with_width.select(
        "item", F.explode(F.array_distinct(hashes)).alias("hash")
    )
    sort_key = F.struct(
        F.greatest("users", F.lit(MAX_DISTINCTIVE_FREQUENCY)).alias("users"), "hash"
    )
    estimated_bytes = F.octet_length("text").cast("long") * width + 64 * size
    return (
        with_group_totals(item_hashes, "hash", F.count("*").alias("users"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(sort_key))["hash"].alias("hashes"),
            F.count_if(F.col("users") <= MAX_DISTINCTIVE_FREQUENCY).alias("telling"),
        )
        .join(with_width.withColumn("shingles", _shingles(words, item_width)), "item")
        .withColumns({"size": size, "bytes": estimated_bytes})
        .drop("text", "words")
    )


def _document_signatures(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Return (doc_id, partition, minimum) for each document hash up to the partition's ceiling."""

    def build_signatures(words: Column, width: int) -> Column:
        def partition_signature(hashes: Column, row: Row) -> Column:
            minima = F.filter(hashes, lambda h: h <= row.ceiling)
            return F.struct(
                F.lit(row.partition).alias("partition"), minima.alias("minima")
            )

        same_width = [partition for partition in partitions if partition.width == width]
        hashes = _map_ngrams(words, width, F.xxhash64)
        return _bind_once(
            hashes,
            lambda hashes: F.array(
                *[partition_signature(hashes, row) for row in same_width]
            ),
        )

    empty = F.array().cast("array<struct<partition int, minima array<long>>>")
    widths = sorted({partition.width for partition in partitions})
    signatures = _bind_once(
        _hash_words(_words()),
        lambda words: F.concat(empty, *[build_signatures(words, n) for n in widths]),
    )
    return (
        texts.select("doc_id", signatures.alias("signatures"))
        .select("doc_id", F.inline_outer("signatures"))
        .select("doc_id", "partition", F.explode("minima").alias("minimum"))
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(words: Column, width: Column | int) -> Column:
    return F.array_distinct(
        _map_ngrams(words, width, lambda ngram: F.array_join(ngram, " "))
    )


def _map_ngrams(
    words: Column, width: Column | int, func: Callable[[Column], Column]
) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.transform(starts, lambda start: func(F.slice(words, start, width)))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda argument so it is evaluated once, however often `func` uses it."""
    return F.transform(F.array(value), func)[0]
