"""Jaccard similarity self-join on document word shingles, using an LSH forest.

Two documents are linked if their similarity meets the threshold. There are no false positives. The
false negative probability is at most 1 - `ForestConfig.recall`, and far lower above the threshold.

1. Deduplicate documents with identical shingles into one text with a count of `copies`.
2. Skip texts that share no forest node at the depth required for the target recall.
3. Group the other texts by their best-connected neighbour, the leader (the `camp` column is the
   group key). Jaccard distance is a metric, so texts within half the allowed distance of their
   leader, the group's core, are all linked to each other. A dense group of any size thus costs one
   comparison per text. If link counts are not needed, the core is every text linked to the leader.
4. Split groups into blocks of bounded size. Two blocks that share a node form a tile, for which one
   task traverses the forest's tries and verifies the candidates exactly. Each pair of texts belongs
   to just one tile, which emits a row per text rather than per pair.
5. Prefix-filter texts in hot nodes, where templated pages collide without being linked. Such a text
   is sent only to tiles where its rarest shingles make a link possible, so no links are lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import all_not_null, coalesce_zero, integer_divide
from orderloom.llm.buffers import binary_array, flatten_bytes
from orderloom.llm.documents import texts_by_id, exclude_documents
from orderloom.llm.lsh_forest import DEPTH, ForestConfig
from orderloom.llm.runtime import map_groups, map_texts
from orderloom.llm.shingles import ShingleSets, intersection_sizes, shingle_sets
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import salted_join, with_group_totals
from orderloom.operators.ranking import get_first_per_group
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    working_space,
)

# Minimum weight of a text in shingles, which also bounds the number of texts per block.
MIN_WEIGHT = 512

LINK_COUNTS_SCHEMA = "text_id long, root long, links long"
LINK_PAIRS_SCHEMA = "left_id long, right_id long, similarity double"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: shingle `width` in words, similarity `threshold`, and search parameters.

    Texts with over `crowd` collisions are prefix-filtered. This and block size affect only cost.
    """

    width: int = 5
    threshold: float = 0.8
    forest: ForestConfig = ForestConfig()
    block_shingles: int = 1 << 19
    crowd: int = 32

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6)


def cluster_similar_documents(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    *,
    count_links: bool = True
) -> DataFrame:
    """Cluster documents by similarity and return (doc_id, text_id, class_id, n_links) for each.

    `text_id` is the smallest id with identical shingles, `class_id` is the smallest id in the
    connected component, and `n_links` counts the other directly linked documents, including exact
    duplicates. Short, empty and null texts link only to their duplicates (see `shingle_sets`). A
    repeated id yields one row, for its text with the lowest hash. Other columns are ignored, and
    empty input returns no rows. Disabling `count_links` omits `n_links` and finds the same clusters
    with fewer comparisons.
    """
    with working_space(docs.sparkSession) as persist_result:
        fingerprints, texts = _distinct_texts(docs, join)
        nodes, neighbours = _find_neighbours(docs, texts, join)
        core_threshold = (1 + join.share) / 2 if count_links else join.share
        groups = _assign_groups(_flag_core_members(neighbours, core_threshold), join)
        candidate_blocks = _assign_candidate_blocks(nodes, neighbours, groups, join)
        tile_counts = _search(
            candidate_blocks,
            neighbours,
            partial(_link_counts, join=join),
            LINK_COUNTS_SCHEMA,
        )
        clusters = _connected_components(
            materialize(tile_counts.union(_summarize_cores(groups)))
        )
        results = texts.join(clusters, "text_id", "left").select(
            "fingerprint",
            "text_id",
            F.coalesce("class_id", "text_id").alias("class_id"),
            (coalesce_zero("links") + F.col("copies") - 1).alias("n_links"),
        )
        clustered = fingerprints.join(results, "fingerprint").drop("fingerprint")
        return persist_result(clustered if count_links else clustered.drop("n_links"))


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return linked texts as (left_id, right_id, similarity), and a (doc_id, text_id) mapping.

    Ids and edge cases follow `cluster_similar_documents`, and the smaller id is on the left. A
    group of near duplicates produces quadratically many pairs, which that function only counts.
    """
    with working_space(docs.sparkSession) as persist_result:
        fingerprints, texts = _distinct_texts(docs, join)
        nodes, neighbours = _find_neighbours(docs, texts, join)
        groups = _assign_groups(neighbours.withColumn("core", F.lit(False)), join)
        candidate_blocks = _assign_candidate_blocks(nodes, neighbours, groups, join)
        pairs = _search(
            candidate_blocks,
            neighbours,
            partial(_link_pairs, join=join),
            LINK_PAIRS_SCHEMA,
        )
        return persist_result(pairs), persist_result(
            fingerprints.join(texts, "fingerprint").select("doc_id", "text_id")
        )


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, preserving all columns."""
    clusters = cluster_similar_documents(docs, join, count_links=False)
    return exclude_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("class_id"))
    )


def _distinct_texts(
    docs: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and the first document's LSH labels per fingerprint."""
    schema = "struct<fingerprint binary, labels binary>"
    sketch = map_texts(partial(_sketch, join=join), schema, F.col("text")).alias(
        "sketch"
    )
    sketched = texts_by_id(docs).select(
        "doc_id", F.xxhash64("text").alias("version"), sketch
    )
    deduped = get_first_per_group(sketched, ["doc_id"], ["version"])
    doc_sketches = materialize(deduped.select("doc_id", "version", "sketch.*"))
    first = F.min(
        F.struct(F.col("doc_id").alias("text_id"), "version", "labels")
    ).alias("first")
    texts = doc_sketches.groupBy("fingerprint").agg(F.count("*").alias("copies"), first)
    return (
        doc_sketches.select("doc_id", "fingerprint"),
        materialize(texts.select("fingerprint", "copies", "first.*")),
    )


def _sketch(texts: pa.Array, join: JaccardJoinConfig) -> pa.Array:
    sets = shingle_sets(texts, join.width)
    shingles_per_text = np.split(sets.members, sets.bounds[1:-1])
    fingerprints = [
        blake2b(shingles, digest_size=16).digest() for shingles in shingles_per_text
    ]
    labels = join.forest.labels(sets)
    packed = binary_array(labels.ravel(), np.arange(len(labels) + 1) * labels[0].size)
    return pa.StructArray.from_arrays(
        [pa.array(fingerprints), packed], ["fingerprint", "labels"]
    )


def _find_neighbours(
    docs: DataFrame, texts: DataFrame, join: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (text_id, node) for shared LSH nodes, and those texts with leader and shingles."""
    depth = join.forest.meeting_depth(join.threshold)
    prefixes = [
        F.xxhash64(F.lit(tree), F.substring("labels", tree * DEPTH + 1, depth))
        for tree in range(join.forest.trees)
    ]
    text_nodes = texts.select("text_id", F.explode(F.array(*prefixes)).alias("node"))
    nodes = materialize(
        with_group_totals(text_nodes, "node", F.count("*").alias("mates")).filter(
            F.col("mates") > 1
        )
    )
    with_degree = nodes.withColumn(
        "ties", F.sum("mates").over(Window.partitionBy("text_id"))
    )
    best_leader = F.max(F.struct("ties", F.col("text_id").alias("leader"))).alias(
        "best"
    )
    # Nodes with the same leader contain mostly the same texts, so count only the largest one.
    is_hot = (F.sum("mates") > join.crowd).alias("crowded")
    candidates = materialize(
        with_group_totals(with_degree, "node", best_leader)
        .repartition("text_id")
        .groupBy("text_id", "best")
        .agg(F.max("mates").alias("mates"))
        .groupBy("text_id")
        .agg(F.max("best")["leader"].alias("leader"), is_hot)
        .join(texts.drop("fingerprint"), "text_id")
    )
    key = ["text_id", "version"]
    sources = (
        texts_by_id(docs)
        .select("doc_id", F.xxhash64("text"), "text")
        .toDF(*key, "text")
    )
    shingles = map_texts(
        lambda chunk: shingle_sets(chunk, join.width).to_arrow(),
        "array<long>",
        F.col("text"),
    )
    deduped = get_first_per_group(sources.join(candidates, key), key, ["copies"])
    return nodes, materialize(
        deduped.select(
            "text_id",
            "copies",
            "labels",
            "leader",
            "crowded",
            shingles.alias("shingles"),
        )
    )


def _flag_core_members(neighbours: DataFrame, share: Fraction) -> DataFrame:
    leaders = neighbours.select("text_id", "shingles").toDF("leader", "centre")
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("centre")
    with_leader = salted_join(neighbours.drop("labels"), leaders, "leader")
    return with_leader.withColumn("core", _meets_threshold(overlap, total_size, share))


def _summarize_cores(groups: DataFrame) -> DataFrame:
    """Return each core's link counts in the tile output format, plus a row connecting its leader."""
    cores = groups.filter("core").withColumn("root", F.least("eldest", "leader"))
    leaders = cores.filter(F.col("text_id") == F.col("eldest")).select(
        "leader", "root", F.lit(0)
    )
    return cores.select(
        "text_id", "root", F.col("camp_copies") - F.col("copies")
    ).union(leaders)


def _meets_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, share: Fraction
):
    """Check whether overlap / (total_size - overlap) >= `share` using integer arithmetic."""
    return (
        overlap * (share.numerator + share.denominator) >= total_size * share.numerator
    )


def _assign_groups(neighbours: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Assign each text a group (`camp`) by leader and core flag, a `block`, and group totals."""
    size = F.greatest(F.size("shingles"), F.lit(MIN_WEIGHT))
    weight = F.least(size, F.lit(join.block_shingles)).alias("weight")
    group_key = F.xxhash64("leader", "core").alias("camp")
    assigned = neighbours.select(
        "text_id", "copies", "leader", "core", "crowded", group_key, weight
    )
    with_totals = with_group_totals(
        materialize(assigned),
        "camp",
        F.ceil(F.sum("weight") / join.block_shingles).alias("blocks"),
        F.sum("copies").alias("camp_copies"),
        F.min("text_id").alias("eldest"),
    )
    block = F.xxhash64("camp", F.pmod(F.xxhash64("text_id"), "blocks"))
    return materialize(with_totals.withColumn("block", block))


def _assign_candidate_blocks(
    nodes: DataFrame, neighbours: DataFrame, groups: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return (text_id, block, their_block) for each block that may contain a match for a text."""
    node_groups = nodes.join(groups, "text_id")
    # When both texts are in hot nodes, match on group only. Prefix filtering picks the blocks.
    other_block = F.when(~(F.col("crowded") & F.col("visitor")), F.col("block"))
    node_blocks = (
        node_groups.withColumn("visitor", F.explode(F.lit([True, False])))
        .select("node", "visitor", "camp", other_block)
        .toDF("node", "crowded", "other", "their_block")
        .distinct()
    )
    collisions, metrics = materialize_with_metrics(
        node_groups.join(node_blocks, ["node", "crowded"])
        .filter(~F.col("core") | (F.col("camp") != F.col("other")))
        .select("text_id", "camp", "block", "other", "their_block")
        .distinct(),
        in_crowds=F.count_if(~all_not_null("their_block")),
    )
    blocks = collisions.filter(all_not_null("their_block")).select(
        "text_id", "block", "their_block"
    )
    if not metrics["in_crowds"]:
        return blocks
    hot_collisions = collisions.filter(~all_not_null("their_block")).drop("their_block")
    return materialize(
        blocks.union(
            _prefix_filter_blocks(hot_collisions, neighbours, join.share)
        ).distinct()
    )


def _prefix_filter_blocks(
    collisions: DataFrame, neighbours: DataFrame, share: Fraction
) -> DataFrame:
    """Select the blocks of colliding groups that share a prefix shingle and pass the size bounds.

    The smaller text of a linked pair has `room` >= its own `size` at their first shared shingle, so
    a text that fails this check is never joined to blocks in which every text also fails it.
    """
    hot_texts = collisions.select("text_id", "camp", "block").distinct()
    prefixes = _get_prefix_shingles(
        neighbours.join(hot_texts, "text_id", "left_semi"), share
    )
    fits_own_size = F.col("room") >= F.col("size")
    prefixes = materialize(
        prefixes.join(hot_texts, "text_id").withColumn("roomy", fits_own_size)
    )
    block_index = materialize(
        prefixes.groupBy("shingle", "camp", "block")
        .agg(F.min("size"), F.max("room"), F.bool_or("roomy"))
        .toDF(
            "shingle", "other", "their_block", "least_size", "most_room", "open_to_all"
        )
        .withColumn("roomy", F.explode(F.lit([True, False])))
        .filter(F.col("roomy") | F.col("open_to_all"))
    )
    return (
        prefixes.join(collisions.select("text_id", "other"), "text_id")
        .join(block_index, ["shingle", "other", "roomy"])
        .filter(
            (F.col("least_size") <= F.col("room"))
            & (F.col("size") <= F.col("most_room"))
        )
        .select("text_id", "block", "their_block")
    )


def _get_prefix_shingles(texts: DataFrame, share: Fraction) -> DataFrame:
    """Return (text_id, size, shingle, room) for shingles that could be the rarest one a link shares.

    The overlap is then limited to that shingle and the text's more frequent ones. `room` is the
    largest partner size for which this overlap meets the threshold (Xiao et al., WWW 2008).
    """
    size = F.size("shingles").cast("long").alias("size")
    text_shingles = texts.select(
        "text_id", size, F.explode("shingles").alias("shingle")
    )
    shared = materialize(
        text_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("text_id").orderBy(F.desc("count"), "shingle")
    max_overlap = F.col("most").cast("long")
    max_partner_size = integer_divide(
        max_overlap * (share.numerator + share.denominator), share.numerator
    ) - F.col("size")
    return (
        text_shingles.join(shared, "shingle")
        .withColumn("most", F.row_number().over(frequency_window))
        .filter(max_overlap * share.denominator >= F.col("size") * share.numerator)
        .select("text_id", "size", "shingle", max_partner_size.alias("room"))
    )


def _search(
    seats: DataFrame,
    neighbours: DataFrame,
    report: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle each text's labels and shingles to its assigned tiles and apply `report` per tile."""
    block = F.col("block")
    other_block = F.col("their_block")
    tiled = seats.select(
        "text_id",
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )
    return map_groups(
        tiled.join(neighbours, "text_id"), ["low", "high"], report, schema
    )


def _verify_pairs(
    tile: pa.Table, join: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and the similarity of each linked pair in a tile."""
    sets = ShingleSets.from_arrow(tile["shingles"].combine_chunks())
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    sizes = sets.sizes
    max_overlap = np.minimum.outer(sizes[left], sizes[right])
    eligible = _meets_threshold(
        max_overlap, np.add.outer(sizes[left], sizes[right]), join.share
    )
    if np.array_equal(left, right):
        eligible = np.triu(eligible, 1)
    if not eligible.any():
        return left[:0], right[:0], np.zeros(0)
    labels = flatten_bytes(tile["labels"].combine_chunks())[0].reshape(
        len(tile), -1, DEPTH
    )
    candidates = join.forest.climb(
        labels[left], labels[right], eligible, join.threshold
    )
    left, right = (
        side[indices] for side, indices in zip((left, right), np.nonzero(candidates))
    )
    overlap = intersection_sizes(sets, left, right)
    total_size = sizes[left] + sizes[right]
    linked = _meets_threshold(overlap, total_size, join.share)
    return left[linked], right[linked], (overlap / (total_size - overlap))[linked]


def _link_pairs(tile: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    left, right, similarity = _verify_pairs(tile, join)
    ids = np.sort(tile["text_id"].to_numpy()[[left, right]], axis=0)
    return pa.table({"left_id": ids[0], "right_id": ids[1], "similarity": similarity})


def _link_counts(tile: pa.Table, join: JaccardJoinConfig) -> pa.Table:
    """Return each linked text's matching document count and its component's minimum id in a tile."""
    tile = tile.sort_by("text_id")
    left, right, _ = _verify_pairs(tile, join)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    ids = tile["text_id"].to_numpy()
    linked = links > 0
    return pa.table(
        {"text_id": ids[linked], "root": ids[roots[linked]], "links": links[linked]}
    )


def _connected_components(link_counts: DataFrame) -> DataFrame:
    """Merge the link counts from all tiles and cores into (text_id, class_id, links).

    A text with several roots connects them, so only the much smaller graph of roots is contracted.
    """
    text_window = Window.partitionBy("text_id")
    edges = link_counts.select(
        F.col("root").alias("a"), F.min("root").over(text_window).alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "root")
    cluster_ids = with_group_totals(
        components, "component", F.min("root").alias("class_id")
    )
    return (
        link_counts.groupBy("text_id")
        .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
        .join(cluster_ids, "root", "left")
        .select("text_id", F.coalesce("class_id", "root").alias("class_id"), "links")
    )
