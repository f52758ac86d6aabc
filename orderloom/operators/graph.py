"""Hierarchy traversal and connected components at any depth, in a logarithmic number of joins.

Each pass is materialized before the next one reads it. This truncates the query plan, limits
recomputation after executor loss to one pass, and lets adaptive execution split partitions skewed
by high-degree nodes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.workspace import materialize, materialize_with_metrics

ID_ORDERED_PASSES = 2


def build_parent_links(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return a table's hierarchy as (node, parent), with dangling parent references set to null."""
    known_nodes = df.select(F.col(node_col).alias("parent"))
    raw_links = df.select(
        F.col(node_col).alias("node"), F.col(parent_col).alias("claimed")
    )
    children = raw_links.filter(F.col("claimed").isNotNull())
    child_links = children.join(
        known_nodes, F.col("claimed") == F.col("parent"), "left"
    ).drop("claimed")
    return child_links.union(raw_links.filter(F.col("claimed").isNull()))


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return (node, root, depth) for each node from `build_parent_links` that reaches a root.

    Uses pointer doubling: each pass points every unresolved node at its target's target. If a pass
    resolves nothing, the remaining nodes are in or below a cycle and are dropped.
    """
    is_root = F.col("parent").isNull()
    pointers = materialize(
        links.select(
            "node",
            F.coalesce("parent", "node").alias("target"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("settled"),
        )
    )
    resolved_batches = []
    while True:
        next_hops = reduce(DataFrame.union, resolved_batches, pointers).toDF(
            "target", "next", "further", "settled"
        )
        resolved_batches.append(pointers.filter("settled"))
        pointers, metrics = materialize_with_metrics(
            pointers.filter(~F.col("settled"))
            .drop("settled")
            .join(next_hops, "target")
            .select(
                "node",
                F.col("next").alias("target"),
                (F.col("depth") + F.col("further")).alias("depth"),
                "settled",
            ),
            settled=F.count_if("settled"),
            nodes=F.count("*"),
        )
        if metrics["settled"] in (0, metrics["nodes"]):
            resolved = reduce(
                DataFrame.union, resolved_batches, pointers.filter("settled")
            )
            return resolved.select("node", F.col("target").alias("root"), "depth")


def find_ancestors(links: DataFrame) -> DataFrame:
    """Return the transitive closure of `build_parent_links` output as (node, ancestor, distance).

    Each node is its own ancestor at distance 0. Every pair appears once, even in a cycle.
    """
    self_pairs = links.select(
        "node", F.col("node").alias("ancestor"), F.lit(0).alias("distance")
    )
    parent_pairs = links.filter(F.col("parent").isNotNull()).withColumn(
        "distance", F.lit(1)
    )
    pairs = self_pairs.union(parent_pairs)
    max_distance = 1
    while True:
        pairs, metrics = materialize_with_metrics(
            pairs, frontier=F.count_if(F.col("distance") == max_distance)
        )
        if not metrics["frontier"]:
            return pairs
        frontier = pairs.filter(F.col("distance") == max_distance).toDF(
            "node", "via", "so_far"
        )
        extended_pairs = frontier.join(
            pairs.toDF("via", "ancestor", "further"), "via"
        ).select("node", "ancestor", F.col("so_far") + F.col("further"))
        grouped = pairs.union(extended_pairs).groupBy("node", "ancestor")
        pairs = grouped.agg(F.min("distance").alias("distance"))
        max_distance = max_distance * 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node that an edge (a, b) connects to another node.

    Each component is labelled with one of its node IDs. Uses randomised contraction (Bögeholz,
    Brand and Todor, ICDE 2020): each pass merges every node into the lowest-hash node among itself
    and its neighbours. The edge count never grows, and each pass removes a constant fraction of the
    nodes, for long chains and large stars alike. The first ID_ORDERED_PASSES passes compare IDs
    instead of hashes, which immediately resolves the common case of stars centred on their
    smallest ID.
    """
    contractions = []
    for iteration in count():
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.filter(F.col("a") < F.col("b")).distinct(),
            edges=F.count("*"),
        )
        if not metrics["edges"]:
            break
        contractions.append(materialize(_find_min_neighbour(edges, iteration)))
        edges = (
            edges.join(contractions[-1].toDF("a", "new_a"), "a")
            .join(contractions[-1].toDF("b", "new_b"), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )
    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = contraction.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return (
            F.col(node_col)
            if seed < ID_ORDERED_PASSES
            else F.xxhash64(F.lit(seed), node_col)
        )

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )
