"""Community detection in a weighted graph using the Louvain method (Blondel et al., 2008).

In each pass, every node finds the neighbouring community with the highest modularity gain. Many
nodes move at once and their moves can conflict, so a pass is accepted only if modularity increases.
When little gain remains, each community is contracted into one node of a smaller graph and the
process repeats. Every step is a join or aggregation over arcs (directed edges), so no task collects
a hub's neighbours. Each pass is materialized before the next reads it.

Results are deterministic because weights are summed as integers and sampling is hash-based.
"""

from fractions import Fraction
from itertools import count
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import with_group_totals
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Bounds on the fraction of nodes that may move in one pass. The fraction is halved whenever a pass
# achieves less than MIN_GAIN_RATIO of its estimated modularity gain.
MAX_MOVE_FRACTION = 0.75
MIN_MOVE_FRACTION = 0.1
MIN_GAIN_RATIO = 0.05


class _CommunityState(NamedTuple):
    """A community assignment with its modularity and candidate moves.

    `nodes` holds each node's `community`, `strength` and best `target`. `promised` is the estimated
    modularity gain of all moves combined, and `keenest` is the node with the highest gain.
    """

    nodes: DataFrame
    modularity: Fraction
    promised: Fraction
    keenest: int


def detect_communities(edges: DataFrame, tolerance: float = 0.003) -> DataFrame:
    """Return (node, strength, community, size) for each node in the edge list (a, b, weight).

    Weights must be positive integers, and `strength` is a node's weighted degree. Each community is
    internally connected, is labelled with its lowest node ID, and has `size` nodes. The search
    stops once the estimated modularity gain of all moves combined is at most `tolerance`.
    """
    with scratch_scope(edges.sparkSession) as retain:
        edges, metrics = materialize_with_metrics(
            edges.select("a", "b", "weight"), sum=sum_or_zero("weight")
        )
        arcs = _aggregate_arcs(edges.union(edges.select("b", "a", "weight")))
        members = arcs.groupBy("node").agg(F.sum("weight").alias("strength"))
        members = members.withColumn("community", F.col("node"))
        while metrics["sum"] and (
            community_map := _run_local_moves(arcs, 2 * metrics["sum"], tolerance)
        ):
            members = _relabel_nodes(members, "community", community_map)
            relabelled_arcs = _relabel_nodes(
                _relabel_nodes(arcs, "node", community_map), "other", community_map
            )
            arcs = _aggregate_arcs(relabelled_arcs.select("node", "other", "weight"))
        return retain(_split_disconnected_communities(materialize(members), edges))


def _aggregate_arcs(arcs: DataFrame) -> DataFrame:
    """Sum arc weights per (node, other), adding a zero-weight self-loop to nodes without one."""
    arcs = arcs.toDF("node", "other", "weight")
    with_self_loops = arcs.select(
        "node", F.stack(F.lit(2), "other", "weight", "node", F.col("weight") * 0)
    )
    aggregated = (
        with_self_loops.toDF(*arcs.columns)
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(aggregated)


def _relabel_nodes(df: DataFrame, col_name: str, community_map: DataFrame) -> DataFrame:
    return (
        df.join(community_map.toDF(col_name, "_new"), col_name)
        .drop(col_name)
        .withColumnRenamed("_new", col_name)
    )


def _run_local_moves(
    arcs: DataFrame, volume: int, tolerance: float
) -> DataFrame | None:
    """Move nodes until convergence and return (node, community), or None if nothing improved."""
    with scratch_scope(arcs.sparkSession) as retain:
        singletons = arcs.groupBy("node").agg(F.sum("weight").alias("strength"))
        initial = best = _evaluate_moves(
            arcs, singletons.withColumn("community", F.col("node")), volume
        )
        move_fraction, seeds, get_modularity = (
            MAX_MOVE_FRACTION,
            count(),
            attrgetter("modularity"),
        )
        if initial.promised > tolerance:
            best = max(
                initial,
                _evaluate_moves(arcs, _merge_singletons(initial.nodes), volume),
                key=get_modularity,
            )
        while best.promised > tolerance and (
            move_fraction >= MIN_MOVE_FRACTION or best is initial
        ):
            # Always move the highest-gain node, so a small enough sample guarantees an improvement.
            is_sampled = F.pmod(
                F.xxhash64(F.lit(next(seeds)), "node"), F.lit(1024)
            ) < int(move_fraction * 1024)
            should_move = is_sampled | (F.col("node") == best.keenest)
            community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = _evaluate_moves(
                arcs, best.nodes.withColumn("community", community), volume
            )
            if (
                candidate.modularity - best.modularity
                < MIN_GAIN_RATIO * move_fraction * best.promised
            ):
                move_fraction /= 2
            best = max(best, candidate, key=get_modularity)
        return (
            None if best is initial else retain(best.nodes.select("node", "community"))
        )


def _merge_singletons(nodes: DataFrame) -> DataFrame:
    """Initialise communities by moving each singleton to its `target`'s destination.

    This avoids joining a community that the target has just left. Two nodes that target each other
    merge at the lower ID. The step saves several passes over the arcs.
    """

    def with_next_target(moves: DataFrame) -> DataFrame:
        return moves.join(
            moves.select("node", "target").toDF("target", "onward"), "target"
        )

    mutual_target = F.when(F.col("onward") == F.col("node"), F.least("node", "target"))
    target = F.coalesce(mutual_target, "target").alias("target")
    resolved = with_next_target(
        with_next_target(nodes).select("node", "strength", target)
    )
    return materialize(
        resolved.select("node", "strength", F.col("onward").alias("community"))
    )


def _evaluate_moves(arcs: DataFrame, nodes: DataFrame, volume: int) -> _CommunityState:
    """Compute the current modularity and each node's best move.

    Scores (`merit`) are exact integers: modularity scaled by `volume`**2 / 2.
    """
    nodes = nodes.select("node", "community", "strength")
    # Re-emit the join key as an aggregate so that Spark can still split a skewed community.
    volumes = nodes.groupBy("community").agg(F.max("community"), F.sum("strength"))
    is_current = F.col("target") == F.col("community")
    strength = F.col("strength").cast("decimal(18)")
    volume_without_node = (
        F.col("volume") - F.when(is_current, F.col("strength")).otherwise(0)
    ).cast("decimal(18)")
    score = F.col("pull").cast("decimal(18)") * volume - strength * volume_without_node
    best_move = F.max(F.struct(score.alias("merit"), is_current, "target"))
    gain = F.col("merit") - F.col("own_merit")
    scored_nodes, metrics = materialize_with_metrics(
        arcs.join(nodes.drop("strength").toDF("other", "target"), "other")
        .groupBy("node", "target")
        .agg(
            F.sum("weight").alias("weight"),
            sum_or_zero("weight", F.col("node") != F.col("other")).alias("pull"),
        )
        .join(volumes.drop("community").toDF("target", "volume"), "target")
        .join(nodes, "node")
        .groupBy(nodes.columns)
        .agg(
            best_move["target"].alias("target"),
            best_move["merit"].alias("merit"),
            F.max(F.when(is_current, score)).alias("own_merit"),
            sum_or_zero("weight", is_current).alias("inside"),
            sum_or_zero("volume", is_current).alias("own_volume"),
        ),
        inside=sum_or_zero("inside"),
        expected=sum_or_zero(strength * F.col("own_volume")),
        promised=sum_or_zero(gain),
        keenest=F.max_by("node", F.struct(gain, "node")),
    )
    modularity = Fraction(
        metrics["inside"] * volume - int(metrics["expected"]), volume**2
    )
    estimated_gain = Fraction(2 * int(metrics["promised"]), volume**2)
    return _CommunityState(scored_nodes, modularity, estimated_gain, metrics["keenest"])


def _split_disconnected_communities(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never lowers modularity."""
    labels = members.select("node", "community")
    internal_edges = edges.join(labels.toDF("a", "home"), "a").join(
        labels.toDF("b", "home"), ["b", "home"]
    )
    components = members.join(
        connected_components(internal_edges), "node", "left"
    ).select("node", "strength", F.coalesce("component", "node").alias("part"))
    aggregates = F.min("node").alias("community"), F.count("*").alias("size")
    return with_group_totals(materialize(components), "part", *aggregates).drop("part")
