"""Least-squares reconciliation of estimates for overlapping groups, so that their sums agree.

Given the summing matrix S, which maps cells to groups, and the base estimates b, the cell values x
solve S'Sx = S'b (Hyndman et al., 2011). S'S is dense, but a matrix-vector product only needs a sum
per group joined back to the cells. The system is therefore solved by conjugate gradients on
DataFrames, collecting only a few scalars per iteration.

Large groups would slow convergence. For a single chain of nested levels, the Sherman-Morrison
formula gives an exact inverse that is equally cheap to apply, and it is used as the preconditioner.

Cells that share all groups above the second level have the same `kind`. When there are few kinds,
one pass aggregates their coupling matrix, and the Woodbury identity turns that small system into an
initial solution that is exact up to rounding. Few or no iterations are then needed.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.operators.joins import with_group_totals
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Maps each level name to its grouping columns. The first level defines the cells, and the second
# should be the remaining level with the highest cardinality.
Levels = Mapping[str, Sequence[str]]

# Maximum number of kinds for the initial solution, which collects two numbers per pair of kinds.
MAX_KINDS = 1024


def build_group_keys(levels: Levels) -> Column:
    """Build a cell's group key per level: a struct of `level` and all columns, null if unused."""
    key_columns = dict.fromkeys(
        name for level_columns in levels.values() for name in level_columns
    )

    def build_key(level: str) -> Column:
        values = [
            F.when(F.lit(name in levels[level]), F.col(name)).alias(name)
            for name in key_columns
        ]
        return F.struct(F.lit(level).alias("level"), *values)

    return F.array(*map(build_key, levels))


def reconcile(
    cells: DataFrame,
    estimates: DataFrame,
    levels: Levels,
    chain: Sequence[str],
    tolerance: float = 8e-4,
    max_kinds: int = MAX_KINDS,
) -> DataFrame:
    """Add a `reconciled` column to the `estimates` (group, base) of all groups of the cells.

    Groups are identified by `build_group_keys`. `chain` lists upper levels, each nested within the
    next; the more cells their groups contain, the fewer iterations are needed. With more than
    `max_kinds` kinds of cells, the solver starts from zero. In both cases, every value is within
    `tolerance` of the exact solution.
    """
    with scratch_scope(cells.sparkSession) as keep:
        indexed_estimates = materialize(
            estimates.withColumn("id", F.monotonically_increasing_id())
        )
        group_keys = build_group_keys(levels)
        level_index = F.col("place")
        ids = F.array(
            *[F.max(F.when(level_index == i, F.col("id"))) for i in range(len(levels))]
        )
        system = materialize(
            cells.select(
                group_keys[0].alias("cell"),
                F.posexplode(group_keys).alias("place", "group"),
            )
            .join(indexed_estimates, "group")
            .groupBy("cell")
            .agg(ids.alias("ids"), F.sum("base").cast("double").alias("residual"))
            .drop("cell")
        )
        solution, error = _initialise_solution(system, len(levels), max_kinds)
        if error > tolerance**2:
            solution = _solve(
                solution, len(levels), list(map(list(levels).index, chain)), tolerance
            )
        sums = (
            solution.select(F.explode("ids").alias("id"), "value")
            .groupBy("id")
            .sum("value")
        )
        return keep(
            indexed_estimates.join(sums.toDF("id", "reconciled"), "id").drop("id")
        )


def _initialise_solution(
    cells: DataFrame, depth: int, max_kinds: int
) -> tuple[DataFrame, float]:
    """Return the cells with an initial `value` and `residual`, and a total squared error bound."""
    spark, value = cells.sparkSession, F.col("value")
    keyed_cells = cells.withColumns(
        {"family": F.col("ids")[1], "upper": F.slice("ids", 3, depth)}
    )
    upper_ids = sorted(
        row.upper for row in keyed_cells.select("upper").distinct().take(max_kinds + 1)
    )
    if not 0 < len(upper_ids) <= max_kinds:
        return cells.withColumn("value", F.lit(0.0)), np.inf if upper_ids else 0.0

    def join_kind_values(name: str, values: np.ndarray) -> DataFrame:
        kind_lookup = spark.createDataFrame(
            pa.table({"upper": upper_ids, name: values})
        )
        return keyed_cells.join(F.broadcast(kind_lookup), "upper")

    upper_sums = _upper_pulls(
        join_kind_values("kind", np.arange(len(upper_ids))), np.array(upper_ids)
    )
    net_residual = F.col("residual") - F.col("pull")
    family_sum = (F.sum(net_residual) / (1 + F.count("*"))).alias("family_pull")
    with_sums = with_group_totals(
        join_kind_values("pull", upper_sums), "family", family_sum
    )
    initial = with_sums.select(
        *cells.columns, (net_residual - F.col("family_pull")).alias("value")
    )
    evaluated = _pool_group_sums(materialize(initial), value, _uniform_weights(depth))
    evaluated = evaluated.withColumn(
        "residual", F.col("residual") - value - F.col("pooled")
    )
    cells, metrics = materialize_with_metrics(
        evaluated.drop("pooled"), error=sum_or_zero(F.col("residual") ** 2)
    )
    return cells, metrics["error"]


def _upper_pulls(cells: DataFrame, upper_ids: np.ndarray) -> np.ndarray:
    """Return, for each `kind`, the sum of the reconciled values of its upper-level groups.

    Each `family` (second-level group) is eliminated from the system independently. It is aggregated
    to a single row with one entry per kind, regardless of how many cells it has.
    """
    left = F.col("one")
    right = F.col("other")
    denominator = F.col("load")
    same_kind = left["kind"] == right["kind"]
    entries = (
        cells.groupBy("family", "kind")
        .agg(
            F.count("*").cast("double").alias("cells"),
            F.sum("residual").alias("residual"),
        )
        .groupBy("family")
        .agg(
            F.collect_list(F.struct("kind", "cells", "residual")).alias("parts"),
            (1 + F.sum("cells")).alias("load"),
            F.sum("residual").alias("residual"),
        )
        .withColumn("one", F.explode("parts"))
        .withColumn("other", F.explode("parts"))
        .groupBy(left["kind"], right["kind"])
        .agg(
            sum_or_zero(left["cells"], same_kind)
            - F.sum(left["cells"] * right["cells"] / denominator),
            sum_or_zero(
                left["residual"] - left["cells"] * F.col("residual") / denominator,
                same_kind,
            ),
        )
    )
    rows, columns, couplings, residuals = (
        col.to_numpy() for col in entries.toArrow().columns
    )
    coupling_matrix = np.zeros((len(upper_ids), len(upper_ids)))
    coupling_matrix[rows, columns] = couplings
    shared_group_counts = (upper_ids[:, None] == upper_ids).sum(axis=-1)
    system = np.eye(len(upper_ids)) + coupling_matrix @ shared_group_counts
    return shared_group_counts @ np.linalg.solve(system, np.bincount(rows, residuals))


def _uniform_weights(depth: int) -> dict[int, Column]:
    return {level: F.lit(1.0) for level in range(1, depth)}


def _solve(
    cells: DataFrame, depth: int, chain: list[int], tolerance: float
) -> DataFrame:
    value, residual, direction, pooled = map(
        F.col, ("value", "residual", "direction", "pooled")
    )
    unit_weights = _uniform_weights(depth)
    damping = {level: F.col(f"damping_{level}") for level in chain}
    cells = _with_damping(cells, chain).withColumn("direction", F.lit(0.0))
    prev_error = 1.0
    while True:
        cells, metrics = materialize_with_metrics(
            _pool_group_sums(cells, residual, damping),
            error=sum_or_zero(residual * (residual - pooled)),
        )
        # The chain's matrix is a summand of the full one, so this bounds all groups' squared errors.
        if (error := metrics["error"]) <= tolerance**2:
            return cells
        updated = cells.withColumn(
            "direction", residual - pooled + error / prev_error * direction
        )
        cells, metrics = materialize_with_metrics(
            _pool_group_sums(updated, direction, unit_weights),
            curvature=sum_or_zero(direction * (direction + pooled)),
        )
        step = error / metrics["curvature"]
        prev_error = error
        cells = cells.withColumns(
            {
                "value": value + step * direction,
                "residual": residual - step * (direction + pooled),
            }
        )


def _with_damping(cells: DataFrame, chain: list[int]) -> DataFrame:
    """Add weights such that the chain matrix's inverse is the identity minus `_pool_group_sums`."""
    cells = cells.withColumn("share", F.lit(1.0))
    share = F.col("share")
    for level in chain:
        members = cells.withColumn("id", F.col("ids")[level])
        with_totals = with_group_totals(members, "id", (1 + F.sum(share)).alias("load"))
        updates = {
            f"damping_{level}": share / F.sqrt("load"),
            "share": share / F.col("load"),
        }
        cells = materialize(with_totals.withColumns(updates).drop("id", "load"))
    return cells.drop("share")


def _pool_group_sums(
    cells: DataFrame, amount: Column, weights: dict[int, Column]
) -> DataFrame:
    """Set `pooled` to the sum over a cell's groups of weight * the group's weighted `amount` sum."""
    cells = cells.drop("pooled")
    weight = F.col("weight")
    entries = [
        F.struct(F.col("ids")[level].alias("id"), level_weight.alias("weight"))
        for level, level_weight in weights.items()
    ]
    members = cells.select("*", F.inline(F.array(*entries)))
    with_sums = with_group_totals(members, "id", F.sum(weight * amount).alias("sum"))
    return with_sums.groupBy(cells.columns).agg(
        F.sum(weight * F.col("sum")).alias("pooled")
    )
