"""The skyline operator (Börzsönyi, Kossmann and Stocker, ICDE 2001): find non-dominated rows.

Distinct points are bucketed into a quantile grid. A whole cell is pruned if its best corner is
weakly dominated by another cell's worst corner, and the grid is rebuilt on the remaining points for
as long as pruning is effective. The number of remaining points still grows with the input. Up to
three criteria are handled by divide and conquer, without pairwise comparison (Kung, Luccio and
Preparata, JACM 1975). With more criteria, points are compared in blocks of bounded size, and only
between cells whose corners do not rule out dominance.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import all_of, all_not_null
from orderloom.operators.ordered import add_row_numbers, add_running_max
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Corners are collected for at most this many cells. Small grids have about CELL_ROWS rows per cell.
MAX_CELLS = 4096
CELL_ROWS = 16
BLOCK_ROWS = 256
QUANTILES = 64


def skyline(
    df: DataFrame, criteria: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the Pareto-optimal rows, those that no other row dominates.

    A row dominates another if it is at least as high in all `criteria` and higher in at least one.
    Criteria are numeric and compared exactly. Rows that tie on all criteria are kept or dropped
    together, and rows with a null in any criterion are excluded.
    """
    with scratch_scope(df.sparkSession) as keep:
        df = materialize(df.filter(all_not_null(*criteria)))
        points, cell_sizes, cell_pairs = _prune_dominated_cells(
            df.select(*criteria).distinct(), criteria
        )
        if len(criteria) <= 3:
            dominated = _find_dominated_by_bisection(points, criteria)
        else:
            dominated = _find_dominated_by_blocks(
                points, criteria, cell_sizes, cell_pairs, block_rows
            )
        non_dominated = materialize(points.join(dominated, list(criteria), "left_anti"))
        return keep(
            df.join(non_dominated, list(criteria), "left_semi").select(df.columns)
        )


def _prune_dominated_cells(
    points: DataFrame, criteria: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the remaining points with their `_cell`, and each cell's `_size` and `_rival` cells.

    A `_rival` of a cell is any cell that may contain a point dominating one of its points.
    """
    spark = points.sparkSession
    percentages = F.expr(
        f"array({', '.join(f'{step / QUANTILES}D' for step in range(QUANTILES))})"
    )
    quantiles = {
        name: F.percentile_approx(F.col(name).cast("double"), percentages)
        for name in criteria
    }
    corners = [F.struct(F.min(name), F.max(name)) for name in criteria]
    while True:
        points, metrics = materialize_with_metrics(
            points.drop("_cell"), _size=F.count("*"), **quantiles
        )
        points = points.withColumn(
            "_cell", _grid_cell_id(metrics.pop("_size"), metrics)
        )
        cells = points.groupBy("_cell").agg(F.count("*"), *corners).collect()
        cell_ids, sizes = (
            np.array([cell[:2] for cell in cells], np.int64).reshape(-1, 2).T
        )
        worst, best = _rank_corners([cell[2:] for cell in cells], len(criteria))
        keep_mask = ~(
            _is_weakly_dominated(best, worst) & (cell_ids[:, None] != cell_ids)
        ).any(axis=1)
        points = points.filter(F.col("_cell").isin(cell_ids[keep_mask].tolist()))
        if 2 * sizes[keep_mask].sum() >= sizes.sum():
            break
    cell_ids = cell_ids[keep_mask]
    may_be_dominated = _is_weakly_dominated(worst[keep_mask], best[keep_mask])
    cell_idx, other_idx = np.nonzero(may_be_dominated)
    return (
        points,
        spark.createDataFrame(pa.table({"_cell": cell_ids, "_size": sizes[keep_mask]})),
        spark.createDataFrame(
            pa.table({"_cell": cell_ids[cell_idx], "_rival": cell_ids[other_idx]})
        ),
    )


def _grid_cell_id(size: int, quantiles: dict[str, list[float] | None]) -> Column:
    exponent = 1 / len(quantiles)
    num_bins = min(
        ceil((size / CELL_ROWS) ** exponent),
        int((MAX_CELLS + 0.5) ** exponent),
        QUANTILES,
    )
    cell_id = F.lit(0).cast("long")
    for name, values in quantiles.items():
        edges = [values[QUANTILES * step // num_bins] for step in range(1, num_bins)]
        cell_id = cell_id * num_bins + sum(
            (F.col(name).cast("double") >= edge).cast("int") for edge in edges
        )
    return cell_id


def _rank_corners(corners: list[tuple], num_criteria: int) -> np.ndarray:
    """Return the cells' worst and best corners as dense ranks within each criterion."""
    values = np.array(corners, object).reshape(-1, num_criteria, 2).transpose(1, 2, 0)
    ranks = [
        np.unique(bounds, return_inverse=True)[1].reshape(bounds.shape)
        for bounds in values
    ]
    return np.stack(ranks, axis=-1)


def _is_weakly_dominated(corners: np.ndarray, other_corners: np.ndarray) -> np.ndarray:
    return (corners[:, None] <= other_corners).all(axis=-1)


def _find_dominated_by_bisection(
    points: DataFrame, criteria: Sequence[str]
) -> DataFrame:
    """Find which of n distinct points are dominated, using log2(n) rows each for any skyline size.

    With the points sorted in descending order, a point can only be dominated by an earlier one.
    The order is bisected recursively, so any two points fall in opposite halves of exactly one
    partition. Each partition is scanned in descending order of the second criterion. A lower-half
    point is dominated unless its third criterion exceeds the running maximum of the upper half.
    """
    names = [f"criterion{i}" for i in range(len(criteria))]
    second = F.col(names[len(names) // 2])
    third = F.col(names[-1])
    ranked = add_row_numbers(
        points.select(*criteria).toDF(*names), [], list(map(F.desc, names))
    )
    levels = F.sequence(F.lit(0), F.length(F.bin("group_size")) - 1)
    partitioned = (
        materialize(ranked)
        .withColumn("level", F.explode(levels))
        .withColumn("part", F.expr("shiftright(position, level + 1)"))
        .drop("group_size")
    )
    is_upper = F.bit_get("position", "level") == 0
    order_by = [second.desc(), "position"]
    with_max = add_running_max(
        partitioned, ["level", "part"], order_by, F.when(is_upper, third), "record"
    )
    return (
        with_max.filter(~is_upper & (F.col("record") >= third))
        .select(names)
        .toDF(*criteria)
        .distinct()
    )


def _find_dominated_by_blocks(
    points: DataFrame,
    criteria: Sequence[str],
    cell_sizes: DataFrame,
    cell_pairs: DataFrame,
    block_rows: int,
) -> DataFrame:
    def is_dominated(point: Column) -> Column:
        def dominates_point(other: Column) -> Column:
            return all_of(other[name] >= point[name] for name in criteria) & (
                other != point
            )

        return F.exists("_rivals", dominates_point)

    block_id = F.pmod(F.xxhash64(*criteria), F.ceil(F.col("_size") / block_rows)).alias(
        "_block"
    )
    blocks = materialize(
        points.join(F.broadcast(cell_sizes), "_cell")
        .groupBy("_cell", block_id)
        .agg(F.collect_list(F.struct(*criteria)).alias("_points"))
    )
    partition_keys = ["_cell", "_block", "_rival", "_their_block"]
    return (
        blocks.join(cell_pairs, "_cell")
        .join(blocks.toDF("_rival", "_their_block", "_rivals"), "_rival")
        .repartition(shuffle_partitions(points.sparkSession), *partition_keys)
        .select(F.inline(F.filter("_points", is_dominated)))
        .distinct()
    )
