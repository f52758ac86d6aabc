"""Distributed, tile-based inversion of matrices of any size."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import integer_divide
from orderloom.sources.workspace import materialize, scratch_scope

TILE_SIZE = 1024
# Tiles are sparse: each non-zero cell is stored by its row-major index (row * tile size + column).
TILE_SCHEMA = "tile_i long, tile_j long, cells array<long>, values array<double>"


def invert_matrix(
    entries: DataFrame, size: int, max_tile_size: int = TILE_SIZE
) -> DataFrame:
    """Invert a square matrix. Both input and output are non-zero (i, j, value) entries.

    Indexes are zero-based, and duplicate entries for a cell are summed. Uses block Gauss-Jordan
    elimination with one pass per diagonal tile. Each task holds four tiles, and all-zero tiles are
    never stored. There is no pivoting, so the matrix must be diagonally dominant.
    """
    tiles_per_side = ceil(size / max_tile_size)
    tile_size = ceil(size / tiles_per_side)
    cell = F.struct(
        (F.col("i") % tile_size * tile_size + F.col("j") % tile_size).alias("cells"),
        "value",
    )
    # Pad the last tiles with the identity matrix.
    padding = entries.sparkSession.range(size, tiles_per_side * tile_size, 1, 1).select(
        "id", "id", F.lit(1.0)
    )
    tiles = (
        entries.union(padding)
        .groupBy(
            integer_divide("i", tile_size).alias("tile_i"),
            integer_divide("j", tile_size).alias("tile_j"),
        )
        .agg(F.collect_list(cell).alias("content"))
        .select(
            "tile_i", "tile_j", "content.cells", F.col("content.value").alias("values")
        )
    )
    all_indexes = F.sequence(F.lit(0).cast("long"), F.lit(tiles_per_side - 1))

    def explode_targets(index_col: str, pivot: int) -> Column:
        return F.explode(
            F.when(F.col(index_col) == pivot, all_indexes).otherwise(F.array(index_col))
        )

    with scratch_scope(entries.sparkSession) as materialize_result:
        for pivot in range(tiles_per_side):
            replicated = tiles.withColumn("to_i", explode_targets("tile_i", pivot))
            replicated = replicated.withColumn("to_j", explode_targets("tile_j", pivot))
            tiles = replicated.groupBy("to_i", "to_j").applyInArrow(
                _make_elimination_step(pivot, tile_size), TILE_SCHEMA
            )
            tiles = (
                materialize_result(tiles)
                if pivot == tiles_per_side - 1
                else materialize(tiles)
            )
    cells = tiles.select("tile_i", "tile_j", F.inline(F.arrays_zip("cells", "values")))
    return cells.select(
        (F.col("tile_i") * tile_size + integer_divide("cells", tile_size)).alias("i"),
        (F.col("tile_j") * tile_size + F.col("cells") % tile_size).alias("j"),
        F.col("values").alias("value"),
    ).filter(F.col("i") < size)


def _make_elimination_step(
    pivot: int, tile_size: int
) -> Callable[[pa.Table], pa.Table]:
    def eliminate(group: pa.Table) -> pa.Table:
        positions = zip(group["tile_i"].to_pylist(), group["tile_j"].to_pylist())
        sparse_tiles = dict(zip(positions, zip(group["cells"], group["values"])))

        def get_tile(*position: int) -> np.ndarray:
            if position not in sparse_tiles:
                return np.zeros((tile_size, tile_size))
            cells, values = (
                column.values.to_numpy() for column in sparse_tiles[position]
            )
            return np.bincount(cells, values, tile_size * tile_size).reshape(
                tile_size, tile_size
            )

        i = group["to_i"][0].as_py()
        j = group["to_j"][0].as_py()
        result = np.linalg.solve(
            get_tile(pivot, pivot),
            np.eye(tile_size) if j == pivot else get_tile(pivot, j),
        )
        if i != pivot:
            result = (0 if j == pivot else get_tile(i, j)) - get_tile(i, pivot) @ result
        cells = np.flatnonzero(result)
        row = {
            "tile_i": [i],
            "tile_j": [j],
            "cells": [cells],
            "values": [result.flat[cells]],
        }
        return pa.table(row).slice(0, len(cells))

    return eliminate
