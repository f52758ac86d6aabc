"""Top-k selection per group, with the limit pushed down before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's first `k` rows with a 1-based `rank`. `order` must break all ties.

    For `k` up to 1000, Spark applies the limit on both sides of the shuffle, so each task shuffles
    at most `k` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("long"))


def get_first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each group's first row according to `order`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_latest_per_group(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest `version_cols` values, treating null as lowest."""
    return get_first_per_group(rows, keys, [F.desc(name) for name in version_cols])


def first_available_ranks(used_ranks_col: str, k: int) -> Column:
    """Return the first `k` ranks that are not in the array column `used_ranks_col`.

    With m ranks used, the result lies within the first m + k, so the full ranking is not needed.
    """
    candidate_ranks = F.sequence(
        F.lit(1).cast("long"), (F.size(used_ranks_col) + k).cast("long")
    )
    return F.slice(F.array_except(candidate_ranks, used_ranks_col), 1, k)
