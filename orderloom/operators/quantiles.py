"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordered import add_running_sums


def rank_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count and rank each group's distinct values, for `discrete_quantile` to aggregate.

    Spark's built-in exact percentiles hold all of a group's values in one task's memory; this keeps
    them distributed. Nulls get a row and a `count` too, but are excluded from the ranking.
    """
    return rank_value_counts(rows.groupBy(*keys, value_col).count(), keys, value_col)


def rank_value_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Like `rank_values`, but for distinct values that already have a `count` column."""
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("count"))
    return add_running_sums(
        counts, keys, [value_col], {"rank": non_null_count}, few_groups=True
    )


def discrete_quantile(value_col: str, percent: int) -> Column:
    """Aggregate `rank_values` output to the value at rank ceil(n * percent / 100) of n values."""
    reaches_quantile = (F.col("rank_before") + F.col("count")) * 100 >= F.col(
        "rank_total"
    ) * percent
    return F.min(F.when(reaches_quantile, F.col(value_col)))
