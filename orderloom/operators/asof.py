"""As-of join: match each row to the nearest earlier or later row of another table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, to_column, all_not_null
from orderloom.operators.ordered import carry_over


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    prefer: ColumnOrName | None = None,
    strict: bool = False,
    forward: bool = False,
    within: timedelta | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to the latest right row at or before its time, as the struct `match`.

    `match` holds the right row's non-key columns. It is null if there is no such row, if that row
    is more than `within` away, or if a join key is null. `strict` excludes equal timestamps, and
    `forward` matches the earliest following row instead. Ties between right rows with the same
    timestamp go to the highest `prefer` (an integer or boolean). Left rows must be distinct;
    duplicates on the right are allowed.

    Both tables are unioned into one timeline and the match is forward- or backward-filled. No row
    pairs are generated, so the cost is one sort regardless of skew in keys or time.
    For `like`, see `orderloom.operators.ordered`.
    """
    sign = -1 if forward else 1
    tiebreaker = F.lit(0) if prefer is None else to_column(prefer)
    left_rows = left.withColumns(
        {
            "_time": F.col(left_time),
            "_turn": F.lit(-sign if strict else sign),
            "_tie": F.xxhash64(*left.columns),
        }
    )
    candidates = right.filter(all_not_null(*keys, right_time)).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_turn"),
        (tiebreaker.cast("long") * sign).alias("_tie"),
        F.struct(*[name for name in right.columns if name not in keys]).alias(
            "_candidate"
        ),
    )
    timeline = left_rows.unionByName(candidates, allowMissingColumns=True)
    order_by = ["_time", "_turn", "_tie"]
    options = {"backward": forward, "keep_copies": False, "like": like}
    matched = carry_over(
        timeline, keys, order_by, F.col("_candidate"), "match", **options
    )
    time_gap = F.abs(F.col("_time") - F.col("match")[right_time])
    within_tolerance = (
        time_gap.isNotNull() if within is None else time_gap <= F.lit(within)
    )
    return matched.filter(F.col("_turn") != 0).select(
        *left.columns, F.when(within_tolerance, F.col("match")).alias("match")
    )
