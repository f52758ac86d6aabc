"""Skew-tolerant window calculations.

A Spark window processes each group in a single task, which becomes a bottleneck when one group has
a large share of the rows. These operators detect such hot groups first and use a plain window for
the rest. Hot rows are range-partitioned evenly by (keys, order). The window runs within each
partition, and results are then corrected with values from the group's earlier partitions. Only the
first and last group of a partition can span a boundary, so the corrections amount to at most two
rows per shuffle partition and are safe to broadcast.

Pass `few_groups=True` when every group is large, as with regions or segments. This skips hot key
detection and range-partitions all rows, so the input is computed once rather than two or three
times. Otherwise, `like` can supply a cheaper DataFrame with the same hot keys, such as the base
table, to run detection on instead.

`order` should break all ties: tied rows are indistinguishable and stay in the same partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, coalesce_zero
from orderloom.operators.skew import detect_hot_keys
from orderloom.session import shuffle_partitions
from orderloom.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def add_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: dict[str, ColumnOrName],
    *,
    few_groups: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a running sum and a group total for each named amount.

    `<name>_before` sums it over the group's preceding rows, and `<name>_total` over all its rows.
    """

    def build_sums(
        window: WindowSpec, order: Sequence, amounts: dict
    ) -> dict[str, Column]:
        frames = {
            "before": _preceding_rows_frame(window.orderBy(*order)),
            "total": window,
        }
        return {
            f"{name}_{suffix}": coalesce_zero(F.sum(amount).over(frame))
            for name, amount in amounts.items()
            for suffix, frame in frames.items()
        }

    def apply_plain(cold_rows: DataFrame) -> DataFrame:
        return cold_rows.withColumns(
            build_sums(Window.partitionBy(*keys), order, amounts)
        )

    def apply_partitioned(hot_rows: DataFrame) -> DataFrame:
        partitioned = _range_partition(hot_rows, keys, order)
        partial_sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        carry_sums = build_sums(
            Window.partitionBy("_group"), ["_slice"], {name: name for name in amounts}
        )
        carry_expr = F.struct(
            *[value.alias(name) for name, value in carry_sums.items()]
        )
        results = build_sums(Window.partitionBy(*keys, "_slice"), order, amounts)
        for name in amounts:
            before_col = f"{name}_before"
            total_col = f"{name}_total"
            results[before_col] += coalesce_zero(f"_carried.{before_col}")
            results[total_col] = F.coalesce(f"_carried.{total_col}", results[total_col])
        with_carry = _carry_across_partitions(
            partitioned, keys, partial_sums, carry_expr
        ).withColumns(results)
        return with_carry.select(*rows.columns, *results)

    return (
        apply_partitioned(rows)
        if few_groups
        else _apply_by_group_size(rows, keys, like, apply_plain, apply_partitioned)
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    few_groups: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    with_counts = add_running_sums(
        rows, keys, order, {"rows": F.lit(1)}, few_groups=few_groups, like=like
    )
    return with_counts.select(
        *rows.columns,
        (F.col("rows_before") + 1).alias("position"),
        F.col("rows_total").alias("group_size"),
    )


def add_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the maximum `value` in the group's preceding rows, or null if none."""

    def preceding_max(value: ColumnOrName, window: WindowSpec) -> Column:
        return F.max(value).over(_preceding_rows_frame(window))

    def apply_plain(cold_rows: DataFrame) -> DataFrame:
        return cold_rows.withColumn(
            name, preceding_max(value, Window.partitionBy(*keys).orderBy(*order))
        )

    def apply_partitioned(hot_rows: DataFrame) -> DataFrame:
        partitioned = _range_partition(hot_rows, keys, order)
        carry_expr = preceding_max(
            "peak", Window.partitionBy("_group").orderBy("_slice")
        )
        local_max = preceding_max(
            value, Window.partitionBy(*keys, "_slice").orderBy(*order)
        )
        with_carry = _carry_across_partitions(
            partitioned, keys, [F.max(value).alias("peak")], carry_expr
        )
        return with_carry.select(
            *rows.columns, F.greatest(local_max, "_carried").alias(name)
        )

    return _apply_by_group_size(rows, keys, None, apply_plain, apply_partitioned)


def carry_over(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    *,
    backward: bool = False,
    keep_copies: bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` with the last non-null `value` in the group's preceding rows.

    With `backward=True`, use the first one in the following rows instead. For a non-nullable value,
    these are `lag` and `lead`. With `keep_copies=False`, rows in hot groups are deduplicated.
    """
    sort_order = [F.desc(column) if backward else F.asc(column) for column in order]

    def last_non_null(value: ColumnOrName, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_preceding_rows_frame(window))

    def apply_plain(cold_rows: DataFrame) -> DataFrame:
        return cold_rows.withColumn(
            name, last_non_null(value, Window.partitionBy(*keys).orderBy(*sort_order))
        )

    def apply_partitioned(hot_rows: DataFrame) -> DataFrame:
        partitioned = _range_partition(
            hot_rows if keep_copies else hot_rows.distinct(), keys, sort_order
        )
        last_by = F.min_by if backward else F.max_by
        last_value = last_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(
            "closing"
        )
        carry_expr = last_non_null(
            "closing", Window.partitionBy("_group").orderBy("_slice")
        )
        local_value = last_non_null(
            value, Window.partitionBy(*keys, "_slice").orderBy(*sort_order)
        )
        with_carry = _carry_across_partitions(
            partitioned, keys, [last_value], carry_expr
        )
        return with_carry.select(
            *rows.columns, F.coalesce(local_value, "_carried").alias(name)
        )

    return _apply_by_group_size(rows, keys, like, apply_plain, apply_partitioned)


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None,
    apply_plain: Transform,
    apply_partitioned: Transform,
) -> DataFrame:
    if not keys:
        return apply_partitioned(rows)
    is_hot = detect_hot_keys(rows if like is None else like, keys)
    if is_hot is None:
        return apply_plain(rows)
    return apply_plain(rows.filter(~is_hot)).unionByName(
        apply_partitioned(rows.filter(is_hot))
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    # Range bounds are sampled, so materialize the partitions to keep them stable across passes.
    repartitioned = rows.repartitionByRange(*keys, *order)
    materialized = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    # Structs compare equal on null fields, so a null key is a group like any other.
    return materialized.withColumn("_group", F.struct(*keys) if keys else F.lit(0))


def _carry_across_partitions(
    partitioned: DataFrame,
    keys: Sequence[str],
    aggregates: list[Column],
    carry_expr: Column,
) -> DataFrame:
    """Add `_carried` to the rows of each partition's first and last group.

    `carry_expr` is a window expression over those groups' per-partition `aggregates`.
    """
    boundary_rows = partitioned
    if keys:
        bounds = partitioned.groupBy("_slice").agg(
            F.min("_group").alias("_first"), F.max("_group").alias("_last")
        )
        is_boundary_group = (F.col("_group") == F.col("_first")) | (
            F.col("_group") == F.col("_last")
        )
        boundary_rows = partitioned.join(F.broadcast(bounds), "_slice").filter(
            is_boundary_group
        )
    summaries = boundary_rows.groupBy("_slice", "_group").agg(*aggregates)
    corrections = summaries.select("_slice", "_group", carry_expr.alias("_carried"))
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(partitioned.sparkSession), "_slice"
    )
    return repartitioned.join(F.broadcast(corrections), ["_slice", "_group"], "left")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
