"""Find the slices of a table that deviate most from its overall change.

A slice fixes some attributes to one value each. The lattice of slices is searched level by level,
as in SliceLine (Sagadeeva and Boehm, SIGMOD 2021), and a slice is expanded only if a descendant
could still rank in the top k. Pruning relies on two properties:

* No sub-slice can deviate by more than the total excess of the slice's positive-excess cells, or
  that of its negative-excess cells.
* An attribute that is redundant in a slice is also redundant in all of its descendants.

Excess values are compared as integers, so bounds and ties are exact.
"""

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import sum_or_zero
from orderloom.operators.ranking import top_k
from orderloom.sources.workspace import materialize_with_metrics

# Amounts have up to 24 digits. Their products would overflow a decimal, so they use two limbs.
INTEGER_DECIMAL_TYPE = "decimal(24,0)"
LIMB_BASE = 10**12

SUM_COLUMNS = ("rows", "before", "after", "rising_before", "rising_after")


def find_top_deviating_slices(
    rows: DataFrame, attributes: Sequence[str], k: int
) -> DataFrame:
    """(rank, *attributes, before, after, excess) for the `k` slices with most absolute excess.

    The rows have decimal amounts `before` and `after`. A slice's excess is how far its sum after
    lies above what the overall ratio makes of its sum before; that ratio is 1 if nothing came
    before. Attributes are never fixed to null, which stands for one that is not fixed. A slice is
    left out if it holds the same rows without one of its attributes. Ties go by the attributes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scale_factor = 10 ** max(
        rows.schema[name].dataType.scale for name in ("before", "after")
    )
    cells, totals = materialize_with_metrics(
        rows.groupBy(F.struct(*attributes).alias("cell")).agg(
            F.count("*").alias("rows"),
            *[
                (sum_or_zero(name) * scale_factor)
                .cast(INTEGER_DECIMAL_TYPE)
                .alias(name)
                for name in ("before", "after")
            ],
        ),
        **{name: sum_or_zero(name) for name in ("rows", "before", "after")},
    )
    before = int(totals["before"])
    after = int(totals["after"])
    growth = Fraction(after, before) if before else Fraction(1)
    candidates = reduce(
        DataFrame.union, _levels(cells, attributes, totals["rows"], growth, k)
    )
    magnitude = F.col("size.high").cast("double") * LIMB_BASE + F.col("size.low").cast(
        "double"
    )
    excess = F.when(_has_nonnegative_excess(growth), magnitude).otherwise(
        -magnitude
    ) / float(growth.denominator * scale_factor)
    return top_k(candidates, [], [F.desc("size"), "slice"], k).select(
        "rank",
        "slice.*",
        *[(F.col(name) / scale_factor).alias(name) for name in ("before", "after")],
        excess.alias("excess"),
    )


def _levels(
    cells: DataFrame, attributes: Sequence[str], rows: int, growth: Fraction, k: int
) -> list[DataFrame]:
    """Search the lattice and return the evaluated slices for each number of fixed attributes."""
    cells = cells.withColumns(
        {
            f"rising_{name}": F.when(_has_nonnegative_excess(growth), F.col(name))
            for name in ("before", "after")
        }
    )
    before, after, rising_before, rising_after = map(F.col, SUM_COLUMNS[1:])
    positive_bound = _size(rising_before, rising_after, growth)
    negative_bound = _size(before - rising_before, after - rising_after, growth)
    score_columns = {
        "size": _size(before, after, growth),
        "bound": F.greatest(positive_bound, negative_bound),
    }

    root_slice = _mask_attributes("cell", attributes, F.lit(0)).alias("slice")
    frontier = cells.limit(1).select(root_slice, F.lit(rows).alias("rows"))
    masks = [0]
    levels, top_scores = [], []
    for _ in attributes:
        level, metrics = materialize_with_metrics(
            _generate_child_slices(cells, attributes, frontier, masks).withColumns(
                score_columns
            ),
            masks=F.collect_set("mask"),
            bound=F.max("bound"),
        )
        levels.append(level)
        level_scores = (
            level.select("size.*").orderBy(F.desc("high"), F.desc("low")).take(k)
        )
        top_scores = sorted([*top_scores, *map(tuple, level_scores)], reverse=True)[:k]
        threshold = top_scores[-1] if len(top_scores) == k else (0, 0)
        if not metrics["masks"] or tuple(metrics["bound"]) < threshold:
            break
        frontier = level.filter(
            F.col("bound") >= _wide_integer(*map(_decimal_literal, threshold))
        )
        masks = list(metrics["masks"])
    return levels


def _generate_child_slices(
    cells: DataFrame, attributes: Sequence[str], frontier: DataFrame, masks: list[int]
) -> DataFrame:
    """Return the next-level slices whose parents are all in `frontier` and all have more rows.

    A slice's `mask` has one bit per fixed attribute. Each slice is generated from only one parent.
    """
    mask, bit = F.col("mask"), F.col("bit")

    def explode_attribute_bits(values: str) -> Column:
        not_null = [F.col(values)[name].isNotNull() for name in attributes]
        return F.explode(
            F.array(*[F.when(is_set, 1 << i) for i, is_set in enumerate(not_null)])
        )

    child_totals = (
        cells.withColumn("mask", F.explode(F.lit(masks)))
        .withColumn("slice", _mask_attributes("cell", attributes, mask))
        .join(frontier, "slice", "left_semi")
        .withColumn("bit", explode_attribute_bits("cell"))
        .filter(bit > mask)
        .groupBy(
            _mask_attributes("cell", attributes, mask + bit).alias("slice"),
            (mask + bit).alias("mask"),
        )
        .agg(*[sum_or_zero(name).alias(name) for name in SUM_COLUMNS])
    )
    return (
        child_totals.withColumn("bit", explode_attribute_bits("slice"))
        .filter(bit.isNotNull())
        .withColumn("parent", _mask_attributes("slice", attributes, mask - bit))
        .join(frontier.select("slice", "rows").toDF("parent", "parent_rows"), "parent")
        .filter(F.col("rows") < F.col("parent_rows"))
        .groupBy(child_totals.columns)
        .count()
        .filter(F.col("count") == F.bit_count(mask))
    )


def _mask_attributes(values: str, attributes: Sequence[str], mask: Column) -> Column:
    flags = [mask.bitwiseAND(1 << i) > 0 for i in range(len(attributes))]
    return F.struct(
        *[
            F.when(is_fixed, F.col(values)[name]).alias(name)
            for is_fixed, name in zip(flags, attributes)
        ]
    )


def _has_nonnegative_excess(growth: Fraction) -> Column:
    return _scaled_excess(F.col("before"), F.col("after"), growth)["high"] >= 0


def _size(before: Column, after: Column, growth: Fraction) -> Column:
    return F.greatest(
        _scaled_excess(before, after, growth), _scaled_excess(-before, -after, growth)
    )


def _scaled_excess(before: Column, after: Column, growth: Fraction) -> Column:
    """Return the excess multiplied by the denominator of `growth`."""
    limbs = zip(
        divmod(growth.denominator, LIMB_BASE), divmod(growth.numerator, LIMB_BASE)
    )
    before, after = before.cast(INTEGER_DECIMAL_TYPE), after.cast(INTEGER_DECIMAL_TYPE)
    return _wide_integer(
        *[
            after * _decimal_literal(denom) - before * _decimal_literal(numer)
            for denom, numer in limbs
        ]
    )


def _wide_integer(high: Column, low: Column) -> Column:
    """Encode high * LIMB_BASE + low as a struct that sorts in numeric order."""
    remainder = F.pmod(low, _decimal_literal(LIMB_BASE))
    high_with_carry = high + ((low - remainder) / _decimal_literal(LIMB_BASE)).cast(
        "decimal(32,0)"
    )
    return F.struct(
        high_with_carry.cast("decimal(38,0)").alias("high"),
        remainder.cast("long").alias("low"),
    )


def _decimal_literal(number: int | Decimal) -> Column:
    return F.lit(Decimal(number))
