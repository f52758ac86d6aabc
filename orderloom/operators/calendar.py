"""Date spines and other scaffold tables, so that empty periods show up as zeros.

A calendar's size depends on the time span rather than the data volume, so a window over it can run
in a single task once the facts are aggregated to one row per period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import coalesce_zero
from orderloom.functions.dates import month_start, calendar_months_between


def create_values_df(spark: SparkSession, col_name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from a short sequence of values."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )


def first_day(df: DataFrame, time_col: str) -> DataFrame:
    """Return a single row whose `first_day` is the earliest date in `time_col`."""
    return df.agg(F.to_date(F.min(time_col)).alias("first_day"))


def explode_days(df: DataFrame, end_date: date) -> DataFrame:
    """Repeat each row for every `day` from its `first_day` through `end_date`."""
    offsets = _explode_offsets(df, F.datediff(F.lit(end_date), "first_day"))
    day = F.date_add("first_day", "_offset")
    return offsets.withColumn("day", day).drop("first_day", "_offset")


def explode_months(df: DataFrame, end_date: date) -> DataFrame:
    """Repeat each row for every `month` from the month of `first_day` through that of `end_date`."""
    offsets = _explode_offsets(
        df, calendar_months_between("first_day", F.lit(end_date))
    )
    month = F.add_months(month_start("first_day"), "_offset")
    return offsets.withColumn("month", month).drop("first_day", "_offset")


def sum_active_spans(
    spans: DataFrame, calendar: DataFrame, period_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Sum `amount_cols` over the spans that are active in each calendar row's period.

    A span covers the half-open interval [`start`, `end`), and a null `end` means it is ongoing. The
    calendar's other columns are join keys shared with the spans, and it must extend back to the
    earliest start. Each span is added to a running sum at its start and subtracted at its end, so
    it produces two rows regardless of its length.
    """
    keys = [name for name in calendar.columns if name != period_col]
    boundary_events = F.array(
        F.struct(F.col("start").alias(period_col), F.lit(1).alias("sign")),
        F.struct(F.col("end").alias(period_col), F.lit(-1).alias("sign")),
    )
    deltas = (
        spans.filter(F.col("end").isNull() | (F.col("start") < F.col("end")))
        .select(*keys, *amount_cols, F.inline(boundary_events))
        .groupBy(*keys, period_col)
        .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in amount_cols])
    )
    running_window = Window.partitionBy(*keys).orderBy(period_col)
    return calendar.join(deltas, [*keys, period_col], "left").withColumns(
        {name: coalesce_zero(F.sum(name).over(running_window)) for name in amount_cols}
    )


def _explode_offsets(df: DataFrame, last_offset: Column) -> DataFrame:
    offsets = F.when(last_offset >= 0, F.sequence(F.lit(0), last_offset))
    return df.withColumn("_offset", F.explode(offsets))
