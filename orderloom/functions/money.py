"""Helpers for monetary amounts, which are summed and compared as decimals and output as doubles.

Decimal sums do not depend on row order, so ties and threshold checks are deterministic across
runs and cluster sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions.columns import ColumnOrName, to_column, coalesce_zero


def hundredths(value: ColumnOrName, digits: int = 22) -> Column:
    """Cast a double to a decimal of scale 2, rounding half away from zero; null if not finite."""
    value = to_column(value)
    return F.when(F.abs(value) < float("inf"), value.cast(DecimalType(digits, 2)))


def net_amount(amount: ColumnOrName, discount: ColumnOrName) -> Column:
    """Apply a fractional discount to an amount, treating a null amount or discount as 0."""
    return coalesce_zero(
        F.coalesce(to_column(amount) * (1 - to_column(discount)), to_column(amount))
    )


def money_as_double(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use as the final step of a report."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
