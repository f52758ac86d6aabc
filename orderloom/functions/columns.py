"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(and_, conditions, F.lit(True))


def all_not_null(*col_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null if none match."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, to_column(value)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Perform integer division without losing precision on large operands."""
    return F.call_function("div", to_column(numerator), F.lit(denominator))
