"""Calendar arithmetic on wall-clock timestamps.

Source timestamps are timezone-naive (TIMESTAMP_NTZ). These helpers never cast them to
timezone-aware timestamps, so the session time zone and its DST gaps do not affect results.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, to_column

EPOCH = date(1970, 1, 1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a TIMESTAMP_NTZ."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def on_or_before(time_col: ColumnOrName, end_date: date) -> Column:
    """Match timestamps on or before `end_date`. Compares the raw column for predicate pushdown."""
    return to_column(time_col) < start_of_day(end_date + timedelta(days=1))


def in_date_range(time_col: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Match timestamps from `start_date` through `end_date`, including both days in full."""
    return (to_column(time_col) >= start_of_day(start_date)) & on_or_before(
        time_col, end_date
    )


def in_half_open_range(
    time_col: str, since: date | str | None, until: date | str | None
) -> Column:
    """Match dates or timestamps in [`since`, `until`). None leaves that side unbounded."""
    meets_lower_bound = F.col(time_col) >= str(since) if since else F.lit(True)
    return (
        meets_lower_bound & (F.col(time_col) < str(until))
        if until
        else meets_lower_bound
    )


def window_start(as_of: date, days: int) -> date:
    """Return the start date of a window of `days` days ending on `as_of`, inclusive."""
    return as_of - timedelta(days=days - 1)


def year_before(day: date) -> date:
    """Return the same date one year earlier, mapping a leap day to 28 February."""
    return day.replace(
        year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day
    )


def age_in_days(date_col: ColumnOrName, as_of: date) -> Column:
    """Count calendar days from a date or timestamp to `as_of`; negative if it is after `as_of`."""
    return F.datediff(F.lit(as_of), F.to_date(date_col)).cast("long")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the start of its week (Monday)."""
    return F.trunc(F.to_date(date_col), "week")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_ends(as_of: date, count: int) -> list[date]:
    """Return the latest `count` month-end dates on or before `as_of`, oldest first."""
    end_dates = [(as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)]
    while len(end_dates) < count:
        end_dates.insert(0, end_dates[0].replace(day=1) - timedelta(days=1))
    return end_dates


def quarter_bounds(day: date) -> tuple[date, date]:
    """Return the first and last dates of the calendar quarter containing `day`."""
    start_date = date(day.year, day.month - (day.month - 1) % 3, 1)
    return start_date, (start_date + timedelta(days=92)).replace(day=1) - timedelta(
        days=1
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert a timestamp difference to an exact decimal number of seconds."""
    return interval.cast("decimal(18,6)")


def to_instant(time_col: ColumnOrName) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, since watermarks require timezone-aware timestamps."""
    return F.timestamp_seconds(
        interval_to_seconds(to_column(time_col) - start_of_day(EPOCH))
    )


def to_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC. Inverse of `to_instant`."""
    return start_of_day(EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(
        instant
    )
