"""Date expressions. Day boundaries are always at UTC midnight, regardless of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    trunc,
    weekday,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_period_index(ts_col: str, period_micros: int) -> Column:
    """Return the number of whole periods of `period_micros` between the Unix epoch and a timestamp column."""
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_micros})) div {period_micros}"
    )


def utc_day(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(epoch_period_index(ts_col, MICROS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def in_date_range(ts_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp column is between `start_date` (inclusive) and `end_date` (exclusive)."""
    return (col(ts_col) >= utc_midnight(start_date)) & (
        col(ts_col) < utc_midnight(end_date)
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
