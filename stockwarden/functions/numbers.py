"""Ratio and aggregate expressions. Division by zero returns null, and halves are rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def scaled_ratio(
    factor: float, numerator: Column | str, denominator: Column | str
) -> Column:
    """Return `factor * numerator / denominator`, rounded to one decimal place.

    Multiplying first leaves the division as the only inexact step, which keeps exact halves exact.
    """
    return F.round(try_divide(as_column(numerator) * float(factor), denominator), 1)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to one decimal place."""
    return scaled_ratio(100, numerator, denominator)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def mean_tenths(rate: Column | str) -> Column:
    """Return the mean of one-decimal rates, in tenths. Summing whole numbers is exact regardless of row order."""
    return avg(rint(as_column(rate) * 10))
