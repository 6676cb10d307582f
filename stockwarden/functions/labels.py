"""Display formatting. Null values are shown as n/a so that they never make a whole message null."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, expr, format_number, lit, translate

MISSING = "n/a"


def format_one_decimal(column: str, unit: str = "") -> Column:
    """Format a number to one decimal place, with a unit suffix and no thousands separators. Nulls stay null."""
    return concat(expr(f"format_number({column}, '0.0')"), lit(unit))


def format_nullable(value: Column | str) -> Column:
    """Replace null with the `MISSING` placeholder."""
    return coalesce(value, lit(MISSING))


def format_money(column: str) -> Column:
    """Format an amount as currency, such as $4,031.50."""
    return format_nullable(concat(lit("$"), format_number(column, 2)))


def format_message(template: str) -> Column:
    """Render a template per row. `{name}` inserts a column; `{name:0.0}` and `{name:0.0%}` use one decimal place."""
    parts = []
    for literal_text, column, spec, _ in Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if column:
            value = (
                format_one_decimal(column, spec.removeprefix("0.0"))
                if spec
                else expr(f"string({column})")
            )
            parts.append(format_nullable(value))
    return concat(*parts)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
