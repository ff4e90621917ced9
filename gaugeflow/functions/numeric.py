"""Numeric column helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell counts as a number only when it is a plain finite decimal: optional
# sign, digits with an optional fraction. Junk such as "NaN", "1d", "n/a", "x"
# and "-" does not match, and neither do blanks.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def round_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, without negative zero.

    ``rint`` rounds the scaled binary value to the nearest integer with ties to
    even, which is how the published figures were rounded; adding 0.0 turns a
    negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clean_double(col: Column | str) -> Column:
    """The value as a double, with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def parse_decimal(text: Column) -> Column:
    """Text to double when it is a finite decimal number, else null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncate_to_long(col: Column | str) -> Column:
    """Drop the fraction (towards zero) and return a bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("long")
