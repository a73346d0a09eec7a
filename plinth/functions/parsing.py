"""Strict parsing of text fields into numbers.

The raw inputs are hand-edited text files, so parsing is deliberately strict: only ASCII digits,
an optional sign and (for decimals) an optional fraction are accepted.  Each helper returns a
column that is NULL when the text is not valid, so validity is simply ``IS NOT NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also match before a final line break.
# ASCII integer with optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# ASCII decimal: optional sign, digits, optional '.' followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# ASCII float: a decimal as above with an optional exponent such as e+01.
FLOAT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def drop_trailing_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming spaces."""
    return F.trim(text) == F.lit("")


def strict_long(text: Column) -> Column:
    """Parse a trimmed ASCII integer that fits in 64 bits, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal(text: Column) -> Column:
    """Parse a trimmed ASCII decimal (no exponent, no NaN) as a double, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def strict_float(text: Column) -> Column:
    """Parse a trimmed ASCII decimal with optional exponent as a finite double, else NULL."""
    t = F.trim(text)
    v = t.try_cast("double")
    return F.when(t.rlike(FLOAT_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
