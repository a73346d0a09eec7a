"""Text renderings of values for exports.

The table export writes every value followed by a comma; strings and timestamps are single
quoted, NULL is written ``None`` and doubles use their shortest round-trip decimal in plain
notation (``100.0``, ``18.58``, ``-3.5``, ``12345678.0``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_double(c: Column) -> Column:
    """Shortest round-trip decimal of a double, without exponent, '.0' when whole."""
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    point = exp + 1  # digits before the decimal point
    n = F.length(digits)
    big = F.when(
        n <= point,
        F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")),
    ).otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    small = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -exp - 1), F.regexp_replace(digits, "0+$", "")
    )
    plain = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    return F.when(s.rlike(_SCI), plain).otherwise(s)


def utc_timestamp_text(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a timestamp in UTC, whatever the session time zone."""
    secs = F.floor(F.unix_micros(c) / F.lit(1_000_000))
    days = F.floor(secs / F.lit(86400))
    sod = secs - days * F.lit(86400)
    hh = F.floor(sod / 3600)
    mm = F.floor((sod % 3600) / 60)
    ss = sod % 60
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
    )


def _quote(text: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), "'", r"\\'")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def value_literal(c: Column, dtype: T.DataType) -> Column:
    """One value as it appears in a table export line (without the trailing comma)."""
    if isinstance(dtype, T.StringType):
        body = _quote(c)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        body = plain_double(c.cast("double"))
    elif isinstance(dtype, T.TimestampNTZType):
        # a wall-clock value without zone: printed as stored
        body = _quote(F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    elif isinstance(dtype, T.TimestampType):
        body = _quote(utc_timestamp_text(c))
    elif isinstance(dtype, T.DateType):
        body = _quote(c.cast("string"))
    elif isinstance(dtype, T.BooleanType):
        body = F.when(c, F.lit("True")).otherwise(F.lit("False"))
    else:
        body = c.cast("string")
    return F.coalesce(body, F.lit("None"))


def table_line(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The export line of a row: each value followed by ','."""
    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in names:
        parts.append(value_literal(F.col(f"`{name}`"), types[name]))
        parts.append(F.lit(","))
    return F.concat(*parts)
