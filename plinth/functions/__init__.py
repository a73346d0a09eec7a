"""Column expressions shared by the readers and operators (all JVM-side built-ins)."""

from plinth.functions.parsing import (
    drop_trailing_cr,
    is_blank,
    strict_long,
    strict_decimal,
    strict_float,
)
from plinth.functions.geometry import (
    is_finite,
    finite_point_filter,
    normalize_rect_columns,
    haversine_miles,
    EARTH_RADIUS_MILES,
)
from plinth.functions.text import value_literal, table_line, plain_double, utc_timestamp_text

__all__ = [
    "drop_trailing_cr",
    "is_blank",
    "strict_long",
    "strict_decimal",
    "strict_float",
    "is_finite",
    "finite_point_filter",
    "normalize_rect_columns",
    "haversine_miles",
    "EARTH_RADIUS_MILES",
    "value_literal",
    "table_line",
    "plain_double",
    "utc_timestamp_text",
]
