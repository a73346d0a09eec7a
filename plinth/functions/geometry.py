"""Planar and spherical geometry as column expressions.

Points and rectangles live in flat double columns so that window predicates reach the Parquet
reader.  A rectangle is closed: points on its edges are inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in miles used for great-circle distances.
EARTH_RADIUS_MILES = 3959.0

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_point_filter(x: Column, y: Column) -> Column:
    return is_finite(x) & is_finite(y)


def valid_points(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Drop rows whose coordinates are null, NaN or infinite."""
    return points.where(finite_point_filter(F.col(x), F.col(y)))


def normalize_rect_columns(
    df: DataFrame,
    x1: str = "x1",
    y1: str = "y1",
    x2: str = "x2",
    y2: str = "y2",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rectangles from two opposite corners in any order to ``xmin, ymin, xmax, ymax``.

    Rows with a null or non-finite corner value are dropped *before* ``least``/``greatest``,
    which would otherwise silently skip the nulls.  Zero-width and zero-height rectangles stay.
    """
    cx1, cy1, cx2, cy2 = F.col(x1), F.col(y1), F.col(x2), F.col(y2)
    usable = is_finite(cx1) & is_finite(cy1) & is_finite(cx2) & is_finite(cy2)
    return df.where(usable).select(
        *[F.col(k) for k in keep],
        F.least(cx1, cx2).alias("xmin"),
        F.least(cy1, cy2).alias("ymin"),
        F.greatest(cx1, cx2).alias("xmax"),
        F.greatest(cy1, cy2).alias("ymax"),
    )


def point_in_rect(x: Column, y: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed point-in-rectangle test."""
    return (x >= xmin) & (x <= xmax) & (y >= ymin) & (y <= ymax)


def rect_in_rect(
    ixmin: Column, iymin: Column, ixmax: Column, iymax: Column,
    oxmin: Column, oymin: Column, oxmax: Column, oymax: Column,
) -> Column:
    """Inner rectangle lies wholly inside the outer one, shared edges allowed."""
    return (oxmin <= ixmin) & (ixmax <= oxmax) & (oymin <= iymin) & (iymax <= oymax)


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles between two latitude/longitude pairs given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp guards asin against a rounding overshoot above 1 for antipodal points.
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
