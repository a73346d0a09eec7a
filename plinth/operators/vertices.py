"""Vertex output: coordinates rounded to nine decimals and made distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import valid_points

DECIMALS = 9


def canonical_vertices(points: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Distinct ``(x, y)`` after rounding both to ``decimals`` places, halves away from zero.

    Spark rounds the decimal value of the double (``HALF_UP``), so ``0.0009765625`` becomes
    ``0.000976563``.  Locations that become equal after rounding give one row.
    """
    return valid_points(points).select(
        F.round("x", decimals).alias("x"), F.round("y", decimals).alias("y")
    ).distinct()
