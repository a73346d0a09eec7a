"""Search over business records: by city, and by category within a great-circle radius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import EARTH_RADIUS_MILES, haversine_miles

RESULT_COLUMNS = ["doc_id", "record_pos", "name", "full_address", "city", "state"]


def find_by_city(records: DataFrame, city: str) -> DataFrame:
    """Records whose city, trimmed of spaces, equals ``city`` ignoring case; NULL never matches."""
    want = city.strip(" ").lower()
    return records.where(F.lower(F.trim(F.col("city"))) == F.lower(F.lit(want))).select(*RESULT_COLUMNS)


def find_nearby(records: DataFrame, categories: list[str], lat: float, lon: float,
                max_miles: float, radius: float = EARTH_RADIUS_MILES) -> DataFrame:
    """Records in any of ``categories`` (exact match) within ``max_miles`` of ``(lat, lon)``.

    A cheap latitude band (one degree of latitude is at least ``radius * pi / 180`` miles)
    discards far records before the trigonometry; the haversine test is exact and inclusive.
    """
    wanted = F.array(*[F.lit(c) for c in categories])
    in_category = F.exists(F.col("categories"), lambda c: F.array_contains(wanted, c))
    band = max_miles / (radius * 3.141592653589793 / 180.0)
    dist = haversine_miles(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"), radius)
    return records.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("categories").isNotNull()
        & (F.abs(F.col("latitude") - F.lit(lat)) <= F.lit(band * 1.000001))
        & F.coalesce(in_category, F.lit(False))
    ).withColumn("distance_miles", dist).where(F.col("distance_miles") <= F.lit(max_miles)) \
        .select(*RESULT_COLUMNS, "distance_miles")
