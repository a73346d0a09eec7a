"""Spatial jobs over the ``points``, ``zones``, ``point_lines`` and ``query_windows`` tables.

Zones are axis-parallel rectangles given by two opposite corners in any order; query windows
are a small fixed set of rectangles.  Every job normalises its rectangles first and ignores
points with NULL, NaN or infinite coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.geometry import valid_points
from plinth.operators.spatial import (
    Window,
    containment_pairs,
    count_points,
    normalize_rects,
    points_in_window,
    rects_in_window,
    spatial_join_lists,
    spatial_pairs,
)
from plinth.session import run_dir
from plinth.sinks.writers import (
    export_counts,
    export_id_lists,
    export_ids,
    export_point_pair,
    export_vertices,
    read_back,
    write_table,
)
from plinth.sources.lines import parse_point_lines
from plinth.sources.tables import read_table

# The fixed query window of the single-window jobs: x in [-30, 45], y in [10, 50].
DEFAULT_WINDOW = Window.from_corners(-30.0, 10.0, 45.0, 50.0)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rects(read_table(spark, data_dir, "zones"), "zone_id")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(read_table(spark, data_dir, "points"))


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_rects(read_table(spark, data_dir, "query_windows"), "window_id")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_back(df, path)


def normalize_rectangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones in ``zone_id, xmin, ymin, xmax, ymax`` form; zones with an unusable corner dropped."""
    return zones(spark, data_dir)


def spatial_range_query(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW,
                        out_dir: str | None = None) -> DataFrame:
    """Ids of the points inside one window, exported one id per line."""
    out = run_dir(spark, "spatial_range_query", out_dir)
    hits = points_in_window(points(spark, data_dir), window).select("point_id")
    res = _materialize(hits, f"{out}/table")
    export_ids(res, "point_id", f"{out}/ids")
    return res


def rectangles_in_window(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW,
                         out_dir: str | None = None) -> DataFrame:
    """Ids of the zones lying wholly inside one window, exported one id per line."""
    out = run_dir(spark, "rectangles_in_window", out_dir)
    hits = rects_in_window(zones(spark, data_dir), window).select("zone_id")
    res = _materialize(hits, f"{out}/table")
    export_ids(res, "zone_id", f"{out}/ids")
    return res


def spatial_join_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each zone, the ascending ids of the points inside it (``[]`` when none)."""
    out = run_dir(spark, "spatial_join_points", out_dir)
    lists = spatial_join_lists(zones(spark, data_dir), points(spark, data_dir), "zone_id", "point_id")
    res = _materialize(lists, f"{out}/table")
    export_id_lists(res, "zone_id", "point_ids", f"{out}/lines")
    return res


def spatial_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(zone_id, point_id)`` row per point inside each zone."""
    return spatial_pairs(zones(spark, data_dir), points(spark, data_dir), "zone_id", "point_id")


def spatial_point_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points per zone, zeros kept, exported as ``zone_id,count`` lines."""
    out = run_dir(spark, "spatial_point_count", out_dir)
    counts = count_points(zones(spark, data_dir), points(spark, data_dir), "zone_id", "points")
    res = _materialize(counts, f"{out}/table")
    export_counts(res, "zone_id", "points", f"{out}/lines")
    return res


def rectangle_containment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of different zones where ``inner`` lies wholly inside ``outer``."""
    z = zones(spark, data_dir)
    return containment_pairs(z, z, "zone_id", "zone_id")


def window_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of points inside each query window, zeros kept."""
    return count_points(windows(spark, data_dir), points(spark, data_dir), "window_id", "points")


def window_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(window_id, point_id)`` row per point inside each query window."""
    return _points_in_windows(spark, data_dir, "point_id").select("window_id", "point_id")


def window_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(window_id, zone_id)`` row per zone lying wholly inside each query window."""
    pairs = containment_pairs(zones(spark, data_dir), windows(spark, data_dir), "zone_id", "window_id",
                              same_ids_excluded=False)
    return pairs.select(F.col("outer_id").alias("window_id"), F.col("inner_id").alias("zone_id"))


def read_point_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``id,x,y`` lines into points; quarantine the lines that do not parse."""
    out = run_dir(spark, "read_point_lines", out_dir)
    parsed = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    res = _materialize(parsed.rows, f"{out}/points")
    write_table(parsed.rejects, f"{out}/rejects")
    return res


def point_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lines that are neither blank nor valid, verbatim, for quarantine."""
    return parse_point_lines(read_table(spark, data_dir, "point_lines")).rejects


def zone_counts_from_point_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw point lines, quarantine bad ones, and count parsed points in every zone."""
    out = run_dir(spark, "zone_counts_from_point_lines", out_dir)
    parsed = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    write_table(parsed.rejects, f"{out}/rejects")
    counts = count_points(zones(spark, data_dir), parsed.rows, "zone_id", "points")
    res = _materialize(counts, f"{out}/table")
    export_counts(res, "zone_id", "points", f"{out}/lines")
    return res


# ---------------------------------------------------------------- hulls, pairs and unions

def canonical_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct point locations rounded to nine decimals (halves away from zero), exported as
    ``%.9f,%.9f`` lines sorted by x, then y."""
    from plinth.operators.vertices import canonical_vertices as canon

    out = run_dir(spark, "canonical_vertices", out_dir)
    verts = canon(points(spark, data_dir))
    res = _materialize(verts, f"{out}/table")
    export_vertices(res, f"{out}/lines")
    return res


def convex_hull(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict corners of the convex hull of all points, exported sorted by x, then y."""
    from plinth.operators.hull import convex_hull as hull

    out = run_dir(spark, "convex_hull", out_dir)
    res = _materialize(hull(points(spark, data_dir)), f"{out}/table")
    export_vertices(res, f"{out}/lines")
    return res


def farthest_pair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two points farthest apart, exported as two ``x,y`` lines."""
    from plinth.operators.hull import farthest_pair as far

    out = run_dir(spark, "farthest_pair", out_dir)
    res = _materialize(far(points(spark, data_dir)), f"{out}/table")
    export_point_pair(res, f"{out}/lines")
    return res


def closest_pair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The two points closest together (0 for a repeated location), exported as two ``x,y`` lines."""
    from plinth.operators.pairs import closest_pair as close

    out = run_dir(spark, "closest_pair", out_dir)
    res = _materialize(close(points(spark, data_dir)), f"{out}/table")
    export_point_pair(res, f"{out}/lines")
    return res


def closest_distinct_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two distinct locations closest together, ignoring repeated fixes at one location."""
    from plinth.operators.pairs import closest_distinct_pair as close

    return close(points(spark, data_dir))


def rectangle_union_vertices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outline vertices of the union of all zones, exported as ``%.9f,%.9f`` lines."""
    from plinth.operators.union import union_vertices

    out = run_dir(spark, "rectangle_union_vertices", out_dir)
    res = _materialize(union_vertices(zones(spark, data_dir), "zone_id"), f"{out}/table")
    export_vertices(res, f"{out}/lines")
    return res


def _points_in_windows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    from plinth.operators.grid import point_rect_pairs

    w = windows(spark, data_dir)
    return point_rect_pairs(points(spark, data_dir).select(*columns, "x", "y"), w).select("window_id", *columns, "x", "y")


def window_convex_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hull corners of the points inside each query window."""
    from plinth.operators.hull import hulls_in_rects

    return hulls_in_rects(points(spark, data_dir), windows(spark, data_dir), "window_id").select("window_id", "x", "y")


def window_farthest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The farthest two points inside each query window holding at least two."""
    from plinth.operators.hull import farthest_on_hulls, hulls_in_rects

    return farthest_on_hulls(hulls_in_rects(points(spark, data_dir), windows(spark, data_dir), "window_id"), ["window_id"])


def window_closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest two points inside each query window holding at least two."""
    from plinth.operators.pairs import closest_pair as close

    return close(_points_in_windows(spark, data_dir), keys=("window_id",))


def hull_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hull corners of the points inside each zone (zones without points give no rows)."""
    from plinth.operators.hull import hulls_in_rects

    return hulls_in_rects(points(spark, data_dir), zones(spark, data_dir), "zone_id").select("zone_id", "x", "y")


def window_zone_union_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query window, outline vertices of the union of the zones lying wholly inside it."""
    from plinth.operators.union import union_vertices

    z = zones(spark, data_dir)
    pairs = containment_pairs(z, windows(spark, data_dir), "zone_id", "window_id", same_ids_excluded=False)
    inside = pairs.select(F.col("outer_id").alias("window_id"), F.col("inner_id").alias("zone_id")) \
        .join(z, "zone_id")
    return union_vertices(inside, "zone_id", keys=("window_id",))


def zone_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of zones whose rectangles intersect (touching counts), with the shared area."""
    from plinth.operators.spatial import overlap_pairs

    return overlap_pairs(zones(spark, data_dir), "zone_id")


def window_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of zones lying wholly inside each query window, zeros kept."""
    inside = window_zone_ids(spark, data_dir).groupBy("window_id").agg(F.count(F.lit(1)).alias("zones"))
    return windows(spark, data_dir).select("window_id").join(inside, "window_id", "left").select(
        "window_id", F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones"))
