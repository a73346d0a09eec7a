"""Point and rectangle operators: window filters, point-in-rectangle joins and counts,
rectangle containment.

All predicates are closed (edges and corners count as inside).  Points with NULL, NaN or infinite
coordinates never match anything; callers pass points through :func:`valid_points` first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import normalize_rect_columns, valid_points
from plinth.operators.blocks import met_in_blocks, over_blocks, points_held
from plinth.operators.grid import rect_rect_pairs


@dataclass(frozen=True)
class Window:
    """A closed query rectangle, normalised from two corners in any order."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @classmethod
    def from_corners(cls, x1: float, y1: float, x2: float, y2: float) -> "Window":
        return cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))


def normalize_rects(df: DataFrame, id_col: str, x1="x1", y1="y1", x2="x2", y2="y2") -> DataFrame:
    """``id, xmin, ymin, xmax, ymax`` for every rectangle whose four corner values are finite."""
    return normalize_rect_columns(df, x1, y1, x2, y2, keep=(id_col,))


def points_in_window(points: DataFrame, w: Window, x: str = "x", y: str = "y") -> DataFrame:
    """Points inside the window; the literal bounds are pushed down to the Parquet scan."""
    return points.where(
        (F.col(x) >= w.xmin) & (F.col(x) <= w.xmax) & (F.col(y) >= w.ymin) & (F.col(y) <= w.ymax)
    )


def rects_in_window(rects: DataFrame, w: Window) -> DataFrame:
    """Normalised rectangles lying wholly inside the window."""
    return rects.where(
        (F.col("xmin") >= w.xmin) & (F.col("xmax") <= w.xmax)
        & (F.col("ymin") >= w.ymin) & (F.col("ymax") <= w.ymax)
    )


def spatial_pairs(rects: DataFrame, points: DataFrame, rect_id: str, point_id: str,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Flat ``(rect_id, point_id)`` pairs: one row per point inside each rectangle.

    The pairs are made where they are used: only points and rectangles are exchanged, each point once.
    """
    held = met_in_blocks(points, rects, point_id, rect_id, point_id, "_rects", keys)
    return held.select(*keys, F.explode("_rects").alias(rect_id), point_id)


def spatial_join_lists(rects: DataFrame, points: DataFrame, rect_id: str, point_id: str,
                       list_col: str = "point_ids") -> DataFrame:
    """Every rectangle with the ascending ids of the points inside it; empty ones keep ``[]``.

    The ids are grouped per rectangle *before* joining back to the rectangles, so an empty
    rectangle costs one row rather than one per block.  The list of a rectangle is as long as
    its number of points; :func:`spatial_pairs` is the flat form for very crowded rectangles.
    """
    held = met_in_blocks(points.where(F.col(point_id).isNotNull()), rects, point_id, rect_id, rect_id, "_ids")
    lists = held.groupBy(rect_id).agg(F.sort_array(F.flatten(F.collect_list("_ids"))).alias(list_col))
    return rects.select(rect_id).join(lists, rect_id, "left").select(
        rect_id, F.coalesce(F.col(list_col), F.array().cast(f"array<bigint>")).alias(list_col)
    )


def count_points(rects: DataFrame, points: DataFrame, rect_id: str, count_col: str = "points",
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """Number of points inside each rectangle, zero counts kept.

    Blocks of points are counted against the rectangles over them, so no row is made for each pair
    of a point and a rectangle that holds it.
    """
    held = over_blocks(points, rects, rect_id, points_held, "n long", keys)
    counts = held.groupBy(*keys, F.col("id").alias(rect_id)).agg(F.sum("n").alias(count_col))
    return rects.select(*keys, rect_id).join(counts, [*keys, rect_id], "left").select(
        *keys, rect_id, F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)
    )


def containment_pairs(inner: DataFrame, outer: DataFrame, inner_id: str, outer_id: str,
                      keys: tuple[str, ...] = (), out_inner: str = "inner_id",
                      out_outer: str = "outer_id", same_ids_excluded: bool = True) -> DataFrame:
    """Pairs ``(outer, inner)`` where the inner rectangle lies wholly inside the outer one.

    Shared edges count.  With ``same_ids_excluded`` a rectangle is never paired with itself
    (for self-joins where both inputs are the same table).
    """
    i = inner.select(*keys, F.col(inner_id).alias("i_id"), *[F.col(c).alias(f"i_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    o = outer.select(*keys, F.col(outer_id).alias("o_id"), *[F.col(c).alias(f"o_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    cond = (
        (F.col("o_xmin") <= F.col("i_xmin")) & (F.col("i_xmax") <= F.col("o_xmax"))
        & (F.col("o_ymin") <= F.col("i_ymin")) & (F.col("i_ymax") <= F.col("o_ymax"))
    )
    if same_ids_excluded:
        cond = cond & (F.col("i_id") != F.col("o_id"))
    pairs = rect_rect_pairs(i, o, cond, (F.col("i_xmin"), F.col("i_ymin")), keys=keys)
    return pairs.select(*keys, F.col("o_id").alias(out_outer), F.col("i_id").alias(out_inner))


def overlap_pairs(rects: DataFrame, id_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Unordered pairs of rectangles whose closed areas intersect, with the intersection area.

    Each pair appears once with ``id_1 < id_2``; rectangles that only touch give area 0.
    """
    from plinth.operators.grid import level_of, plan_grid

    i = rects.select(*keys, F.col(id_col).alias("i_id"), *[F.col(c).alias(f"i_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    o = rects.select(*keys, F.col(id_col).alias("o_id"), *[F.col(c).alias(f"o_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    grid, n = plan_grid(rects)
    x0, y0 = F.greatest("i_xmin", "o_xmin"), F.greatest("i_ymin", "o_ymin")
    x1, y1 = F.least("i_xmax", "o_xmax"), F.least("i_ymax", "o_ymax")
    own = level_of(grid.base, "i_xmin", "i_ymin", "i_xmax", "i_ymax")
    other = level_of(grid.base, "o_xmin", "o_ymin", "o_xmax", "o_ymax")
    cond = (x0 <= x1) & (y0 <= y1) & (F.col("i_id") != F.col("o_id")) & (
        (own < other) | ((own == other) & (F.col("i_id") < F.col("o_id"))))
    pairs = rect_rect_pairs(i, o, cond, (x0, y0), keys=keys, grid=grid, outer_count=n)
    return pairs.select(
        *keys,
        F.least("i_id", "o_id").alias(f"{id_col}_1"),
        F.greatest("i_id", "o_id").alias(f"{id_col}_2"),
        ((x1 - x0) * (y1 - y0)).alias("overlap_area"),
    )
