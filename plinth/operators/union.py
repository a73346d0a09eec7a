"""What axis-parallel rectangles cover together: outline vertices, area, and connected groups.

All three work box by box (see :mod:`plinth.operators.boxes`): each vertex and each piece of area belongs
to one box, and rectangles that share a point meet in the box of that point.  Zero-width and
zero-height rectangles are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.boxes import BOX, SIDES, area, deal_into_boxes, links, outline, per_box
from plinth.operators.components import connected_components


def _distinct_areas(rects: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Rectangles with an area, repeated ones once under their smallest id."""
    return rects.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin"))).groupBy(*keys, *SIDES).agg(F.min(id_col).alias(id_col))


def union_vertices(rects: DataFrame, id_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct outline vertices ``keys..., x, y`` of the union of each group's rectangles.

    ``rects`` has ``keys``, ``id_col`` and ``xmin, ymin, xmax, ymax``.  Holes, disjoint parts and corner
    contacts come out right, and a point along a straight edge is not a vertex.
    """
    few, _ = deal_into_boxes(_distinct_areas(rects, id_col, list(keys)), list(keys), id_col)
    return per_box(few, list(keys), lambda _, r, box: dict(zip("xy", outline(r, box).T)), "x double, y double")


def covered_area(rects: DataFrame, id_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., covered_area``: the area of the union of each group's rectangles."""
    few, settled = deal_into_boxes(_distinct_areas(rects, id_col, list(keys)), list(keys), id_col)
    parts = per_box(few, list(keys), lambda _, r, box: {"covered_area": [area(r, box)]}, "covered_area double")
    whole = settled.select(*keys, *BOX).distinct().select(*keys, (F.col("_side") * F.col("_side")).alias("covered_area"))
    return parts.unionByName(whole).groupBy(*keys).agg(F.sum("covered_area").alias("covered_area"))


def connected_groups(rects: DataFrame, id_col: str) -> DataFrame:
    """``rects`` with ``group_id``: the smallest id among all rectangles it is connected to.

    Two rectangles are connected if they share a point, edges and corners included, or if a chain of such
    rectangles links them.  Rectangles without an area are left out.  Ids are whole numbers and differ.
    """
    solid = rects.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    one = _distinct_areas(solid, id_col, [])
    few, settled = deal_into_boxes(one, [], id_col)

    def pairs(table, r, box):
        ids = table.column(id_col).to_numpy()[links(r, box)]
        return {"a": ids[:, 0], "b": ids[:, 1]}

    edges = per_box(few, [], pairs, "a long, b long").unionByName(settled.select(F.col(id_col).alias("a"), F.col("_cover").alias("b")))
    roots = connected_components(edges)
    homes = one.join(roots, one[id_col] == roots["vertex"], "left").select(*SIDES, F.coalesce("root", id_col).alias("group_id"))
    return solid.join(homes, SIDES)


def merge_connected(rects: DataFrame, id_col: str, count: str = "rects") -> DataFrame:
    """One row for each connected group: ``group_id``, the number of its rectangles, its extent and ``covered_area``."""
    grouped = connected_groups(rects, id_col).checkpoint()
    extents = grouped.groupBy("group_id").agg(F.count("*").alias(count), F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                                              F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
    return extents.join(covered_area(grouped, id_col, ("group_id",)), "group_id")
