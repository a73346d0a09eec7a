"""Nearest-neighbour join: for each new point the closest stored one, however far away.

Stored locations lie in a pyramid of square cells: each cell is cut into 4 x 4 smaller ones, down to
cells of a few locations.  A search starts with the one cell that holds everything and goes down level
by level.  Each occupied cell says at most how far its nearest location is, as it knows the extent of
what it holds.  Cells that begin beyond the least of these distances cannot have the nearest point and
are dropped, so a search keeps the few cells around the answer, near or far, and no search ever meets
the rows of a crowd that something else is closer than.

All searches go down together, as equi-joins on the cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.geometry import valid_points
from plinth.session import ensure_checkpoint_dir

#: Bits of a cell number that one level adds: 4 x 4 cells in one.
LEVEL_BITS = 2
#: Levels of at most 4 ** 8 cells are small enough to be sent to every task.
SMALL_LEVEL = 8
#: Wider than any rounding of a distance.
MARGIN = 1 + 1e-12


def _gap(at: str, low: str, high: str) -> Column:
    """Distance from a coordinate to an interval, 0 inside it."""
    return F.greatest(F.col(low) - F.col(at), F.col(at) - F.col(high), F.lit(0.0))


def _reach(at: str, low: str, high: str) -> Column:
    """Distance from a coordinate to the farther end of an interval."""
    return F.greatest(F.abs(F.col(at) - F.col(low)), F.abs(F.col(high) - F.col(at)))


def nearest_points(new: DataFrame, stored: DataFrame, id_col: str = "point_id", distance: str = "distance") -> DataFrame:
    """``new`` (with ``x, y``) with the id of the nearest point of ``stored`` and its Euclidean distance.

    Of equally near points the smallest id wins.  Rows at one location are looked up once.  Stored points
    with null, NaN or infinite coordinates do not count; without any other, both new columns are null, as
    they are for new points with such coordinates.
    """
    ensure_checkpoint_dir(new.sparkSession)
    places = valid_points(stored).groupBy("x", "y").agg(F.min(id_col).alias("_id"))
    ends = places.agg(F.min("x"), F.min("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")), F.count("*")).first()
    if not ends[3]:
        return new.withColumn(id_col, F.lit(None).cast(stored.schema[id_col].dataType)).withColumn(distance, F.lit(None).cast("double"))
    left, bottom, side, count = ends
    # Deep enough that crowds of 1,000 times the mean density still have few locations in a cell.
    levels = math.ceil((math.log2(count) / 2 + 5) / LEVEL_BITS)
    cells = 1 << (levels * LEVEL_BITS)
    cell = lambda at, start: F.least(F.floor((F.col(at) - start) / (side or 1.0) * cells), F.lit(cells - 1)).cast("long")
    places = places.select("x", "y", "_id", cell("x", left).alias("_cx"), cell("y", bottom).alias("_cy")).checkpoint()
    occupied = places.groupBy("_cx", "_cy").agg(F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1")).checkpoint()

    searches = valid_points(new).select(F.col("x").alias("_qx"), F.col("y").alias("_qy")).distinct()
    searches = searches.withColumn("_cx", F.lit(0).cast("long")).withColumn("_cy", F.lit(0).cast("long"))
    of_search = Window.partitionBy("_qx", "_qy")
    for level in range(1, levels + 1):
        below = (levels - level) * LEVEL_BITS
        inner = occupied.groupBy(F.shiftright("_cx", below).alias("_ix"), F.shiftright("_cy", below).alias("_iy")).agg(
            F.min("_x0").alias("_x0"), F.max("_x1").alias("_x1"), F.min("_y0").alias("_y0"), F.max("_y1").alias("_y1"))
        inner = inner.withColumn("_cx", F.shiftright("_ix", LEVEL_BITS)).withColumn("_cy", F.shiftright("_iy", LEVEL_BITS))
        met = searches.join(F.broadcast(inner) if level * LEVEL_BITS <= SMALL_LEVEL else inner, ["_cx", "_cy"])
        from_ = F.hypot(_gap("_qx", "_x0", "_x1"), _gap("_qy", "_y0", "_y1"))
        upto = F.hypot(_reach("_qx", "_x0", "_x1"), _reach("_qy", "_y0", "_y1"))
        searches = met.select("_qx", "_qy", "_ix", "_iy", from_.alias("_from"), upto.alias("_upto")) \
            .withColumn("_bound", F.min("_upto").over(of_search)).where(F.col("_from") <= F.col("_bound") * MARGIN) \
            .select("_qx", "_qy", F.col("_ix").alias("_cx"), F.col("_iy").alias("_cy"))

    dx, dy = F.col("x") - F.col("_qx"), F.col("y") - F.col("_qy")
    square = dx * dx + dy * dy
    # Squares tell distances apart exactly where they neither vanish nor overflow.
    plain = square.between(1e-290, 1e290)
    rank = F.struct(square.alias("square"), F.when(~plain, F.hypot(dx, dy)).alias("far"), F.col("_id").alias("id"))
    found = searches.join(places, ["_cx", "_cy"]).groupBy("_qx", "_qy").agg(F.min(rank).alias("_n"))
    found = found.select("_qx", "_qy", F.col("_n.id").alias(id_col), F.coalesce("_n.far", F.sqrt("_n.square")).alias(distance))
    return new.join(found, (F.col("x") == F.col("_qx")) & (F.col("y") == F.col("_qy")), "left").drop("_qx", "_qy")
