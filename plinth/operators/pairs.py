"""Closest pair of points, globally or per group, exact whatever the partitioning.

1. Repeated locations: if a group has two rows at one location its answer is that location at
   distance 0 (the smallest such location wins).  Found with a ``groupBy`` on the location.
2. Otherwise work on distinct locations.  They are counted in square cells, whose sides are powers of
   two, to find the smallest cells of which one still holds two locations.  Crowded places decide how
   fine these are.  Two locations in such a cell are no farther apart than its diagonal, and a cell of
   half the side has one location at most.
3. Each location is compared with those of its own and the eight neighbouring cells of twice that side
   (an equi-join on cell numbers).  The closest pair is among them, and no cell has more than sixteen
   locations, however the points lie.  The smallest ``(distance, x1, y1, x2, y2)`` wins.

Distances are compared in units of the cell side, so they neither vanish nor overflow when squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.geometry import valid_points
from plinth.session import ensure_checkpoint_dir

_G = "_g"
#: Halvings of a group's extent that are looked at first; then up to LEVELS between two of them.
FIRST_LEVELS = (0, 6, 12, 18, 24, 30, 36, 42, 60, 120, 240, 480, 960)
LEVELS = 6


def _cell(value: Column, side: Column) -> Column:
    """Number of the cell that ``value`` lies in, as a double: quotients from 2 ** 53 on are whole already."""
    quotient = value / side
    return F.when(F.abs(quotient) < float(1 << 53), F.floor(quotient).cast("double")).otherwise(quotient)


def _finest_shared(locations: DataFrame, ks: list[str]) -> DataFrame:
    """``ks, _unit``: the side of the smallest cells of which one holds two locations of the group, or twice
    the group's extent if locations share none.  Groups with one location are left out."""
    extent = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"), F.max(F.abs("x")) * 1e-17, F.max(F.abs("y")) * 1e-17)
    groups = locations.groupBy(*ks).agg(F.count("*").alias("_n"), F.ceil(F.log2(extent)).cast("int").alias("_top")).where("_n > 1")
    # Halvings: a cell is still shared at _low (-1: all of the group), and none is at _high.
    per_group = F.broadcast if ks == [_G] else lambda table: table  # one row where all points are one group
    state = groups.select(*ks, "_top", F.lit(-1).alias("_low"), F.lit(1 << 20).alias("_high")).checkpoint()
    first = True
    while not (open_ := state.where(F.col("_high") - F.col("_low") > 1)).isEmpty():
        step = F.greatest(F.floor((F.col("_high") - F.col("_low") - 1) / LEVELS), F.lit(1)).cast("int")
        levels = F.array(*map(F.lit, FIRST_LEVELS)) if first else F.sequence(F.col("_low") + 1, F.col("_high") - 1, step)
        side = F.pow(F.lit(2.0), F.col("_top") - F.col("_level"))
        cells = locations.join(per_group(open_), ks).withColumn("_level", F.explode(levels)).where(side > 0)
        shared = cells.groupBy(*ks, "_level", _cell(F.col("x"), side).alias("_cx"), _cell(F.col("y"), side).alias("_cy")).count()
        met = shared.groupBy(*ks, "_level").agg((F.max("count") > 1).alias("_two")).groupBy(*ks).agg(
            F.max(F.when(F.col("_two"), F.col("_level"))).alias("_last"), F.min(F.when(~F.col("_two"), F.col("_level"))).alias("_none"),
            F.max("_level").alias("_end"))
        # If even the smallest cells are shared, no smaller ones can be told apart.
        high = F.coalesce("_none", F.when(F.lit(first), F.col("_end") + 1).otherwise(F.col("_high")))
        state = state.join(met, ks, "left").select(*ks, "_top", F.coalesce("_last", "_low").alias("_low"),
                                                    F.when(F.col("_end").isNull(), F.col("_high")).otherwise(high).alias("_high")).checkpoint()
        first = False
    return per_group(state.select(*ks, F.pow(F.lit(2.0), F.col("_top") - F.col("_low")).alias("_unit")))


def _closest_locations(locations: DataFrame, ks: list[str]) -> DataFrame:
    """Closest of the distinct ``locations`` per group (``ks`` non-empty); columns ``ks..., _p`` where
    ``_p`` is the struct ``(square, x1, y1, x2, y2, distance)``."""
    ensure_checkpoint_dir(locations.sparkSession)
    locations = locations.select(*ks, "x", "y").checkpoint()
    unit = F.col("_unit")
    cells = locations.join(_finest_shared(locations, ks), ks) \
        .withColumn("_cx", _cell(F.col("x"), unit * 2)).withColumn("_cy", _cell(F.col("y"), unit * 2))
    home = cells.select(*ks, "_cx", "_cy", "_unit", F.col("x").alias("ax"), F.col("y").alias("ay"))
    # Half of the neighbourhood: a pair in different cells is met from exactly one side, a pair
    # in one cell from both sides (kept once below).
    offsets = F.array(*[F.struct(F.lit(float(dx)).alias("dx"), F.lit(float(dy)).alias("dy"))
                        for dx, dy in ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))])
    probe = cells.select(*ks, "_cx", "_cy", F.col("x").alias("bx"), F.col("y").alias("by"), F.explode(offsets).alias("_o")) \
        .select(*ks, (F.col("_cx") - F.col("_o.dx")).alias("_cx"), (F.col("_cy") - F.col("_o.dy")).alias("_cy"),
                ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)).alias("_same"), "bx", "by")
    a_first = (F.col("ax") < F.col("bx")) | ((F.col("ax") == F.col("bx")) & (F.col("ay") < F.col("by")))
    met = home.join(probe, ks + ["_cx", "_cy"]).where(~F.col("_same") | a_first).where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))
    dx, dy = (F.col("bx") - F.col("ax")) / unit, (F.col("by") - F.col("ay")) / unit
    ends = [F.when(a_first, F.col(f"{p}{c}")).otherwise(F.col(f"{q}{c}")).alias(f"{c}{i}") for i, p, q in ((1, "a", "b"), (2, "b", "a")) for c in "xy"]
    square = dx * dx + dy * dy
    return met.groupBy(*ks).agg(F.min(F.struct(square.alias("square"), *ends, (F.sqrt(square) * unit).alias("distance"))).alias("_p"))


def _as_pair(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in ("x1", "y1", "x2", "y2", "distance")])


def _grouped(points: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    pts = valid_points(points)
    if keys:
        return pts, list(keys)
    return pts.withColumn(_G, F.lit(0)), [_G]


def closest_distinct_pair(points: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Closest two *distinct locations* per group: ``keys..., x1, y1, x2, y2, distance``.

    Groups with fewer than two distinct locations give no row.
    """
    pts, ks = _grouped(points, keys)
    return _as_pair(_closest_locations(pts.select(*ks, "x", "y").distinct(), ks), keys)


def closest_pair(points: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Closest two *rows* per group; two rows at one location give distance 0.

    Groups with fewer than two valid rows give no row.
    """
    pts, ks = _grouped(points, keys)
    zero = F.struct(F.lit(0.0).alias("square"), F.col("x").alias("x1"), F.col("y").alias("y1"),
                    F.col("x").alias("x2"), F.col("y").alias("y2"), F.lit(0.0).alias("distance"))
    ensure_checkpoint_dir(pts.sparkSession)
    locations = pts.groupBy(*ks, "x", "y").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    dups = locations.where(F.col("_n") >= 2).groupBy(*ks).agg(F.min(zero).alias("_p"))
    # A repeated location settles its group at distance 0; only the other groups are searched.
    rest = _closest_locations(locations.join(dups.select(*ks), ks, "left_anti"), ks)
    return _as_pair(dups.unionByName(rest), keys)
