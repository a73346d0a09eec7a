"""Points stored in rectangular tiles of similar load, so that window queries read only what they meet.

The plane is cut in two again and again, always through the fullest tiles, at the median of one
coordinate.  Dense areas end up in small tiles and empty ones in large tiles.  Medians are approximate
and come from sketches by tile; the cut itself is chosen by exact counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.geometry import valid_points
from plinth.operators.spatial import Window, points_in_window

TILES = 64


@dataclass
class Cut:
    """Points up to ``value`` (without it, if not ``closed``) go to one side, the others to the other."""

    axis: str
    value: float
    closed: bool
    sides: "list[Cut | int]"

    def first_side(self) -> Column:
        return F.col(self.axis) <= self.value if self.closed else F.col(self.axis) < self.value


def tile_number(tree: Cut | int) -> Column:
    """The tile of a point, as nested conditions on ``x`` and ``y``."""
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(tree.first_side(), tile_number(tree.sides[0])).otherwise(tile_number(tree.sides[1]))


def plan_tiles(points: DataFrame, tiles: int = TILES) -> Cut | int:
    """Cuts that leave no tile with more than twice the even share of the points, and ``tiles`` tiles at most.

    Points at one location are never parted, so a location that is repeated very often makes a fuller tile.
    """
    root: list[Cut | int] = [0]
    homes: dict[int, tuple[list, int]] = {0: (root, 0)}  # where the tree mentions each tile
    whole: set[int] = set()  # tiles of a single location
    while True:
        numbered = points.select("x", "y", tile_number(root[0]).alias("tile"))
        middle = [F.percentile_approx(c, 0.5, 10_000).alias(f"m{c}") for c in "xy"]
        width = [(F.max(c) - F.min(c)).alias(f"w{c}") for c in "xy"]
        loads = {r.tile: r for r in numbered.groupBy("tile").agg(F.count("*").alias("n"), *middle, *width).collect()}
        limit = 2 * sum(r.n for r in loads.values()) / tiles
        full = sorted((r for t, r in loads.items() if r.n > limit and t not in whole), key=lambda r: -r.n)[: tiles - len(homes)]
        if not full:
            return root[0]
        # Each median with and without its own value: four cuts for each full tile.
        table = {r.tile: [Cut(c, r[f"m{c}"], closed, []) for c in ("x", "y") for closed in (True, False)] for r in full}
        first = [F.count_if(F.coalesce(*[F.when(F.col("tile") == t, cuts[k].first_side()) for t, cuts in table.items()])).alias(f"k{k}") for k in range(4)]
        sizes = {r.tile: r for r in numbered.where(F.col("tile").isin(list(table))).groupBy("tile").agg(*first).collect()}
        for r in full:
            # The smaller side should be large; between cuts as good as each other, cut the longer way.
            merit = lambda k: (round(min(sizes[r.tile][f"k{k}"], r.n - sizes[r.tile][f"k{k}"]) / r.n, 2), r[f"w{table[r.tile][k].axis}"])
            best = max(range(4), key=merit)
            if not 0 < sizes[r.tile][f"k{best}"] < r.n:
                whole.add(r.tile)
                continue
            cut, (parent, side), new = table[r.tile][best], homes[r.tile], len(homes)
            cut.sides = [r.tile, new]
            parent[side] = cut
            homes[r.tile], homes[new] = (cut.sides, 0), (cut.sides, 1)


def write_tiles(points: DataFrame, path: str, tiles: int = TILES) -> DataFrame:
    """Store ``points`` (with ``x, y``) below ``path`` partitioned by tile, and a manifest of the tiles.

    Rows with null, NaN or infinite coordinates are left out.  Returns the stored rows.
    """
    spark, usable = points.sparkSession, valid_points(points)
    usable.withColumn("tile", tile_number(plan_tiles(usable, tiles)).cast("int")).write.partitionBy("tile").parquet(f"{path}/points")
    stored = read_tiles(spark, path, points)
    stored.groupBy("tile").agg(F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"),
                               F.count("*").alias("row_count")).coalesce(1).write.parquet(f"{path}/tiles")
    return stored


def read_tiles(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All stored rows, with the columns of ``like`` and their tile."""
    return spark.read.schema(like.withColumn("tile", F.lit(0)).schema).parquet(f"{path}/points")


def tiles_in_window(spark: SparkSession, path: str, window: Window) -> DataFrame:
    """Stored points inside the closed ``window``; only tiles that meet it are read."""
    meets = (F.col("xmin") <= window.xmax) & (F.col("xmax") >= window.xmin) & (F.col("ymin") <= window.ymax) & (F.col("ymax") >= window.ymin)
    tiles = [r.tile for r in spark.read.parquet(f"{path}/tiles").where(meets).select("tile").collect()]  # as many as tiles at most
    return points_in_window(spark.read.parquet(f"{path}/points").where(F.col("tile").isin(tiles)), window)
