"""Jobs that arrange points and zones on the plane: tiles, nearest neighbours, density, connected areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.grid import point_rect_pairs
from plinth.operators.nearest import nearest_points
from plinth.operators.tiles import tiles_in_window, write_tiles
from plinth.operators.union import merge_connected
from plinth.plans.spatial_jobs import DEFAULT_WINDOW, points, windows, zones
from plinth.session import run_dir
from plinth.sinks.writers import export_ids, write_table
from plinth.sources.lines import parse_point_lines
from plinth.sources.tables import read_table

#: Side of the cells of the density grid.
DENSITY_CELL = 0.25


def nearest_stored_point(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every valid point line the nearest stored point and its distance; other lines are set aside."""
    out = run_dir(spark, "nearest_stored_point", out_dir)
    parsed = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    write_table(parsed.rejects, f"{out}/rejects")
    return nearest_points(parsed.rows, read_table(spark, data_dir, "points")).select("line_id", "id", "point_id", "distance")


def spatial_tile_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The points in up to 64 tiles of similar load; also exports the ids inside one window, read from its tiles."""
    out = run_dir(spark, "spatial_tile_layout", out_dir)
    stored = write_tiles(read_table(spark, data_dir, "points").select("point_id", "x", "y"), out)
    export_ids(tiles_in_window(spark, out, DEFAULT_WINDOW), "point_id", f"{out}/window_ids")
    return stored


def points_per_window_cell(spark: SparkSession, data_dir: str, cell: float = DENSITY_CELL) -> DataFrame:
    """Points per grid cell inside each query window, to see how dense an area is before sizing a grid for it."""
    inside = point_rect_pairs(points(spark, data_dir).select("x", "y"), windows(spark, data_dir))
    at = [F.floor(F.col(c) / cell).cast("long").alias(f"cell_{c}") for c in "xy"]
    return inside.groupBy("window_id", *at).agg(F.count("*").alias("points"))


def merge_connected_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of zones that touch or overlap, directly or through others: their zones, extent and covered surface."""
    merged = merge_connected(zones(spark, data_dir), "zone_id", "zones")
    return merged.select("group_id", "zones", "xmin", "ymin", "xmax", "ymax", "covered_area")
