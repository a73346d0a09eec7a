"""Physical plans: filters reach the Parquet scan and no spatial operator falls back to a
nested-loop or cartesian join between inputs that grow with the data."""

import os

import pytest

from plinth.functions.geometry import valid_points
from plinth.operators.pairs import closest_distinct_pair, closest_pair
from plinth.operators.spatial import (
    containment_pairs, count_points, normalize_rects, points_in_window, spatial_join_lists, spatial_pairs,
)
from plinth.operators.union import union_vertices
from plinth.plans.spatial_jobs import DEFAULT_WINDOW
from plinth.sources.tables import read_table


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def folder(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 folder")
    return path


def test_window_filter_is_pushed_to_the_scan(spark, folder):
    df = points_in_window(valid_points(read_table(spark, folder, "points")), DEFAULT_WINDOW).select("point_id")
    plan = _plan(df)
    assert "GreaterThanOrEqual(x,-30.0), LessThanOrEqual(x,45.0), GreaterThanOrEqual(y,10.0), LessThanOrEqual(y,50.0)" in plan
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


def test_spatial_operators_use_equi_joins(spark, folder):
    zones = normalize_rects(read_table(spark, folder, "zones"), "zone_id")
    points = read_table(spark, folder, "points")
    frames = [
        spatial_pairs(zones, points, "zone_id", "point_id"),
        spatial_join_lists(zones, points, "zone_id", "point_id"),
        count_points(zones, points, "zone_id"),
        containment_pairs(zones, zones, "zone_id", "zone_id"),
        closest_distinct_pair(points),
    ]
    for df in frames:
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "Join" not in _plan(union_vertices(zones, "zone_id"))  # rectangles meet in their boxes
    grouped = closest_pair(points.selectExpr("point_id % 3 AS g", "point_id", "x", "y"), keys=("g",))
    plan = _plan(grouped)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_point_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(count_points(normalize_rects(read_table(spark, folder, "zones"), "zone_id"),
                              read_table(spark, folder, "points"), "zone_id"))
    assert "ReadSchema: struct<x:double,y:double>" in plan
