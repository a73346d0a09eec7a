"""Nearest neighbours and tiles, against a look at all points."""

import math
import random
from collections import Counter

import pytest

from plinth.operators.nearest import nearest_points
from plinth.operators.spatial import Window
from plinth.operators.tiles import tiles_in_window, write_tiles

POINTS = "point_id long, x double, y double"


def crowd(kind, n=1500):
    r = random.Random(n)
    steps = lambda v: round(v * 65536) / 65536
    if kind == "clusters":  # dense crowds, a few far away, many repeated places
        rows = [(steps(r.gauss(c, 0.01)), steps(r.gauss(-c, 0.01))) for c in (0, 1, 50) for _ in range(n // 3)] + [(-1e6, 3.0), (170.0, 80.0)]
        return rows + rows[:200]
    if kind == "column":
        return [(7.0, float(r.randrange(n))) for _ in range(n)]
    if kind == "lattice":  # many ties
        return [(float(i % 30), float(i // 30)) for i in range(n)]
    return [(2.0, 3.0)] * 50


@pytest.mark.parametrize("kind", ["clusters", "column", "lattice", "place"])
def test_nearest_equals_a_look_at_all(spark, kind):
    stored = [(i, x, y) for i, (x, y) in enumerate(crowd(kind))]
    random.Random(1).shuffle(stored)
    r = random.Random(2)
    asked = [(x + r.choice([0, 0.5, 0.25, 40, -3e5]), y + r.choice([0, 0.5, 1e-3, 9])) for _, x, y in stored[:120]] + [(0.0, 0.0), (1e9, -1e9)] * 2
    bad = [(-1, math.nan, 0.0), (-2, None, 1.0), (-3, math.inf, 2.0)]
    got = nearest_points(spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(asked)], "line long, x double, y double"),
                         spark.createDataFrame(stored + bad, POINTS).repartition(4)).collect()
    assert len(got) == len(asked)
    for row in got:
        square, point = min(((row.x - x) ** 2 + (row.y - y) ** 2, i) for i, x, y in stored)
        assert (row.point_id, row.distance) == (point, pytest.approx(math.sqrt(square), rel=1e-15))


def test_nearest_of_nothing_and_of_tiny_distances(spark):
    asked = spark.createDataFrame([(1, 0.0, 0.0)], "line long, x double, y double")
    row = nearest_points(asked, spark.createDataFrame([(5, math.nan, 1.0)], POINTS)).first()
    assert (row.point_id, row.distance) == (None, None)
    row = nearest_points(asked, spark.createDataFrame([(5, 3e-200, 0.0), (6, 1e-200, 0.0)], POINTS)).first()
    assert (row.point_id, row.distance) == (6, 1e-200)


@pytest.mark.parametrize("kind", ["clusters", "column", "lattice", "place"])
def test_tiles_are_apart_and_balanced(spark, tmp_out, kind):
    rows = [(i, x, y) for i, (x, y) in enumerate(crowd(kind, 3000))]
    df = spark.createDataFrame(rows + [(-1, math.nan, 0.0), (-2, None, 1.0)], POINTS)
    got = write_tiles(df, f"{tmp_out}/t").collect()
    assert sorted((r.point_id, r.x, r.y) for r in got) == sorted(rows)
    tiles, places = {}, Counter((r.x, r.y) for r in got)
    for r in got:
        tiles.setdefault(r.tile, []).append((r.x, r.y))
    assert set(tiles) <= set(range(64))
    assert all(len(t) <= len(rows) / 32 or max(places[p] for p in t) > len(rows) / 64 for t in tiles.values())
    boxes = [(min(x for x, _ in t), min(y for _, y in t), max(x for x, _ in t), max(y for _, y in t)) for t in tiles.values()]
    assert not any(a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3] for k, a in enumerate(boxes) for b in boxes[:k])
    window = Window.from_corners(0.0, -0.5, 7.0, 10.0)
    hits = tiles_in_window(spark, f"{tmp_out}/t", window)
    assert sorted(r.point_id for r in hits.collect()) == sorted(i for i, x, y in rows if 0 <= x <= 7 and -0.5 <= y <= 10)
    plan = spark._jvm.PythonSQLUtils.explainString(hits._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [" in plan and "tile" in plan.split("PartitionFilters: [")[1].split("]")[0]
