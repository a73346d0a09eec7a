"""Unions of rectangles box by box: outline, area and connected groups against a look at all rectangles."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth.operators import boxes
from plinth.operators.union import covered_area, merge_connected, union_vertices

from test_geometry_kernels import brute_union_vertices

RECTS = "zone_id long, xmin double, ymin double, xmax double, ymax double"


def zones(kind, n=400):
    r = random.Random(n)
    out = []
    for i in range(n):
        x, y = (r.gauss(0, 3), r.gauss(5, 3)) if kind == "crowd" else (r.uniform(-60, 60), r.uniform(-60, 60))
        w, h = r.choice([(1, 1), (2, 1), (0.5, 3), (0, 2), (25, 0.25)] + [(40, 30)] * (i % 50 == 0))
        if kind == "chain":
            x, y, w, h = i * 1.0, float(i % 2), 1.0, 1.0
        out.append(tuple(round(v * 256) / 256 for v in (x, y, x + w, y + h)))
    return out + out[:20]


def by_pairs(rects):
    root = list(range(len(rects)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rects):
        for j, b in enumerate(rects[:i]):
            if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]:
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    return [top(i) for i in range(len(rects))]


def by_raster(rects):
    xs, ys = sorted({v for r in rects for v in r[::2]}), sorted({v for r in rects for v in r[1::2]})
    hit = np.zeros((len(xs), len(ys)), bool)
    for r in rects:
        hit[xs.index(r[0]) : xs.index(r[2]), ys.index(r[1]) : ys.index(r[3])] = True
    return float(np.diff(xs) @ hit[:-1, :-1] @ np.diff(ys))


@pytest.mark.parametrize("kind, box_rects", [("crowd", 60), ("spread", 30), ("chain", 50), ("crowd", 500)])
def test_outline_area_and_groups(spark, monkeypatch, kind, box_rects):
    monkeypatch.setattr(boxes.deal_into_boxes, "__defaults__", (box_rects,))
    rects = zones(kind)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rects)], RECTS).repartition(4)
    got = [(r.x, r.y) for r in union_vertices(df, "zone_id").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_union_vertices(rects)

    solid = [(i, r) for i, r in enumerate(rects) if r[2] > r[0] and r[3] > r[1]]
    want = {}
    for (i, r), root in zip(solid, by_pairs([r for _, r in solid])):
        want.setdefault(solid[root][0], []).append(r)
    rows = merge_connected(df, "zone_id", "zones").collect()
    assert {r.group_id: (r.zones, r.xmin, r.ymin, r.xmax, r.ymax, r.covered_area) for r in rows} == {
        g: (len(m), min(r[0] for r in m), min(r[1] for r in m), max(r[2] for r in m), max(r[3] for r in m), by_raster(m)) for g, m in want.items()}
    assert sum(r.covered_area for r in rows) == covered_area(df, "zone_id").first().covered_area == by_raster([r for _, r in solid])


def test_copies_grow_in_line_with_the_rectangles(spark):
    counts = []
    for n in (4000, 32000):  # eight times as many in the same place, so each crosses eight times as many others
        r = random.Random(n)
        rows = [(i, x, y, x + r.uniform(0.1, 6), y + r.uniform(0.1, 6)) for i in range(n) for x, y in [(r.uniform(0, 60), r.uniform(0, 60))]]
        few, settled = boxes.deal_into_boxes(spark.createDataFrame(rows, RECTS), [], "zone_id", 100)
        counts.append(few.count() + settled.count())
    assert counts[1] < 8 * 1.8 * counts[0]


def test_nothing_to_cover(spark):
    none = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 5.0)], RECTS)
    assert union_vertices(none, "zone_id").collect() == [] and merge_connected(none, "zone_id").collect() == []
