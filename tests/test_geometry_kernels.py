"""Hulls, point pairs and rectangle unions against brute force on small inputs built here."""

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from plinth.operators.pairs import closest_distinct_pair, closest_pair
from plinth.operators.union import union_vertices


def _points(spark, pts, parts=1, key=None):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "point_id long, x double, y double")
    if key is not None:
        df = df.selectExpr(f"CAST({key} AS BIGINT) AS window_id", "point_id", "x", "y")
    return df.repartition(parts) if parts > 1 else df.coalesce(1)


def _rects(spark, rects):
    rows = [(i, float(min(a, c)), float(min(b, d)), float(max(a, c)), float(max(b, d)))
            for i, (a, b, c, d) in enumerate(rects)]
    return spark.createDataFrame(rows, "zone_id long, xmin double, ymin double, xmax double, ymax double")


# ---------------------------------------------------------------- brute force references

def brute_corners(pts):
    """Strict hull corners: points not inside or on any triangle / segment of the others."""
    uniq = sorted(set(pts))
    if len(uniq) <= 2:
        return set(uniq)

    def in_hull_of_others(p):
        others = [q for q in uniq if q != p]
        # p is not a strict corner iff it lies in the closed hull of the other points
        for a, b, c in itertools.combinations(others, 3):
            if (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) == 0:
                continue  # a degenerate triangle; segments are checked below
            d1 = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
            d2 = (c[0] - b[0]) * (p[1] - b[1]) - (c[1] - b[1]) * (p[0] - b[0])
            d3 = (a[0] - c[0]) * (p[1] - c[1]) - (a[1] - c[1]) * (p[0] - c[0])
            neg = d1 < 0 or d2 < 0 or d3 < 0
            pos = d1 > 0 or d2 > 0 or d3 > 0
            if not (neg and pos):
                return True
        for a, b in itertools.combinations(others, 2):
            cr = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
            if cr == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
                return True
        return False

    return {p for p in uniq if not in_hull_of_others(p)}


def brute_pair(pts, farthest):
    best = None
    for i, j in itertools.combinations(range(len(pts)), 2):
        a, b = sorted([pts[i], pts[j]])
        d2 = (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2
        key = (-d2 if farthest else d2, a[0], a[1], b[0], b[1])
        if best is None or key < best:
            best = key
    if best is None:
        return None
    d2 = -best[0] if farthest else best[0]
    return (best[1], best[2], best[3], best[4], math.sqrt(d2))


def brute_union_vertices(rects):
    rs = [r for r in rects if r[2] > r[0] and r[3] > r[1]]
    xs = sorted({v for r in rs for v in (r[0], r[2])})
    ys = sorted({v for r in rs for v in (r[1], r[3])})
    out = set()
    for x in xs:
        for y in ys:
            ne = any(r[0] <= x < r[2] and r[1] <= y < r[3] for r in rs)
            nw = any(r[0] < x <= r[2] and r[1] <= y < r[3] for r in rs)
            se = any(r[0] <= x < r[2] and r[1] < y <= r[3] for r in rs)
            sw = any(r[0] < x <= r[2] and r[1] < y <= r[3] for r in rs)
            if ne + sw != nw + se:
                out.add((x, y))
    return out


# ---------------------------------------------------------------- hull


# ---------------------------------------------------------------- pairs


def test_closest_pair_split_across_partitions(spark):
    a = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 0.0), (3, 10.0, 0.0)], "point_id long, x double, y double")
    b = spark.createDataFrame([(4, 11.0, 0.0), (5, 20.0, 0.0), (6, 23.0, 0.0)], "point_id long, x double, y double")
    df = a.coalesce(1).union(b.coalesce(1))
    got = closest_pair(df.repartition(2)).collect()
    assert [(r.x1, r.y1, r.x2, r.y2, r.distance) for r in got] == [(10, 0, 11, 0, 1.0)]


def test_closest_pair_repeated_location_and_single_point(spark):
    got = closest_pair(_points(spark, [(1, 1), (1, 1), (5, 5)])).collect()
    assert [(r.x1, r.y1, r.distance) for r in got] == [(1, 1, 0.0)]
    assert closest_pair(_points(spark, [(1, 1)])).collect() == []


def test_closest_pair_unit_square(spark):
    got = closest_pair(_points(spark, [(0, 0), (1, 0), (0, 1), (1, 1)])).collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in got] == [(0, 0, 0, 1)]


@pytest.mark.parametrize("pts", [
    [(0, 0), (1e-200, 0), (5, 5)],
    [(7.0, i * i / 8) for i in range(300)],  # all on one x
    [(1e15, 0), (1e15 + 1, 3), (-1e15, 0), (0, 1e-3)],
    [(1e200, 0), (-1e200, 5), (3e199, 5)],
    [(i + 0.5, 0.0) for i in range(-40, 40)] + [(-1e-9, 100.0), (1e-9, 100.0)],  # closest across a cell border
    [(5e-324, 0.0), (0.0, 0.0), (1.0, 1.0)],
])
def test_closest_pair_at_any_scale(spark, pts):
    pts = [(float(x), float(y)) for x, y in pts]
    want = min((math.hypot(b[0] - a[0], b[1] - a[1]), *a, *b) for i, a in enumerate(sorted(pts)) for b in sorted(pts)[i + 1:])
    for df, keys in ((_points(spark, pts), ()), (_points(spark, pts).selectExpr("*", "'a' AS g"), ("g",))):
        got = closest_distinct_pair(df, keys).collect()
        assert [(r.x1, r.y1, r.x2, r.y2) for r in got] == [want[1:]]
        assert got[0].distance == pytest.approx(want[0], rel=1e-12)


# ---------------------------------------------------------------- union

@pytest.mark.parametrize("rects,count", [
    ([(0, 0, 2, 2), (1, 1, 3, 3)], 8),
    ([(0, 0, 1, 1), (1, 0, 2, 1)], 4),
    ([(0, 0, 1, 1), (1, 1, 2, 2)], 7),
    ([(0, 0, 1, 1), (2, 2, 3, 3), (5, 0, 6, 1)], 12),
    ([(0, 0, 3, 1), (0, 2, 3, 3), (0, 0, 1, 3), (2, 0, 3, 3)], 8),
])
def test_union_vertex_cases(spark, rects, count):
    got = {(r.x, r.y) for r in union_vertices(_rects(spark, rects), "zone_id").collect()}
    assert len(got) == count
    assert got == brute_union_vertices(rects)


def test_union_ignores_zero_area_rectangles(spark):
    got = {(r.x, r.y) for r in union_vertices(_rects(spark, [(0, 0, 1, 1), (3, 3, 3, 5)]), "zone_id").collect()}
    assert got == {(0, 0), (0, 1), (1, 0), (1, 1)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12), st.integers(0, 12), st.integers(0, 12)),
                min_size=1, max_size=10))
def test_union_matches_brute_force(spark, raw):
    rects = [(min(a, c), min(b, d), max(a, c), max(b, d)) for a, b, c, d in raw]
    got = {(r.x, r.y) for r in union_vertices(_rects(spark, rects), "zone_id").collect()}
    assert got == {(float(x), float(y)) for x, y in brute_union_vertices(rects)}


def _exact_chain(pts):
    from fractions import Fraction as Fr

    p = sorted(set((Fr(x), Fr(y)) for x, y in pts))

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    if len(p) <= 2:
        return {(float(x), float(y)) for x, y in p}
    lower, upper = [], []
    for q in p:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], q) <= 0:
            lower.pop()
        lower.append(q)
    for q in reversed(p):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], q) <= 0:
            upper.pop()
        upper.append(q)
    return {(float(x), float(y)) for x, y in lower[:-1] + upper[:-1]}
