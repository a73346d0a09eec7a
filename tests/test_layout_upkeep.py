"""Stored layouts: interrupted and simultaneous writes, merging newer rows, even fragments, queries from paths."""

import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plinth.operators.layout import Layout, range_partition
from plinth.operators.upkeep import even_bounds, merge_newest, rebalance, value_histogram
from plinth.plans import upkeep_jobs

RATINGS = "userid long, movieid long, rating double, ts long"


def _layout(spark, rows, path, schema=RATINGS):
    return range_partition(spark.createDataFrame(rows, schema), "rating", 5, 0.0, 5.0, path)


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_an_interrupted_write_blocks_nobody(spark, tmp_out):
    lay = _layout(spark, [(1, 1, 0.5, 1)], f"{tmp_out}/a")
    os.makedirs(f"{lay.path}/_manifest/{9:013d}-interrupted/_temporary/0")
    os.makedirs(f"{lay.path}/segment=interrupted/_temporary/0")
    lay.append(lay.rows)
    assert Layout.open(spark, lay.path).manifest.row_count == Layout.open(spark, lay.path).rows.count() == 2


def test_inserts_from_two_writers_both_count(spark, tmp_out):
    first = _layout(spark, [(1, 1, 0.5, 1)], f"{tmp_out}/a")
    second = Layout.open(spark, first.path)
    new = spark.createDataFrame([(2, 2, 4.5, 1, 4)], f"{RATINGS}, part int")
    first.append(new)
    second.append(new)
    assert Layout.open(spark, first.path).manifest.fragment_counts == [1, 0, 0, 0, 2]


def _newest(rows):
    best = {}
    for u, m, r, t in rows:
        if r is not None and 0 <= r <= 5:
            best[u, m] = max(best.get((u, m), (t, r)), (t, r))
    return {(u, m, r, t) for (u, m), (t, r) in best.items()}


def test_merging_keeps_the_newest_whatever_the_order(spark, tmp_out):
    r = random.Random(5)
    batches = [[(r.randrange(9), r.randrange(6), r.choice([None, -1.0, 5.5, 0.0, 1.0, 1.5, 3.0, 5.0]), r.randrange(5)) for _ in range(40)] for _ in range(3)]
    for k, order in enumerate(([0, 1, 2], [2, 0, 1, 2])):
        lay = _layout(spark, [], f"{tmp_out}/{k}")
        for i in order:
            lay = merge_newest(lay, spark.createDataFrame(batches[i], RATINGS), ["userid", "movieid"], ["ts", "rating"])
        got = Layout.open(spark, lay.path)
        assert {tuple(x)[:4] for x in got.rows.collect()} == _newest(sum(batches, []))
        assert got.manifest.fragment_counts == [got.rows.where(F.col("part") == i).count() for i in range(5)]
        assert all(x.part == max(0, -int(-x.rating // 1) - 1) for x in got.rows.collect())


def test_merging_writes_only_fragments_that_change(spark, tmp_out):
    lay = _layout(spark, [(i, i, i % 5 + 0.5, 10) for i in range(50)], f"{tmp_out}/a")
    before = _files(lay.path)
    old = spark.createDataFrame([(1, 1, 4.0, 9), (2, 2, 2.5, 10)], RATINGS)
    assert merge_newest(lay, old, ["userid", "movieid"], ["ts", "rating"]) is lay and _files(lay.path) == before
    moved = merge_newest(lay, spark.createDataFrame([(1, 1, 4.0, 11)], RATINGS), ["userid", "movieid"], ["ts", "rating"])
    added = {f for f in _files(lay.path) if f not in before and f.endswith(".parquet")}
    assert {f.split("part=")[1][0] for f in added} == {"1", "3"}
    assert moved.manifest.fragment_counts == [10, 9, 10, 11, 10] and moved.rows.count() == 50


def _smallest_largest(values, n):
    """Least size that lets ``n`` ordered fragments hold everything, by trying one size after the other."""
    values = sorted(values)

    def fits(size):
        at = 0
        for _ in range(n):
            end = min(at + size, len(values))
            at = end if end == len(values) else bisect_left(values, values[end])  # equal values stay together
        return at == len(values)

    return next(size for size in range(1, len(values) + 1) if fits(size))


@pytest.mark.parametrize("kind", ["steps", "one value", "many values", "few"])
def test_rebalanced_fragments_are_as_even_as_possible(spark, tmp_out, kind):
    r = random.Random(3)
    values = {"steps": [r.choices([i / 2 for i in range(11)], range(1, 12))[0] for _ in range(3000)], "one value": [2.5] * 50,
              "many values": [r.betavariate(2, 8) * 5 for _ in range(4000)] + [0.7] * 900, "few": [0.0, 5.0]}[kind]
    lay = _layout(spark, [(i, 1, v, 1) for i, v in enumerate(values)], f"{tmp_out}/a")
    for _ in range(2):  # again on what is even already
        lay = rebalance(lay)
        rows = [(x.userid, x.rating, x.part) for x in lay.rows.collect()]
        assert sorted((i, v) for i, v, _ in rows) == sorted(enumerate(values))
        spans = [sorted(v for _, v, p in rows if p == i) for i in range(5)]
        filled = [s for s in spans if s]
        assert all(a[-1] < b[0] for a, b in zip(filled, filled[1:]))
        assert max(map(len, spans)) <= _smallest_largest(values, 5) + 0.01 * len(values)
        assert lay.manifest.fragment_counts == [len(s) for s in spans]
        assert (lay.manifest.bounds[0], lay.manifest.bounds[-1], len(lay.manifest.bounds)) == (0.0, 5.0, 6)


def test_histogram_and_bounds_of_nothing(spark):
    assert value_histogram(spark.createDataFrame([], RATINGS), "rating") == []
    assert even_bounds([], 3, 0.0, 5.0) == [0.0, 5.0, 5.0, 5.0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_layouts_answer_alike_and_stay_as_they_were(spark, data_root, tmp_out, folder):
    out = f"{tmp_out}/run"
    got = upkeep_jobs.query_stored_layouts(spark, os.path.join(data_root, folder), out)
    bags = {(q, kind): Counter() for q in ("range", "point") for kind in ("range", "roundrobin")}
    for x in got.collect():
        bags[x["query"], x.fragment.split("ratingspart")[0]][x.userid, x.movieid, x.rating] += 1
    assert bags["range", "range"] == bags["range", "roundrobin"] and bags["point", "range"] == bags["point", "roundrobin"]
    assert all(1.5 <= r <= 3.5 for _, _, r in bags["range", "range"]) and {r for _, _, r in bags["point", "range"]} == {4.5}
    assert spark.read.text(f"{out}/point_lines").count() == 2 * sum(bags["point", "range"].values())
    stored = _files(f"{out}/by_range"), _files(f"{out}/dealt")
    again = upkeep_jobs.query_layouts(spark, f"{out}/by_range/range", f"{out}/dealt/round_robin", f"{tmp_out}/again")
    assert again.count() == got.count() and stored == (_files(f"{out}/by_range"), _files(f"{out}/dealt"))
