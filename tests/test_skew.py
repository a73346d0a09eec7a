"""Inputs where one location or key holds a third of all rows: results stay exact and whole."""

import random

from pyspark.sql import functions as F

from plinth.operators import pairs
from plinth.operators.pairs import closest_distinct_pair, closest_pair
from plinth.operators.spatial import count_points, spatial_pairs
from plinth.operators.tagged import tagged_join
from plinth.operators.relational import equi_join, hot_keys, salted_join


def _skewed_points(spark, n=3000):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append((i, 10.0, 10.0))  # the hot location
        else:
            rows.append((i, rnd.randint(0, 4000) / 64, rnd.randint(0, 4000) / 64))
    return rows, spark.createDataFrame(rows, "point_id long, x double, y double").repartition(6)


def test_counts_and_pairs_with_a_hot_location(spark):
    rows, pts = _skewed_points(spark)
    rects = spark.createDataFrame([(1, 9.0, 9.0, 11.0, 11.0), (2, 0.0, 0.0, 70.0, 70.0), (3, 50.0, 50.0, 50.0, 50.0)],
                                  "zone_id long, xmin double, ymin double, xmax double, ymax double")
    got = {r.zone_id: r.points for r in count_points(rects, pts, "zone_id").collect()}
    want = {zid: sum(1 for _, x, y in rows if a <= x <= c and b <= y <= d)
            for zid, a, b, c, d in [(1, 9, 9, 11, 11), (2, 0, 0, 70, 70), (3, 50, 50, 50, 50)]}
    assert got == want
    assert spatial_pairs(rects, pts, "zone_id", "point_id").count() == sum(want.values())


def test_join_with_a_key_holding_a_third_of_the_rows(spark):
    accounts = spark.createDataFrame([(i, f"n{i}") for i in range(50)], "account_id long, name string")
    purchases = spark.range(0, 6000).select(
        F.col("id").alias("purchase_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 60).alias("account_id"))
    joined = equi_join(accounts, purchases, "account_id", "account_id", split_hot_keys=True)
    plain = accounts.join(purchases, "account_id")
    assert joined.count() == plain.count()
    assert joined.where("account_id = 7").count() == purchases.where("account_id = 7").count()


def test_tagged_join_with_a_hot_key(spark):
    # made-up mixed-relation lines; key 777 holds a third of them
    lines = [(i, f"{'R' if i % 2 else 'S'}, {777 if i % 3 == 0 else i}, x") for i in range(900)]
    df = spark.createDataFrame(lines, "line_id long, line string")
    from plinth.sources.lines import parse_tagged_lines
    pairs = tagged_join(parse_tagged_lines(df).rows, block_rows=50)
    hot_r = sum(1 for i, _ in lines if i % 3 == 0 and i % 2)
    hot_s = sum(1 for i, _ in lines if i % 3 == 0 and not i % 2)
    assert pairs.where("join_key = '777'").count() == hot_r * hot_s


def test_pairs_of_a_hot_key_are_spread_over_tasks(spark):
    left = spark.range(400).select(F.lit(5).alias("lk"), F.col("id").alias("a"))
    right = spark.range(600).select(F.lit(5).alias("rk"), F.col("id").alias("b"))
    pairs = salted_join(left, right, "lk", "rk", block_rows=50)
    blocks = hot_keys(left, right, "lk", "rk", block_rows=50).collect()
    assert [tuple(b) for b in blocks] == [(5, 8, 12)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 400 * 600 and len(sizes) > 4 and max(sizes) < sum(sizes) / 2
    assert pairs.distinct().count() == 400 * 600


def test_groups_with_a_repeated_location_are_not_searched(spark, monkeypatch):
    searched, finest = [], pairs._finest_shared

    def noting(locations, ks):
        searched.extend(sorted(r.g for r in locations.select("g").distinct().collect()))
        return finest(locations, ks)

    monkeypatch.setattr(pairs, "_finest_shared", noting)
    points = spark.createDataFrame([(g, float(i), float(i * i)) for g in (1, 2, 3) for i in range(5)] + [(2, 3.0, 9.0)], "g long, x double, y double")
    got = {r.g: (r.x1, r.y1, r.x2, r.y2) for r in closest_pair(points, keys=("g",)).collect()}
    assert searched == [1, 3]
    assert got == {1: (0.0, 0.0, 1.0, 1.0), 2: (3.0, 9.0, 3.0, 9.0), 3: (0.0, 0.0, 1.0, 1.0)}
