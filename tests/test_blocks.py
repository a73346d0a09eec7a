"""What rectangles hold of blocks of points, against brute force."""

import random
from plinth.operators.spatial import count_points, spatial_pairs


def _made(spark, seed):
    """Crowded places, repeated locations and one vertical line, under rectangles of all sizes."""
    rnd = random.Random(seed)
    spots = [(rnd.gauss(3, 0.5), rnd.gauss(-2, 0.5)) for _ in range(600)] + [(rnd.uniform(-20, 20), rnd.uniform(-20, 20)) for _ in range(300)]
    spots += [(3.0, -2.0)] * 300 + [(5.0, float(i % 50)) for i in range(200)]
    rects = []
    for i in range(150):
        (a, b), (c, d) = rnd.choice(spots), rnd.choice(spots)
        rects.append((i, min(a, c), min(b, d), max(a, c), max(b, d)))
    return spots, rects, spark.createDataFrame(spots, "x double, y double").repartition(3), \
        spark.createDataFrame(rects, "zone_id long, xmin double, ymin double, xmax double, ymax double")


def test_counting_makes_no_row_for_each_pair(spark):
    _, _, points, zones = _made(spark, 2)
    plan = spark._jvm.PythonSQLUtils.explainString(count_points(zones, points, "zone_id")._jdf.queryExecution(), "simple")
    assert "FlatMapCoGroupsIn" in plan and "_cx" not in plan


def test_pairs_keep_to_their_keys(spark):
    spots, rects, _, zones = _made(spark, 5)
    points = spark.createDataFrame([(i % 3 or None, i, *p) for i, p in enumerate(spots)], "g int, point_id long, x double, y double")
    got = spatial_pairs(zones.selectExpr("int(zone_id % 2) + 1 AS g", "*"), points, "zone_id", "point_id", keys=("g",)).collect()
    want = sorted((i % 2 + 1, i, p) for i, a, b, c, d in rects for p, (x, y) in enumerate(spots) if p % 3 == i % 2 + 1 and a <= x <= c and b <= y <= d)
    assert sorted(map(tuple, got)) == want


def test_pairs_exchange_each_point_once(spark):
    """Rectangles of many sizes do not multiply the points, also if there are too many to broadcast."""
    spots, _, _, zones = _made(spark, 6)
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "point_id long, x double, y double")
    plan = spark._jvm.PythonSQLUtils.explainString(spatial_pairs(zones, points, "zone_id", "point_id")._jdf.queryExecution(), "simple")
    assert "FlatMapGroupsInArrow" in plan and "_cx" not in plan
