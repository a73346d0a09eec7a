"""Layouts: edge rules, manifests, pruning visible in the plan, inserts and row positions."""

import pytest
from pyspark.sql import functions as F

from plinth.operators.layout import (
    Layout, equal_depth_partition, equal_width_partition, fragment_for_value, fragments_for_range,
    range_bounds, range_partition, round_robin_partition,
)
from plinth.operators.relational import sort_with_position, with_row_index
from plinth.plans.ratings_jobs import insert_round_robin, range_query


def _formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _vals(spark, vals, col="rating"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vals)], f"id long, {col} double")


def test_range_edges_and_bounds():
    b = range_bounds(5, 0.0, 5.0)
    assert b == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert [fragment_for_value(b, v) for v in (0, 1, 1.5, 2, 5)] == [0, 0, 1, 1, 4]
    assert fragment_for_value(b, 5.5) is None
    assert fragments_for_range(b, 1.2, 1.8) == [1]
    assert fragments_for_range(b, 1.0, 1.0) == [0]
    assert fragments_for_range(b, 6, 7) == []
    assert range_bounds(9, 0.0, 5.0)[-1] == 5.0 and len(range_bounds(9, 0.0, 5.0)) == 10


def test_range_partition_drops_null_and_out_of_domain(spark, tmp_out):
    df = _vals(spark, [0.0, 1.0, 1.5, 2.0, 5.0])
    lay = range_partition(df, "rating", 5, 0.0, 5.0, f"{tmp_out}/a")
    assert sorted((r.rating, r.part) for r in lay.rows.collect()) == [(0.0, 0), (1.0, 0), (1.5, 1), (2.0, 1), (5.0, 4)]
    lay9 = range_partition(_vals(spark, [-1.0, 5.0, 5.5, None]), "rating", 9, 0.0, 5.0, f"{tmp_out}/b")
    assert [(r.rating, r.part) for r in lay9.rows.collect()] == [(5.0, 8)]
    m = Layout.open(spark, lay9.path).manifest_frame(spark).collect()
    assert len(m) == 9 and sum(r.row_count for r in m) == 1 and m[-1].hi == 5.0
    # rebuilding replaces the layout instead of doubling it
    again = range_partition(_vals(spark, [5.0]), "rating", 9, 0.0, 5.0, f"{tmp_out}/b")
    assert again.rows.count() == 1


def test_range_scan_prunes_fragments_in_the_plan(spark, tmp_out):
    lay = range_partition(_vals(spark, [0.5, 1.2, 1.5, 1.8, 2.5, 4.5]), "rating", 5, 0.0, 5.0, f"{tmp_out}/a")
    scan = lay.scan_range(1.2, 1.8)
    plan = _formatted_plan(scan)
    assert "PartitionFilters: [isnotnull(part" in plan and "= 1)]" in plan
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,1.2), LessThanOrEqual(rating,1.8)]" in plan
    assert sorted(r.rating for r in scan.collect()) == [1.2, 1.5, 1.8]
    point = lay.scan_value(4.5)
    assert [r.rating for r in point.collect()] == [4.5]
    assert lay.scan_value(7.0).count() == 0


def test_round_robin_sizes_and_next_part(spark, tmp_out):
    df = _vals(spark, [float(i) for i in range(7)])
    lay = round_robin_partition(df, 5, [F.col("id")], f"{tmp_out}/rr", "rating")
    sizes = sorted((r["part"], r["count"]) for r in lay.rows.groupBy("part").count().collect())
    assert sizes == [(0, 2), (1, 2), (2, 1), (3, 1), (4, 1)]
    assert lay.manifest.next_part == 2
    new = spark.createDataFrame([(100 + i, 0.5) for i in range(5)], "id long, rating double")
    staged = insert_round_robin(lay, new, [F.col("id")], f"{tmp_out}/ins")
    assert sorted(r.part for r in staged.collect()) == [0, 1, 2, 3, 4]
    reopened = Layout.open(spark, lay.path)
    assert reopened.manifest.next_part == 2 and reopened.manifest.row_count == 12


def test_repeated_inserts_go_on_with_the_rotation(spark, tmp_out):
    lay = round_robin_partition(_vals(spark, [0.5] * 5), 5, [F.col("id")], f"{tmp_out}/rr", "rating")
    for i in range(3):  # all through the layout as it was first opened
        insert_round_robin(lay, _vals(spark, [1.0, 2.0]), [F.col("id")], f"{tmp_out}/ins{i}")
    reopened = Layout.open(spark, lay.path)
    assert reopened.manifest.fragment_counts == [3, 2, 2, 2, 2] and reopened.rows.count() == 11
    assert _formatted_plan(reopened.rows).count("Scan parquet") == 2  # one node, listed in the tree and below it


def test_column_without_values_gives_an_empty_layout(spark, tmp_out):
    lay = equal_depth_partition(_vals(spark, [None, None]), "rating", 10, f"{tmp_out}/d")
    assert [r.row_count for r in lay.manifest_frame(spark).collect()] == [0]


def test_layout_queries_return_each_row_once_per_layout(spark, tmp_out):
    df = _vals(spark, [1.5, 3.5, 4.5, None, 6.0]).selectExpr("id", "id AS userid", "id * 10 AS movieid", "rating")
    rng = range_partition(df, "rating", 5, 0.0, 5.0, f"{tmp_out}/r")
    rr = round_robin_partition(df, 5, [F.col("id")], f"{tmp_out}/rr", "rating")
    res = range_query(rng, rr, 1.5, 3.5).select("rating").collect()
    assert sorted(r.rating for r in res) == [1.5, 1.5, 3.5, 3.5]
    assert range_query(rng, rr, 6.0, 7.0).count() == 1  # only the round-robin copy of 6.0
    assert range_query(rng, rr, 7.0, 8.0).count() == 0


def test_positions_keep_nulls_last_and_all_rows(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (3, 1.0), (4, 1.0)], "id long, v double").repartition(3)
    got = [(r.sort_pos, r.id) for r in sort_with_position(df, [F.col("v").asc_nulls_last(), F.col("id")]).orderBy("sort_pos").collect()]
    assert got == [(1, 3), (2, 4), (3, 1), (4, 2)]


def test_row_index_spreads_a_hot_key(spark):
    df = spark.range(0, 2000).select(F.lit(7).alias("k"), F.col("id"))
    idx = with_row_index(df.repartition(4), [F.col("k")], "i")
    rows = idx.collect()
    assert sorted(r.i for r in rows) == list(range(2000))


def test_equal_width_and_equal_depth(spark, tmp_out):
    df = _vals(spark, [0.0, 1.0, 5.0, None, 10.0], col="balance")
    assert sorted((r.balance, r.part) for r in equal_width_partition(df, "balance", 5).collect()) == \
        [(0.0, 0), (1.0, 0), (5.0, 2), (10.0, 4)]
    const = _vals(spark, [2.0, 2.0], col="balance")
    assert {r.part for r in equal_width_partition(const, "balance", 5).collect()} == {0}
    assert equal_width_partition(_vals(spark, [None], col="balance"), "balance", 5).count() == 0
    ts = spark.range(0, 10000).select((F.col("id") % 997).cast("double").alias("ts"))
    lay = equal_depth_partition(ts, "ts", 10, f"{tmp_out}/d")
    stats = lay.rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")) \
        .orderBy("part").collect()
    assert [r.part for r in stats] == list(range(10))
    assert all(900 <= r.n <= 1100 for r in stats)
    assert all(stats[i].hi < stats[i + 1].lo for i in range(9))


def test_versioned_table_is_replaced_not_appended(spark, tmp_out):
    from plinth.sinks.writers import read_versioned_table, write_versioned_table

    path = f"{tmp_out}/t"
    write_versioned_table(spark.range(5), path)
    write_versioned_table(spark.range(3), path)
    assert sorted(r.id for r in read_versioned_table(spark, path).collect()) == [0, 1, 2]


def test_load_ratings_rerun_replaces_the_table(spark, data_root, tmp_out):
    import os

    from plinth.plans.ratings_jobs import load_ratings

    folder = os.path.join(data_root, "sf0.001")
    first = load_ratings(spark, folder, out_dir=f"{tmp_out}/run").count()
    assert load_ratings(spark, folder, out_dir=f"{tmp_out}/run").count() == first


def test_equal_depth_manifest_matches_the_rows(spark, tmp_out):
    from plinth.plans.ratings_jobs import equal_depth_manifest

    rows = spark.range(3000).selectExpr("id as userid", "id as movieid", "1.5D as rating", "id * 7 % 2900 as ts")
    for name, table in (("some", rows), ("none", rows.limit(0))):
        table.write.parquet(f"{tmp_out}/{name}/ratings.parquet")
        got = equal_depth_manifest(spark, f"{tmp_out}/{name}", out_dir=f"{tmp_out}/{name}-out").orderBy("part").collect()
        assert [r.part for r in got] == list(range(10)) and sum(r.row_count for r in got) == table.count()
        times = [r.ts for r in table.collect()]
        for r in got if times else ():
            assert r.row_count == sum((r.lo <= t if r.part == 0 else r.lo < t) and t <= r.hi for t in times)
            assert 270 <= r.row_count <= 330
    assert {(r.lo, r.hi) for r in got} == {(None, None)}
