"""Equi-joins with clashing names, salted joins and the tagged-line join."""

from pyspark.sql import functions as F

from plinth.operators.relational import equi_join, salted_join
from plinth.operators.tagged import tagged_join
from plinth.sources.lines import parse_tagged_lines


def test_equi_join_renames_right_key_and_clashes(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k long, v string")
    out = equi_join(left, right, "k", "k")
    assert out.columns == ["k", "v", "k_2", "v_2"]
    assert out.count() == 4


def test_equi_join_repeats_suffix_until_unique(spark):
    left = spark.createDataFrame([(1, 2)], "k long, v_2 long")
    right = spark.createDataFrame([(1, 3)], "k long, v long")
    out = equi_join(left, right.withColumnRenamed("v", "v_2"), "k", "k")
    assert out.columns == ["k", "v_2", "k_2", "v_2_2"]


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    left = spark.createDataFrame([(i, f"l{i}") for i in range(20)], "lk long, lv string")
    right = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 20).alias("rk"),
                                        F.col("id").alias("rid"))
    salted = salted_join(left, right, "lk", "rk", block_rows=100)
    plain = left.join(right, F.col("lk") == F.col("rk"))
    assert sorted(salted.select("lk", "rid").collect()) == sorted(plain.select("lk", "rid").collect())


def test_tagged_join_pairs_all_cross_tag_lines(spark):
    # made-up mixed-relation lines: key 1 has two R and two S lines, key 2 one R only
    lines = ["R,1,a", "R, 1,b", "S,1,c", "S,1,d", "R,2,e"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    pairs = tagged_join(parse_tagged_lines(df).rows).collect()
    assert sorted((p.left_line_id, p.right_line_id) for p in pairs) == [(0, 2), (0, 3), (1, 2), (1, 3)]
    assert all(p.left_tag == "R" and p.right_tag == "S" for p in pairs)


def test_tagged_join_with_three_tags_and_repeated_lines(spark):
    # made-up mixed-relation lines with three tags and a repeated line
    lines = ["A,k,1", "B,k,2", "C,k,3", "C,k,3", "B,kk,4"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    pairs = tagged_join(parse_tagged_lines(df).rows, block_rows=1).collect()
    assert sorted((p.left_tag, p.right_tag, p.left_line_id, p.right_line_id) for p in pairs) == [
        ("A", "B", 0, 1), ("A", "C", 0, 2), ("A", "C", 0, 3), ("B", "C", 1, 2), ("B", "C", 1, 3)]
