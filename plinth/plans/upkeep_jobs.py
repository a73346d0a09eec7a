"""Jobs on rating layouts that are already stored: query them, keep them current, even them out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.layout import PART, Layout, range_partition
from plinth.operators.upkeep import merge_newest, newest_rows, rebalance
from plinth.plans.ratings_jobs import (
    DOMAIN, NUM_PARTS, POINT_QUERY, RANGE_QUERY, point_query, range_insert_ratings, range_query, round_robin_insert_ratings,
)
from plinth.session import run_dir
from plinth.sinks.writers import export_hits, write_table
from plinth.sources.lines import parse_rating_lines
from plinth.sources.tables import read_table


def query_layouts(spark: SparkSession, range_path: str, round_robin_path: str, out: str,
                  between: tuple[float, float] = RANGE_QUERY, equal: float = POINT_QUERY) -> DataFrame:
    """Ask two stored rating layouts for a range and for a single rating.

    The layouts are opened from their paths alone and only read.  Each query's hits are exported as text
    below ``out``; all are returned with the query's name.
    """
    by_range, dealt = Layout.open(spark, range_path), Layout.open(spark, round_robin_path)
    hits = {"range": range_query(by_range, dealt, *between), "point": point_query(by_range, dealt, equal)}
    for name, rows in hits.items():
        export_hits(rows, f"{out}/{name}_lines")
    return hits["range"].select(F.lit("range").alias("query"), "*").union(hits["point"].select(F.lit("point").alias("query"), "*"))


def query_stored_layouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both rating layouts, insert the new rating lines into them, then query them from their paths."""
    out = run_dir(spark, "query_stored_layouts", out_dir)
    range_insert_ratings(spark, data_dir, f"{out}/by_range")
    round_robin_insert_ratings(spark, data_dir, f"{out}/dealt")
    return query_layouts(spark, f"{out}/by_range/range", f"{out}/dealt/round_robin", out)


def current_ratings_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's newest rating of each movie, in a range layout that new rating lines are merged into.

    At equal times the higher rating counts.  Ratings that are null or outside the domain are ignored;
    lines that do not parse are set aside.
    """
    out = run_dir(spark, "current_ratings_layout", out_dir)
    keys, order = ["userid", "movieid"], ["ts", "rating"]
    ratings = read_table(spark, data_dir, "ratings").select("userid", "movieid", "rating", "ts").where(F.col("rating").between(*DOMAIN))
    layout = range_partition(newest_rows(ratings, keys, order), "rating", NUM_PARTS, *DOMAIN, f"{out}/layout")
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"), with_time=True)
    write_table(parsed.rejects, f"{out}/rejects")
    return merge_newest(layout, parsed.rows, keys, order).rows.select("userid", "movieid", "rating", "ts", PART)


def rating_layout_rebalance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The range layout of ratings after new lines went in, with new bounds that even out its fragments."""
    out = run_dir(spark, "rating_layout_rebalance", out_dir)
    range_insert_ratings(spark, data_dir, out)
    return rebalance(Layout.open(spark, f"{out}/range")).rows.select("userid", "movieid", "rating", PART)
