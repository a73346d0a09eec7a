"""Rating jobs: load raw rating lines, build range and round-robin layouts of the ratings table,
query them with fragment pruning, insert new lines, sort, and split by equal depth.

Layouts use five fragments over the rating domain [0, 5] unless told otherwise; fragment labels
in query results are ``rangeratingspart<i>`` and ``roundrobinratingspart<j>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.layout import (
    PART,
    Layout,
    Manifest,
    assign_range,
    equal_depth_partition,
    read_manifest,
    range_partition,
    round_robin_assign,
    write_layout,
)
from plinth.operators.relational import sort_with_position
from plinth.session import run_dir
from plinth.sinks.writers import (
    export_hits, read_back, read_versioned_table, write_table, write_versioned_table,
)
from plinth.sources.lines import parse_rating_lines
from plinth.sources.tables import read_table

NUM_PARTS = 5
DOMAIN = (0.0, 5.0)
RANGE_LABEL = "rangeratingspart"
ROUND_ROBIN_LABEL = "roundrobinratingspart"
RANGE_QUERY = (1.5, 3.5)
NARROW_RANGE_QUERY = (1.2, 1.8)
POINT_QUERY = 4.5
HIT_COLUMNS = ["fragment", "userid", "movieid", "rating"]


def ratings_order() -> list[Column]:
    """Arrival order of the ratings table: time, then user, movie, rating (NULL rating first)."""
    return [F.col("ts").asc(), F.col("userid").asc(), F.col("movieid").asc(), F.col("rating").asc_nulls_first()]


def build_range_layout(ratings: DataFrame, path: str, n: int = NUM_PARTS) -> Layout:
    """Range layout of ``userid, movieid, rating`` over the rating domain."""
    return range_partition(ratings.select("userid", "movieid", "rating"), "rating", n, *DOMAIN, path)


def build_round_robin_layout(ratings: DataFrame, path: str, n: int = NUM_PARTS,
                             order: list[Column] | None = None) -> Layout:
    """Round-robin layout of ``userid, movieid, rating``; row order from ``order`` (default: arrival)."""
    order = order or ratings_order()
    cols = [c for c in ratings.columns if c in ("userid", "movieid", "rating", "ts", "line_id")]
    dealt = round_robin_assign(ratings.select(*cols), n, order)
    return write_layout(dealt.select("userid", "movieid", "rating", PART), path, Manifest("round_robin", "rating", n))


def _labelled(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(
        F.concat(F.lit(prefix), F.col(PART).cast("string")).alias("fragment"), "userid", "movieid", "rating"
    )


def _layouts(spark: SparkSession, data_dir: str, out: str, which: str = "both") -> tuple[Layout | None, Layout | None]:
    ratings = read_table(spark, data_dir, "ratings")
    rng = build_range_layout(ratings, f"{out}/range") if which in ("both", "range") else None
    rr = build_round_robin_layout(ratings, f"{out}/round_robin") if which in ("both", "round_robin") else None
    return rng, rr


# ---------------------------------------------------------------- loading

def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse ``userid::movieid::rating::ts`` lines into the ratings table and quarantine the
    lines that do not parse.  The table at ``<out>/ratings`` is replaced by a new version (the
    earlier version stays on disk, unreferenced), so a rerun never adds to an earlier load."""
    out = run_dir(spark, "load_ratings", out_dir)
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    rows = parsed.rows.select("userid", "movieid", "rating")
    write_versioned_table(rows, f"{out}/ratings")
    write_versioned_table(parsed.rejects, f"{out}/rejects")
    return read_versioned_table(spark, f"{out}/ratings")


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that are neither blank nor valid, verbatim."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines")).rejects


# ---------------------------------------------------------------- layouts and manifests

def range_partition_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five fixed-width rating fragments over [0, 5], stored partitioned by ``part``."""
    out = run_dir(spark, "range_partition_ratings", out_dir)
    rng, _ = _layouts(spark, data_dir, out, "range")
    return rng.rows.select("userid", "movieid", "rating", PART)


def range_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bounds and row count of every range fragment, empty ones included."""
    out = run_dir(spark, "range_manifest", out_dir)
    rng, _ = _layouts(spark, data_dir, out, "range")
    return Layout.open(spark, rng.path).manifest_frame(spark)


def round_robin_partition_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings dealt in arrival order into five fragments, row ``i`` to fragment ``i mod 5``."""
    out = run_dir(spark, "round_robin_partition_ratings", out_dir)
    _, rr = _layouts(spark, data_dir, out, "round_robin")
    return rr.rows.select("userid", "movieid", "rating", PART)


def round_robin_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fragment count, row count and the fragment due the next inserted row."""
    out = run_dir(spark, "round_robin_manifest", out_dir)
    _, rr = _layouts(spark, data_dir, out, "round_robin")
    return Layout.open(spark, rr.path).manifest_frame(spark)


# ---------------------------------------------------------------- queries over layouts

def range_query(rng: Layout, rr: Layout, lo: float, hi: float) -> DataFrame:
    """Rows with ``lo <= rating <= hi`` from both layouts, each labelled with its fragment."""
    return _labelled(rng.scan_range(lo, hi), RANGE_LABEL).unionByName(
        _labelled(rr.scan_range(lo, hi), ROUND_ROBIN_LABEL))


def point_query(rng: Layout, rr: Layout, v: float) -> DataFrame:
    """Rows with ``rating == v`` from both layouts, each labelled with its fragment."""
    return _labelled(rng.scan_value(v), RANGE_LABEL).unionByName(_labelled(rr.scan_value(v), ROUND_ROBIN_LABEL))


def _export_and_return(hits: DataFrame, out: str, name: str) -> DataFrame:
    write_table(hits, f"{out}/{name}_table")
    res = read_back(hits, f"{out}/{name}_table")
    export_hits(res, f"{out}/{name}_lines")
    return res


def layout_range_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Range query [1.5, 3.5] over both layouts, exported as ``fragment, userid, movieid, rating``."""
    out = run_dir(spark, "layout_range_query", out_dir)
    rng, rr = _layouts(spark, data_dir, out)
    return _export_and_return(range_query(rng, rr, *RANGE_QUERY), out, "range_query")


def layout_point_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point query 4.5 over both layouts, exported as ``fragment, userid, movieid, rating``."""
    out = run_dir(spark, "layout_point_query", out_dir)
    rng, rr = _layouts(spark, data_dir, out)
    return _export_and_return(point_query(rng, rr, POINT_QUERY), out, "point_query")


def range_scan_range_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings in [1.2, 1.8] from the range layout, reading only fragments that can match."""
    out = run_dir(spark, "range_scan_range_layout", out_dir)
    rng, _ = _layouts(spark, data_dir, out, "range")
    return _labelled(rng.scan_range(*NARROW_RANGE_QUERY), RANGE_LABEL)


def range_scan_round_robin_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings in [1.5, 3.5] from the round-robin layout (every fragment may match)."""
    out = run_dir(spark, "range_scan_round_robin_layout", out_dir)
    _, rr = _layouts(spark, data_dir, out, "round_robin")
    return _labelled(rr.scan_range(*RANGE_QUERY), ROUND_ROBIN_LABEL)


def point_scan_range_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings equal to 4.5 from the range layout, reading only the owner fragment."""
    out = run_dir(spark, "point_scan_range_layout", out_dir)
    rng, _ = _layouts(spark, data_dir, out, "range")
    return _labelled(rng.scan_value(POINT_QUERY), RANGE_LABEL)


def point_scan_round_robin_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings equal to 4.5 from the round-robin layout."""
    out = run_dir(spark, "point_scan_round_robin_layout", out_dir)
    _, rr = _layouts(spark, data_dir, out, "round_robin")
    return _labelled(rr.scan_value(POINT_QUERY), ROUND_ROBIN_LABEL)


# ---------------------------------------------------------------- inserts

def insert_range(layout: Layout, new_rows: DataFrame, staging: str) -> DataFrame:
    """Append rows to a range layout, each into the fragment owning its value.

    Rows outside the domain are not inserted.  The assigned rows are staged once, so the append
    and the returned frame see the same rows.
    """
    assigned = assign_range(new_rows, layout.manifest.column, layout.manifest.bounds)
    write_table(assigned, staging)
    staged = read_back(assigned, staging)
    layout.append(staged)
    return staged


def insert_round_robin(layout: Layout, new_rows: DataFrame, order: list[Column], staging: str) -> DataFrame:
    """Append rows to a round-robin layout, continuing the rotation at the newest manifest's next fragment."""
    newest = read_manifest(new_rows.sparkSession, layout.path)
    assigned = round_robin_assign(new_rows, newest.num_parts, order, start=newest.next_part)
    write_table(assigned, staging)
    staged = read_back(assigned, staging)
    layout.append(staged)
    return staged


def range_insert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the valid new rating lines into the range layout; quarantine the rejected ones."""
    out = run_dir(spark, "range_insert_ratings", out_dir)
    rng, _ = _layouts(spark, data_dir, out, "range")
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    write_table(parsed.rejects, f"{out}/rejects")
    staged = insert_range(rng, parsed.rows, f"{out}/inserted")
    return staged.select("line_id", "userid", "movieid", "rating", PART)


def round_robin_insert_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert the valid new rating lines, in line order, into the round-robin layout."""
    out = run_dir(spark, "round_robin_insert_ratings", out_dir)
    _, rr = _layouts(spark, data_dir, out, "round_robin")
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    write_table(parsed.rejects, f"{out}/rejects")
    staged = insert_round_robin(rr, parsed.rows, [F.col("line_id").asc()], f"{out}/inserted")
    return staged.select("line_id", "userid", "movieid", "rating", PART)


# ---------------------------------------------------------------- end to end

def ratings_partition_and_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load rating lines, build both layouts and manifests, run the range and point queries and
    write both result files.  Returns the hits of both queries with a ``query`` column."""
    out = run_dir(spark, "ratings_partition_and_query", out_dir)
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    write_table(parsed.rows, f"{out}/ratings")
    write_table(parsed.rejects, f"{out}/rejects")
    ratings = read_back(parsed.rows, f"{out}/ratings")
    rng = build_range_layout(ratings, f"{out}/range")
    rr = build_round_robin_layout(ratings, f"{out}/round_robin", order=[F.col("line_id").asc()])
    rq = _export_and_return(range_query(rng, rr, *RANGE_QUERY), out, "range_query")
    pq = _export_and_return(point_query(rng, rr, POINT_QUERY), out, "point_query")
    return rq.withColumn("query", F.lit("range")).unionByName(pq.withColumn("query", F.lit("point")))


# ---------------------------------------------------------------- sorting and equal depth

def sort_ratings_by_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All ratings sorted by rating (NULLs last; ties by ts, userid, movieid) with 1-based
    positions, written as a new table."""
    out = run_dir(spark, "sort_ratings_by_rating", out_dir)
    ratings = read_table(spark, data_dir, "ratings").select("userid", "movieid", "rating", "ts")
    order = [F.col("rating").asc_nulls_last(), F.col("ts").asc(), F.col("userid").asc(), F.col("movieid").asc()]
    ranked = sort_with_position(ratings, order)
    write_table(ranked, f"{out}/sorted")
    return read_back(ranked, f"{out}/sorted")


def equal_depth_partition_ratings(spark: SparkSession, data_dir: str, n: int = 10,
                                  out_dir: str | None = None) -> DataFrame:
    """Ratings split by time into ``n`` fragments of about equal row count."""
    out = run_dir(spark, "equal_depth_partition_ratings", out_dir)
    ratings = read_table(spark, data_dir, "ratings").select("userid", "movieid", "rating", "ts")
    layout = equal_depth_partition(ratings, "ts", n, f"{out}/layout")
    return layout.rows.select("userid", "movieid", "rating", "ts", PART)


def equal_depth_manifest(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """Time bounds and row count of each of the ``n`` fragments of the equal-depth ratings layout.

    All comes from the layout's manifest, not from its rows.  The layout itself is open at both ends; the
    outer bounds here are the first and last time when it was built.  Without ratings all bounds are null
    and all counts 0.
    """
    out = run_dir(spark, "equal_depth_manifest", out_dir)
    ratings = read_table(spark, data_dir, "ratings").select("userid", "movieid", "rating", "ts")
    manifest = equal_depth_partition(ratings, "ts", n, f"{out}/layout").manifest
    first, last = manifest.ends
    if first is None:
        rows = [(i, None, None, 0) for i in range(n)]
    else:
        bounds = [first, *(int(b) for b in manifest.bounds[1:-1]), last]
        rows = [(i, bounds[i], bounds[i + 1], c) for i, c in enumerate(manifest.fragment_counts)]
    return spark.createDataFrame(rows, "part int, lo bigint, hi bigint, row_count bigint")
