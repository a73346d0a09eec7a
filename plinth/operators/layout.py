"""Partitioned table layouts: range, round-robin, equal-width and equal-depth fragments.

A layout is a folder of Parquet data, partitioned by the fragment number ``part``, with small records in
``<layout>/_manifest``.  A build record says how rows are dealt to fragments and which data folders hold
them.  Each insert or stream batch writes a data folder and a record of its own, with its row counts;
reading adds them up.  So inserts never touch what is stored, and several can run at once.  Rebuilding
a layout, or some of its fragments, writes new data and a build record of the next version, which takes
the place of the earlier one; inserts belong to the version that they were dealt for.

A layout can be opened from its path alone and is queried with fragment pruning: a query turns its
predicate into ``part IN (...)`` from the bounds, which Spark applies as a partition filter before any
file is opened.

Assignment, manifest and pruning all use the same list of bound doubles, so they can never
disagree at an edge.  Range fragments are closed on the right: fragment 0 is ``[b0, b1]`` and
fragment ``i > 0`` is ``(b_i, b_i+1]``.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.operators.relational import with_row_index
from plinth.sinks.records import newest, read_records, unique_name, write_record

PART = "part"
MANIFEST = "_manifest"


def range_bounds(n: int, lo: float, hi: float) -> list[float]:
    """``n + 1`` bounds ``lo + (hi - lo) * i / n``; the last is exactly ``hi``."""
    if n < 1:
        raise ValueError("a layout needs at least one fragment")
    return [lo + (hi - lo) * i / n for i in range(n)] + [float(hi)]


def range_part(col: Column, bounds: list[float]) -> Column:
    """Fragment number of a value, NULL when it is NULL or outside ``[b0, b_n]``.

    Not ``width_bucket``: that is closed on the left, while these fragments are closed on the right.
    """
    n = len(bounds) - 1
    expr = None
    for i in range(n):
        lower = col >= bounds[i] if i == 0 else col > bounds[i]
        cond = lower & (col <= bounds[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


def fragments_for_range(bounds: list[float], qlo: float, qhi: float) -> list[int]:
    """Fragments that can hold a value in ``[qlo, qhi]``."""
    out = []
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        meets_low = qhi >= lo if i == 0 else qhi > lo
        if qlo <= hi and meets_low and qlo <= qhi:
            out.append(i)
    return out


def fragment_for_value(bounds: list[float], v: float) -> int | None:
    """The one fragment whose bounds contain ``v``, or None outside the domain."""
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        if (v >= lo if i == 0 else v > lo) and v <= hi:
            return i
    return None


@dataclass
class Manifest:
    """How a layout deals its rows, and what is stored."""

    kind: str                      # "range" or "round_robin"
    column: str | None             # column that scans filter on
    num_parts: int
    bounds: list[float] = field(default_factory=list)
    schema_json: str = ""
    ends: list | None = None       # smallest and largest value of the column, where the build looked at them
    # Data folders below the layout's path: {"folder", "counts" (rows by fragment), "key", "before"}.  A
    # stream batch that runs again has the key of its first run and replaces it; ``before`` is the number
    # of rows that were stored earlier.  "only" lists the fragments that are still valid, if not all are.
    pieces: list[dict] = field(default_factory=list)
    version: int = 0
    name: str = ""

    @property
    def fragment_counts(self) -> list[int]:
        return [sum(p["counts"][i] for p in self.pieces if i in p.get("only", [i])) for i in range(self.num_parts)]

    @property
    def row_count(self) -> int:
        return sum(self.fragment_counts)

    @property
    def next_part(self) -> int:
        """The fragment due the next row of a round-robin layout."""
        return self.row_count % self.num_parts

    def count_before(self, key: str) -> int:
        """Rows stored before the batch ``key``, also when it runs again."""
        return next((p["before"] for p in self.pieces if p.get("key") == key), self.row_count)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    @property
    def folders(self) -> list[str]:
        """Folders that hold the valid rows."""
        return [folder for p in self.pieces for folder in (
            [f"{p['folder']}/{PART}={i}" for i in p["only"] if p["counts"][i]] if "only" in p else [p["folder"]])]


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The newest version of the layout at ``path``, with all that was inserted into it."""
    records = read_records(spark, f"{path}/{MANIFEST}")
    build = newest([r for r in records if "kind" in r])
    if build is None:
        raise FileNotFoundError(f"no layout manifest under {path}")
    inserts = {r["key"]: r for r in records if r.get("build") == build["name"]}
    manifest = Manifest(**build)
    manifest.pieces = manifest.pieces + list(inserts.values())
    return manifest


def fragment_counts(df: DataFrame, n: int) -> list[int]:
    """Rows per fragment ``0..n-1`` of rows carrying ``part`` (one small aggregate)."""
    got = {r[0]: r[1] for r in df.groupBy(PART).agg(F.count(F.lit(1))).collect()}
    return [int(got.get(i, 0)) for i in range(n)]


def _write_piece(df: DataFrame, path: str, num_parts: int) -> dict:
    """Write rows carrying ``part`` into a new data folder of the layout; returns what its record says.

    Each task writes its own rows straight into the fragment folders, so this needs no shuffle, and a
    fragment with a third of the rows is still written by many tasks.  The folder's name has the form of a
    partition, so one scan reads all folders.
    """
    folder = f"segment={unique_name()}"
    df.write.mode("errorifexists").partitionBy(PART).parquet(f"{path}/{folder}")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{path}/{folder}")
    return {"folder": folder, "counts": fragment_counts(stored, num_parts)}


def insert_rows(df: DataFrame, path: str, manifest: Manifest, key: str | None = None, before: int = 0) -> None:
    """Add rows carrying ``part`` to the layout; a ``key`` makes the same batch count once if it runs again."""
    piece = _write_piece(df, path, manifest.num_parts)
    write_record(df.sparkSession, f"{path}/{MANIFEST}", piece | {"build": manifest.name, "key": key or piece["folder"], "before": before})


@dataclass
class Layout:
    """An opened layout: its path, manifest and rows (``part`` included)."""

    path: str
    manifest: Manifest
    rows: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Layout":
        m = read_manifest(spark, path)
        folders, columns = [f"{path}/{f}" for f in m.folders], [f.name for f in m.schema.fields]
        if not folders:
            return cls(path, m, spark.createDataFrame([], m.schema))
        return cls(path, m, spark.read.schema(m.schema).option("basePath", path).parquet(*folders).select(*columns))

    def label(self, prefix: str) -> Column:
        return F.concat(F.lit(prefix), F.col(PART).cast("string"))

    def scan_range(self, lo: float, hi: float) -> DataFrame:
        """Rows with ``lo <= column <= hi``; range layouts read only fragments that can match."""
        col = F.col(self.manifest.column)
        rows = self.rows
        if self.manifest.kind == "range":
            parts = fragments_for_range(self.manifest.bounds, lo, hi)
            rows = rows.where(F.col(PART).isin(parts)) if parts else rows.limit(0)
        return rows.where(col.between(lo, hi))

    def scan_value(self, v: float) -> DataFrame:
        """Rows with ``column == v``; a range layout reads at most the owner fragment."""
        col = F.col(self.manifest.column)
        rows = self.rows
        if self.manifest.kind == "range":
            owner = fragment_for_value(self.manifest.bounds, v)
            if owner is None:
                return rows.limit(0)
            rows = rows.where(F.col(PART) == owner)
        return rows.where(col == v)

    def manifest_frame(self, spark: SparkSession) -> DataFrame:
        m = self.manifest
        if m.kind == "round_robin":
            return spark.createDataFrame(
                [(m.num_parts, m.row_count, m.next_part)], "num_parts int, row_count bigint, next_part int"
            )
        counts = m.fragment_counts
        rows = [(i, float(m.bounds[i]), float(m.bounds[i + 1]), int(counts[i])) for i in range(m.num_parts)]
        return spark.createDataFrame(rows, "part int, lo double, hi double, row_count bigint")

    def append(self, new_rows: DataFrame) -> "Layout":
        """Append rows that already carry ``part`` as a new data folder; nothing is rewritten."""
        columns = [f.name for f in self.manifest.schema.fields]
        insert_rows(new_rows.select(*columns), self.path, self.manifest)
        return Layout.open(new_rows.sparkSession, self.path)

    def replace(self, new_rows: DataFrame, fragments: list[int] | None = None, bounds: list[float] | None = None) -> "Layout":
        """Store ``new_rows`` (carrying ``part``) instead of ``fragments``, or instead of all rows.

        Other fragments keep their files.  Earlier files stay on disk but no longer belong to the layout.
        ``bounds`` are new fragment bounds, for when all rows are replaced.  Inserts that run at the same
        time go to the earlier version, so none should.
        """
        m = self.manifest
        piece = _write_piece(new_rows.select(*[f.name for f in m.schema.fields]), self.path, m.num_parts)
        kept = [] if fragments is None else [
            p | {"only": only} for p in m.pieces if (only := [i for i in p.get("only", range(m.num_parts)) if i not in fragments and p["counts"][i]])]
        _write_build(new_rows.sparkSession, self.path, dataclasses.replace(m, pieces=[*kept, piece], bounds=bounds or m.bounds))
        return Layout.open(new_rows.sparkSession, self.path)


def _write_build(spark: SparkSession, path: str, manifest: Manifest) -> None:
    earlier = newest([r for r in read_records(spark, f"{path}/{MANIFEST}") if "kind" in r])
    write_record(spark, f"{path}/{MANIFEST}", manifest.__dict__ | {"version": earlier["version"] + 1 if earlier else 1})


def write_layout(df: DataFrame, path: str, manifest: Manifest) -> Layout:
    """Write rows carrying ``part`` as the next version of the layout at ``path``.

    An earlier build of the same layout stays on disk but is no longer referenced, so rebuilding
    never doubles rows and never deletes anything.
    """
    manifest.pieces, manifest.schema_json = [_write_piece(df, path, manifest.num_parts)], df.schema.json()
    _write_build(df.sparkSession, path, manifest)
    return Layout.open(df.sparkSession, path)


def assign_range(df: DataFrame, column: str, bounds: list[float]) -> DataFrame:
    """Rows with a fragment number; NULL and out-of-domain values are dropped."""
    return df.withColumn(PART, range_part(F.col(column), bounds)).where(F.col(PART).isNotNull())


def range_partition(df: DataFrame, column: str, n: int, lo: float, hi: float, path: str) -> Layout:
    """Fixed-domain range layout of ``n`` equal-width fragments over ``[lo, hi]``."""
    bounds = range_bounds(n, lo, hi)
    return write_layout(assign_range(df, column, bounds), path, Manifest("range", column, n, bounds))


def equal_width_bounds(df: DataFrame, column: str, n: int) -> list[float] | None:
    """Bounds of ``n`` equal widths between the column's smallest and largest value."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        return [lo] + [hi] * n
    return range_bounds(n, lo, hi)


def equal_width_partition(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Data-derived range partition: ``n`` equal widths between min and max, same edge rule.

    NULLs are dropped; a constant column puts every row in fragment 0; empty in, empty out.
    """
    bounds = equal_width_bounds(df, column, n)
    if bounds is None:
        return df.withColumn(PART, F.lit(None).cast("int")).limit(0)
    if bounds[0] == bounds[-1]:
        return df.where(F.col(column).isNotNull()).withColumn(PART, F.lit(0))
    return assign_range(df, column, bounds)


def equal_depth_bounds(df: DataFrame, column: str, n: int, rel_error: float = 0.001) -> list[float]:
    """``n - 1`` cut values at the 1/n, 2/n, ... approximate quantiles of the column."""
    probs = [i / n for i in range(1, n)]
    cuts = df.approxQuantile(column, probs, rel_error)
    return [float(c) for c in cuts]


def depth_part(col: Column, cuts: list[float]) -> Column:
    """Fragment of a value given ascending cut values: the number of cuts below it."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(col > c, 1).otherwise(0)
    return expr.cast("int")


def equal_depth_partition(df: DataFrame, column: str, n: int, path: str, rel_error: float = 0.001) -> Layout:
    """Range layout with fragments of about equal row count (bounds from approximate quantiles).

    The cut values come from Spark's distributed quantile sketch, so no sort is needed.  The
    layout is a range layout with bounds ``[-inf, cut_1, ..., cut_n-1, +inf]``: rows with equal
    values share a fragment and every fragment is an ordered range of the column.  A column
    without values gives a single empty fragment.
    """
    cuts = equal_depth_bounds(df, column, n, rel_error)
    bounds = [float("-inf")] + cuts + [float("inf")]
    ends = list(df.agg(F.min(column), F.max(column)).first())
    return write_layout(assign_range(df, column, bounds), path, Manifest("range", column, len(bounds) - 1, bounds, ends=ends))


def round_robin_assign(df: DataFrame, n: int, order: list[Column], start: int = 0) -> DataFrame:
    """Deal rows into ``n`` fragments in turn following ``order``: row ``i`` goes to ``(start + i) mod n``."""
    indexed = with_row_index(df, order, "_i")
    return indexed.withColumn(PART, F.pmod(F.col("_i") + F.lit(start), F.lit(n)).cast("int")).drop("_i")


def round_robin_partition(df: DataFrame, n: int, order: list[Column], path: str, value_column: str) -> Layout:
    """Round-robin layout: the caller's ``order`` (made total) defines row ``i``.

    ``value_column`` is the column that range and point scans of the layout filter on; every
    fragment may hold any value, so scans read all fragments.
    """
    return write_layout(round_robin_assign(df, n, order), path, Manifest("round_robin", value_column, n))
