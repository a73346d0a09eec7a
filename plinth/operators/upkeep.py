"""Upkeep of stored range layouts: merge newer rows by key, and even out fragments that have grown apart."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.layout import PART, Layout, assign_range
from plinth.session import ensure_checkpoint_dir

#: Value ranges that new fragment bounds are chosen from.
HISTOGRAM_BINS = 1000


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row for each combination of ``keys``: the one with the greatest values of ``order``, compared in turn."""
    others = [c for c in rows.columns if c not in keys and c not in order]
    return rows.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_newest")).select(*keys, "_newest.*").select(*rows.columns)


def merge_newest(layout: Layout, rows: DataFrame, keys: list[str], order: list[str]) -> Layout:
    """Merge ``rows`` into a range layout that has one row for each combination of ``keys``.

    A row replaces the stored one of its keys if it is greater by ``order``, and moves to the fragment that
    owns its value.  Only fragments that gain or lose a row are written again; with nothing newer, the
    layout stays as it is.  So merging the same rows again changes nothing, and their order does not
    matter.  Values outside the layout's bounds, and nulls, are ignored.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    m = layout.manifest
    columns = [f.name for f in m.schema.fields]
    offered = newest_rows(assign_range(rows, m.column, m.bounds).select(*columns), keys, order)
    same = lambda left, right: reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_old_{k}"]) for k in keys])
    stored = layout.rows.select(*[F.col(c).alias(f"_old_{c}") for c in dict.fromkeys([*keys, *order, PART])])
    newer = F.col(f"_old_{PART}").isNull() | (F.struct(*order) > F.struct(*[F.col(f"_old_{c}").alias(c) for c in order]))
    changed = offered.join(stored, same(offered, stored), "left").where(newer).select(*columns, f"_old_{PART}").checkpoint()
    touched = [r[0] for r in changed.select(F.explode(F.array(PART, f"_old_{PART}")).alias("p")).where("p is not null").distinct().collect()]
    if not touched:
        return layout
    replaced = changed.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    current = layout.rows.where(F.col(PART).isin(touched))
    return layout.replace(current.join(replaced, same(current, replaced), "left_anti").unionByName(changed.select(*columns)), touched)


def value_histogram(rows: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> list[tuple[float, int]]:
    """(upper end, rows) of consecutive value ranges, each holding few rows or one frequent value.

    The ends are approximate quantiles, so besides the rows of its upper end a range has about one in
    ``bins`` rows.  However many rows or values there are, ``bins`` counts reach the driver.
    """
    ends = sorted(set(rows.approxQuantile(column, [i / bins for i in range(1, bins + 1)], 0.25 / bins)))
    if not ends:
        return []
    # Bucketizer's ranges are closed below; these are closed above.
    splits = [-math.inf, *(math.nextafter(e, math.inf) for e in ends), math.inf]
    counted = Bucketizer(splits=splits, inputCol="_value", outputCol="_bin").transform(rows.select(F.col(column).cast("double").alias("_value"))) \
        .groupBy("_bin").count().collect()
    sizes = {int(r["_bin"]): r["count"] for r in counted}
    return [(end, sizes.get(i, 0)) for i, end in enumerate([*ends, math.inf]) if sizes.get(i)]


def even_bounds(histogram: list[tuple[float, int]], n: int, lo: float, hi: float) -> list[float]:
    """Bounds of ``n`` consecutive fragments over ``[lo, hi]`` whose largest is as small as the ranges allow.

    The smallest possible size is found by bisection: for a given size, filling fragments one after the
    other needs the fewest of them.
    """
    def cuts(size: int) -> list[float]:
        out, held = [], 0
        for i, (_, rows) in enumerate(histogram):
            if held and held + rows > size:
                out.append(histogram[i - 1][0])
                held = 0
            held += rows
        return out

    low, high = max((rows for _, rows in histogram), default=0), sum(rows for _, rows in histogram)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(middle)) < n else (middle + 1, high)
    inner = cuts(low)
    return [lo, *inner, *[hi] * (n - len(inner))]


def rebalance(layout: Layout) -> Layout:
    """Store a range layout again with bounds that even out its fragments, covering the same values."""
    m = layout.manifest
    bounds = even_bounds(value_histogram(layout.rows, m.column), m.num_parts, m.bounds[0], m.bounds[-1])
    return layout.replace(assign_range(layout.rows.drop(PART), m.column, bounds), bounds=bounds)
