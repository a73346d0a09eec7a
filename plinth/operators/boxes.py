"""Rectangles dealt into square boxes that hold few of them each, for work on what they cover together.

The plane is cut into boxes from coarse to fine, and only where more than ``BOX_RECTS`` rectangles meet a
box.  A box that one rectangle covers completely is settled at once, however many others lie in it: it
has no outline, its whole area is covered, and all that meet it are connected through that rectangle.
So rectangles are copied along their edges only, and the copies grow in line with the rectangles.

Box sides are powers of two and boxes start at multiples of them, so borders are exact.  A box owns its
lower and left edge.  Inside a box the same cutting goes on in memory, at the rectangles' own edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import ensure_checkpoint_dir

#: Rectangles that may meet in one task's box, apart from boxes that cannot be cut any further.
BOX_RECTS = 500
#: A side is cut into 2 ** CUT_BITS parts at a time, and so often at most.
CUT_BITS, MAX_CUTS = 2, 12
#: Rectangles that are compared at once inside a box.
FEW = 48

SIDES = ["xmin", "ymin", "xmax", "ymax"]
BOX = ["_side", "_bx", "_by"]


def deal_into_boxes(rects: DataFrame, keys: list[str], id_col: str, box_rects: int = BOX_RECTS) -> tuple[DataFrame, DataFrame]:
    """Two tables of ``keys``, ``id_col``, the sides and the box: rectangles to work on box by box, and those of
    settled boxes with ``_cover``, the id of a rectangle that covers the box.

    Each group of ``keys`` has boxes of its own.  ``rects`` should hold rectangles with an area only.
    """
    ensure_checkpoint_dir(rects.sparkSession)
    state = rects.select(*keys, id_col, *SIDES)
    ends = state.agg(F.max(F.greatest(F.col("xmax"), F.col("ymax"), -F.col("xmin"), -F.col("ymin")))).first()[0]
    side = 2.0 ** math.ceil(math.log2(ends)) if ends and ends > 0 else 1.0
    corner = lambda c, s: F.floor(F.col(c) / s).cast("long")
    state = state.withColumn("_side", F.lit(side)).withColumn("_bx", F.explode(F.sequence(corner("xmin", side), corner("xmax", side)))) \
        .withColumn("_by", F.explode(F.sequence(corner("ymin", side), corner("ymax", side)))).checkpoint()
    x, y = F.col("_bx") * F.col("_side"), F.col("_by") * F.col("_side")
    covers = (F.col("xmin") < x) & (F.col("ymin") < y) & (F.col("xmax") >= x + F.col("_side")) & (F.col("ymax") >= y + F.col("_side"))
    few, settled = [], []
    for cut in range(MAX_CUTS):
        full = state.groupBy(*keys, *BOX).agg(F.count("*").alias("_n"), F.min(F.when(covers, F.col(id_col))).alias("_cover")) \
            .where(F.col("_n") > box_rects).drop("_n").withColumn("_full", F.lit(True))
        marked = state.join(full, [*keys, *BOX], "left").checkpoint()
        few.append(marked.where("_full is null").drop("_full", "_cover"))
        settled.append(marked.where("_cover is not null").drop("_full"))
        rest = marked.where("_full and _cover is null").drop("_full", "_cover")
        if rest.isEmpty():
            break
        if cut == MAX_CUTS - 1:
            few.append(rest)
            break
        parts, smaller = 1 << CUT_BITS, F.col("_side") / (1 << CUT_BITS)
        inner = lambda low, high, at: F.explode(F.sequence(
            F.greatest(F.floor(F.col(low) / smaller), F.col(at) * parts), F.least(F.floor(F.col(high) / smaller), F.col(at) * parts + parts - 1)))
        state = rest.withColumn("_bx", inner("xmin", "xmax", "_bx")).withColumn("_by", inner("ymin", "ymax", "_by")).withColumn("_side", smaller)
    union = lambda frames: frames[0] if len(frames) == 1 else union([frames[0].unionByName(frames[1]), *frames[2:]])
    return union(few), union(settled)


def _small_boxes(rects: np.ndarray, box: tuple[float, float, float, float]) -> Iterator[tuple[tuple, np.ndarray, int | None]]:
    """Cut a box until few rectangles meet each part: (part, rectangles, the one that covers it or None)."""
    open_boxes = [(box, np.arange(len(rects)))]
    while open_boxes:
        part, of = open_boxes.pop()
        r = rects[of]
        cover = np.flatnonzero((r[:, 0] < part[0]) & (r[:, 1] < part[1]) & (r[:, 2] >= part[2]) & (r[:, 3] >= part[3]))
        best = None
        if not len(cover) and len(of) > FEW:
            for axis in (0, 1):
                edges = r[:, [axis, axis + 2]].ravel()
                edges = edges[(edges > part[axis]) & (edges < part[axis + 2])]
                if len(edges):
                    at = np.partition(edges, len(edges) // 2)[len(edges) // 2]
                    low, high = of[r[:, axis] <= at], of[r[:, axis + 2] >= at]
                    if best is None or max(len(low), len(high)) < max(len(best[2]), len(best[3])):
                        best = axis, at, low, high
        if best is None or max(len(best[2]), len(best[3])) == len(of):
            yield part, of, of[cover[0]] if len(cover) else None
            continue
        axis, at, low, high = best
        below, above = list(part), list(part)
        below[axis + 2] = above[axis] = at
        open_boxes += [(tuple(below), low), (tuple(above), high)]


def outline(rects: np.ndarray, box: tuple) -> np.ndarray:
    """Vertices in the box of the outline of what the rectangles cover: an array of x and y.

    At a vertex one, three, or two opposite quadrants around the point are covered.
    """
    found = [np.zeros((0, 2))]
    for part, of, cover in _small_boxes(rects, box):
        if cover is not None:
            continue
        r = rects[of]
        lines = [np.unique(r[:, [a, a + 2]]) for a in (0, 1)]
        lines = [v[(v >= part[a]) & (v < part[a + 2])] for a, v in enumerate(lines)]
        after = [((r[:, a, None] <= v) & (v < r[:, a + 2, None])).astype(np.float32) for a, v in enumerate(lines)]
        before = [((r[:, a, None] < v) & (v <= r[:, a + 2, None])).astype(np.float32) for a, v in enumerate(lines)]
        covered = lambda x, y: (x.T @ y > 0).astype(np.int8)
        x, y = np.nonzero(covered(after[0], after[1]) + covered(before[0], before[1]) != covered(before[0], after[1]) + covered(after[0], before[1]))
        found.append(np.stack([lines[0][x], lines[1][y]], axis=1))
    return np.concatenate(found)


def area(rects: np.ndarray, box: tuple) -> float:
    """Area that the rectangles cover inside the box, overlaps counted once."""
    total = 0.0
    for part, of, cover in _small_boxes(rects, box):
        if cover is not None:
            total += (part[2] - part[0]) * (part[3] - part[1])
            continue
        r = rects[of]
        lines = [np.unique(np.clip(r[:, [a, a + 2]], part[a], part[a + 2])) for a in (0, 1)]
        spans = [((r[:, a, None] <= v[:-1]) & (v[1:] <= r[:, a + 2, None])).astype(np.float32) for a, v in enumerate(lines)]
        total += float(np.diff(lines[0]) @ (spans[0].T @ spans[1] > 0) @ np.diff(lines[1]))
    return total


def links(rects: np.ndarray, box: tuple) -> np.ndarray:
    """Pairs of rectangles that join all that are connected inside the box: no more than a tree of each part."""
    found = [np.zeros((0, 2), np.int64)]
    for _, of, cover in _small_boxes(rects, box):
        if cover is not None:
            found.append(np.stack([of, np.full(len(of), cover)], axis=1))
            continue
        rest = of
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                at = frontier.pop()
                r, own = rects[rest], rects[at]
                near = (r[:, 0] <= own[2]) & (r[:, 2] >= own[0]) & (r[:, 1] <= own[3]) & (r[:, 3] >= own[1])
                found.append(np.stack([rest[near], np.full(near.sum(), at)], axis=1))
                frontier.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(found)


def per_box(rows: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray, tuple], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """``keys`` and the ``columns`` that ``work`` makes of the rows, rectangles and borders of each box."""
    kinds = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)

    def run(table: pa.Table) -> pa.Table:
        side, bx, by = (table.column(c)[0].as_py() for c in BOX)
        rects = np.stack([table.column(c).to_numpy() for c in SIDES], axis=1)
        made = {k: pa.array(v) for k, v in work(table, rects, (bx * side, by * side, (bx + 1) * side, (by + 1) * side)).items()}
        n = len(next(iter(made.values())))
        return pa.table({k: pa.array([table.column(k)[0].as_py()] * n, table.schema.field(k).type) for k in keys} | made)

    return rows.groupBy(*keys, *BOX).applyInArrow(run, f"{kinds}, {columns}" if keys else columns)
