"""Reduce-side equi-join of relations mixed in one text file.

Every valid line carries a tag (its relation) and a join key.  The join pairs every two lines
with equal keys and different tags, smaller tag on the left, so any number of relations can be
mixed.  The pairs of frequent keys are cut into blocks, so that no single task makes
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.relational import BLOCK_ROWS, salted_join

PAIR_COLUMNS = ["join_key", "left_tag", "left_line_id", "left_line", "right_tag", "right_line_id", "right_line"]


def tagged_join(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of lines ``(a, b)`` with ``a.join_key == b.join_key`` and ``a.tag < b.tag``.

    ``lines`` has ``line_id, tag, join_key, line`` (as from :func:`parse_tagged_lines`).
    Repeated lines are separate lines and pair separately; equal tags never pair.
    """
    left = lines.select(
        F.col("join_key").alias("l_key"), F.col("tag").alias("left_tag"),
        F.col("line_id").alias("left_line_id"), F.col("line").alias("left_line"),
    )
    right = lines.select(
        F.col("join_key").alias("r_key"), F.col("tag").alias("right_tag"),
        F.col("line_id").alias("right_line_id"), F.col("line").alias("right_line"),
    )
    pairs = salted_join(left, right, "l_key", "r_key", block_rows=block_rows,
                        left_salt=F.xxhash64("left_line_id"), right_salt=F.xxhash64("right_line_id"))
    return pairs.where(F.col("left_tag") < F.col("right_tag")).select(
        F.col("l_key").alias("join_key"), *PAIR_COLUMNS[1:]
    )
