"""Relational operators: global sort with positions, column bounds, equi-joins with clashing
names, and a salted join for keys that hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import ensure_checkpoint_dir, run_dir

_PID, _MID, _TB, _OF, _ROWS = "_pid", "_mid", "_tb", "_of_pid", "_rows_before"


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index", start: int = 0) -> DataFrame:
    """Add the 0-based (or ``start``-based) position of every row in the global ``order``.

    A plain ``row_number()`` over an unpartitioned window sends every row to one task.  Here the
    rows are range-partitioned and sorted by Spark (``orderBy``), the sorted result is
    checkpointed to the shared checkpoint folder so that partition contents are fixed, the rows
    per partition are counted (one number per partition), and each row's position is its
    partition's offset plus its position inside the partition.  A per-row tie-breaker lets rows
    with equal keys spread over several partitions, so a hot key cannot pin one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn(_TB, F.monotonically_increasing_id())
    ordered = keyed.orderBy(*order, F.col(_TB).asc())
    tagged = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    sizes = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias(_ROWS))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    offsets = sizes.select(F.col(_PID).alias(_OF), (F.coalesce(F.sum(_ROWS).over(before), F.lit(0)) + start).alias(_ROWS))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return fixed.join(F.broadcast(offsets), F.col(_PID) == F.col(_OF)).withColumn(name, F.col(_ROWS) + local).drop(_TB, _PID, _MID, _OF, _ROWS)


def sort_with_position(df: DataFrame, order: list[Column], position: str = "sort_pos") -> DataFrame:
    """Globally sorted rows with their 1-based position as the first column."""
    indexed = with_row_index(df, order, position, start=1)
    return indexed.select(position, *df.columns)


def column_bounds(df: DataFrame, col: str, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row: smallest and largest non-null value of ``col`` (both NULL for no values)."""
    return df.agg(F.min(col).alias(lo), F.max(col).alias(hi))


def unique_right_names(left_cols: list[str], right_cols: list[str], suffix: str = "_2",
                       always: tuple[str, ...] = ()) -> dict[str, str]:
    """New names for right-hand columns: clashing ones (and ``always``) get ``suffix`` until unique."""
    taken = set(left_cols)
    renamed = {}
    for c in right_cols:
        new = c
        if c in always or new in taken:
            new = c + suffix
            while new in taken or new in right_cols and new != c:
                new += suffix
        taken.add(new)
        renamed[c] = new
    return renamed


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              suffix: str = "_2", split_hot_keys: bool = False) -> DataFrame:
    """Inner equi-join: left columns, then right columns; the right key and every clashing right
    column get ``suffix`` (repeated until unique).  NULL keys never match.

    Spark chooses broadcast or sort-merge by size; with ``split_hot_keys`` the pairs of
    frequent keys are spread over several tasks (see :func:`salted_join`).
    """
    names = unique_right_names(left.columns, right.columns, suffix, always=(right_key,))
    r = right.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    rk = names[right_key]
    if split_hot_keys:
        return salted_join(left, r, left_key, rk).select(*left.columns, *names.values())
    joined = left.join(r, F.col(left_key) == F.col(rk), "inner")
    return joined.select(*[left[c] for c in left.columns], *[r[n] for n in names.values()])


#: Rows of one key and side that may meet in one task; a join block makes at most the square of it in pairs.
BLOCK_ROWS = 1000


def hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``_key, _left_parts, _right_parts``: into how many parts each side's rows of a hot key are cut.

    A key is hot if one side has more than ``block_rows`` rows of it.  The table is written first:
    both sides of a join then see the same parts, even if a stage runs again after a lost executor,
    and Spark knows its size and broadcasts it only while it is small.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sizes = left.select(F.col(left_key).alias("_key"), one.alias("_l"), none.alias("_r")).union(
        right.select(F.col(right_key), none, one)).where("_key is not null").groupBy("_key").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    parts = lambda rows: F.greatest(F.ceil(F.col(rows) / block_rows), F.lit(1)).cast("int")
    path = run_dir(left.sparkSession, "hot-keys")
    sizes.where(F.greatest("_l", "_r") > block_rows).select("_key", parts("_l").alias("_left_parts"), parts("_r").alias("_right_parts")) \
        .write.parquet(path)
    return left.sparkSession.read.parquet(path)


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, block_rows: int = BLOCK_ROWS,
                left_salt: Column | None = None, right_salt: Column | None = None) -> DataFrame:
    """Inner equi-join that cuts the pairs of hot keys into blocks, spread over the tasks.

    Both sides of a hot key are cut into parts of about ``block_rows`` rows by a hash of the row
    (``left_salt`` and ``right_salt`` override what is hashed), and every left part meets every right
    part in a block of its own.  So a key is split by the pairs it makes, not only by its rows.  Other
    keys have one part on both sides and cost nothing extra.
    """
    if left_key == right_key:
        raise ValueError("rename one side's key before a salted join")
    hot = hot_keys(left, right, left_key, right_key, block_rows)
    if hot.isEmpty():
        return left.join(right, left[left_key] == right[right_key], "inner")

    def cut(side: DataFrame, key: str, salt: Column | None, own: str, other: str) -> DataFrame:
        row = F.xxhash64(*[F.col(f"`{c}`") for c in side.columns]) if salt is None else salt
        parts = lambda name: F.coalesce(F.col(name), F.lit(1))
        named = side.withColumn("_row", row).join(hot, F.col(key) == F.col("_key"), "left")
        return named.select(*[F.col(f"`{c}`") for c in side.columns], F.pmod("_row", parts(own)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), parts(other) - 1)).alias(other))

    l = cut(left, left_key, left_salt, "_left_parts", "_right_parts")
    r = cut(right, right_key, right_salt, "_right_parts", "_left_parts")
    same = (l[left_key] == r[right_key]) & (l["_left_parts"] == r["_left_parts"]) & (l["_right_parts"] == r["_right_parts"])
    return l.join(r, same, "inner").select(*[l[f"`{c}`"] for c in left.columns], *[r[f"`{c}`"] for c in right.columns])
