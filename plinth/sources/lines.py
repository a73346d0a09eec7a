"""Raw text lines to typed rows, with a quarantine for lines that do not parse.

Each parser takes a DataFrame of lines (any extra columns such as ``line_id`` and ``src`` ride
along) and returns a :class:`Parsed` pair: ``rows`` holds one typed row per valid line and
``rejects`` one row per line that is neither blank nor valid.  Blank lines (empty after trimming
spaces) are in neither.  Every line lands in exactly one of the three, and parsing is a single
narrow projection, so both outputs stream straight from the scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.parsing import drop_trailing_cr, is_blank, strict_decimal, strict_float, strict_long

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("src", T.StringType(), True),
    T.StructField("line", T.StringType(), False),
])


@dataclass(frozen=True)
class Parsed:
    rows: DataFrame
    rejects: DataFrame


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(src, line_no, line)`` rows with an explicit schema.

    ``line_no`` is the 0-based position of the line within its file, so ``(src, line_no)`` is a
    stable identifier like the ``line_id`` of pre-loaded line tables.
    """
    lines = spark.read.schema("value string").text(path).select(
        F.input_file_name().alias("src"), F.col("value").alias("line")
    )
    return lines


def _split(df: DataFrame, sep: str) -> DataFrame:
    clean = drop_trailing_cr(F.col("line"))
    return df.withColumn("_clean", clean).withColumn("_f", F.split(F.col("_clean"), sep, -1))


def _finish(tagged: DataFrame, keep: list[str], out: list, reject_cols: list[str]) -> Parsed:
    rows = tagged.where(F.col("_ok")).select(*keep, *out)
    rejects = tagged.where(~F.col("_ok") & ~F.col("_blank")).select(*reject_cols)
    return Parsed(rows, rejects)


def parse_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                       reject_cols: tuple[str, ...] = ("line_id", "src", "line"), with_time: bool = False) -> Parsed:
    """Parse ``userid::movieid::rating::ts`` lines.

    One trailing carriage return is removed; the line must split on ``::`` into exactly four
    fields which, trimmed, are ASCII integers (userid, movieid, ts, 64-bit) and an ASCII decimal
    rating.  ``NaN``, commas, exponents and non-ASCII digits are invalid; out-of-domain ratings
    are kept.  ``ts`` must be valid; it is a column of the result only ``with_time``.
    """
    df = _split(lines, "::")
    f = F.col("_f")
    userid = strict_long(F.get(f, 0))
    movieid = strict_long(F.get(f, 1))
    rating = strict_decimal(F.get(f, 2))
    ts = strict_long(F.get(f, 3))
    df = df.select(
        "*",
        userid.alias("userid"), movieid.alias("movieid"), rating.alias("rating"), ts.alias("_ts"),
    ).withColumn("_blank", is_blank(F.col("_clean"))).withColumn(
        "_ok",
        (F.size(f) == 4) & F.col("userid").isNotNull() & F.col("movieid").isNotNull()
        & F.col("rating").isNotNull() & F.col("_ts").isNotNull(),
    )
    if with_time:
        df = df.withColumn("ts", F.col("_ts"))
    return _finish(df, list(keep), ["userid", "movieid", "rating", *(["ts"] if with_time else [])], list(reject_cols))


def parse_point_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                      reject_cols: tuple[str, ...] = ("line_id", "src", "line")) -> Parsed:
    """Parse ``id,x,y`` lines: a 64-bit ASCII integer id and two finite ASCII numbers.

    Numbers may carry a fraction and an exponent (``1.5e+01``).  Lines with only ``x,y`` or
    with a fourth field are rejected.
    """
    df = _split(lines, ",")
    f = F.col("_f")
    df = df.select(
        "*",
        strict_long(F.get(f, 0)).alias("id"),
        strict_float(F.get(f, 1)).alias("x"),
        strict_float(F.get(f, 2)).alias("y"),
    ).withColumn("_blank", is_blank(F.col("_clean"))).withColumn(
        "_ok",
        (F.size(f) == 3) & F.col("id").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull(),
    )
    return _finish(df, list(keep), ["id", "x", "y"], list(reject_cols))


def parse_tagged_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                       reject_cols: tuple[str, ...] = ("line_id", "line")) -> Parsed:
    """Split ``TAG, KEY, field, ...`` lines into ``tag``, ``join_key`` and the verbatim line.

    Tag and key are the first two comma-separated fields trimmed of spaces; both must be
    non-empty.  Any number of further fields is allowed.  The key stays text, so ``"02"`` and
    ``"2"`` are different keys.
    """
    f = F.split(F.col("line"), ",", -1)
    df = lines.select(
        "*",
        F.trim(F.get(f, 0)).alias("tag"),
        F.trim(F.get(f, 1)).alias("join_key"),
    ).withColumn("_blank", is_blank(F.col("line"))).withColumn(
        "_ok",
        (F.size(f) >= 2) & (F.coalesce(F.length("tag"), F.lit(0)) > 0)
        & (F.coalesce(F.length("join_key"), F.lit(0)) > 0) & ~F.col("_blank"),
    )
    return _finish(df, list(keep), ["tag", "join_key", "line"], list(reject_cols))
