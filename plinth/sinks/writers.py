"""Table and text sinks.

Result tables are Parquet folders.  ``write_table`` uses ``errorifexists``: jobs write into new
folders and never replace or delete a result that is already there.  Text exports write one line per row with ``DataFrame.write.text``,
one file per task; ``single_file=True`` asks for one file and is meant only for small results.  Large
results go into one file with ``with_places`` and ``export_one_file``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.text import table_line
from plinth.sinks.records import newest, read_records, unique_name, write_record


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Re-open a table written from ``df`` (cuts the lineage of the computation)."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_table_text(df: DataFrame, path: str, sort_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Each row as ``v1,v2,...,`` with quoted strings and ``None`` for NULL."""
    line = table_line(df)
    out = df.orderBy(*sort_by) if sort_by else df
    out.select(line.alias("value")).write.mode(mode).text(path)


def export_hits(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Layout query hits as ``fragment, userid, movieid, rating`` lines."""
    line = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("None"))
                               for c in ("fragment", "userid", "movieid", "rating")])
    df.select(line.alias("value")).write.mode(mode).text(path)


def export_pairs(df: DataFrame, path: str, left: str = "left_line", right: str = "right_line",
                 mode: str = "errorifexists") -> None:
    """Joined line pairs as ``left<TAB>right``."""
    df.select(F.concat(F.col(left), F.lit("\t"), F.col(right)).alias("value")).write.mode(mode).text(path)


def export_ids(df: DataFrame, id_col: str, path: str, mode: str = "errorifexists") -> None:
    """One id per line, in no set order."""
    df.select(F.col(id_col).cast("string").alias("value")).write.mode(mode).text(path)


def export_counts(df: DataFrame, id_col: str, count_col: str, path: str, mode: str = "errorifexists") -> None:
    """``id,count`` lines, in no set order."""
    df.select(
        F.concat_ws(",", F.col(id_col).cast("string"), F.col(count_col).cast("string")).alias("value")
    ).write.mode(mode).text(path)


def export_id_lists(df: DataFrame, id_col: str, list_col: str, path: str, mode: str = "errorifexists") -> None:
    """``id,member,member,...`` lines; an empty list gives just the id."""
    members = F.transform(F.col(list_col), lambda v: v.cast("string"))
    df.select(
        F.concat_ws(",", F.col(id_col).cast("string"), members).alias("value")
    ).write.mode(mode).text(path)


def with_places(lines: DataFrame) -> DataFrame:
    """``lines`` with the place of each ``line``: the task that made it, ``part``, and where it ends in that task's text.

    ``end`` counts bytes, line breaks included.  Store the lines with it, for :func:`export_one_file`.
    """
    def running_sum(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        total = 0
        for size in sizes:
            yield size.cumsum() + total
            total += size.sum()

    ends = F.pandas_udf(running_sum, "long").asNondeterministic()
    return lines.select("*", F.spark_partition_id().alias("part"), ends(F.coalesce(F.octet_length("line"), F.lit(0)) + 1).alias("end"))


def export_one_file(stored: DataFrame, path: str) -> None:
    """Each ``line`` of a stored table made by :func:`with_places`, as one text file in the new folder ``path``.

    In a folder that all machines share, every task writes its lines at their own places in the file, so
    no task reads all lines.  Other stores take a file from one writer only: there one task writes it.
    """
    if not all(file.startswith("file:") for file in stored.inputFiles()[:1] or [path]):
        stored.select("line").coalesce(1).write.text(path)
        return
    sizes = stored.groupBy("part").agg(F.max("end")).orderBy("part").collect()
    starts = dict(zip([part for part, _ in sizes], accumulate((size for _, size in sizes), initial=0)))
    folder = os.path.abspath(re.sub("^file:/+", "/", path))
    unfinished = f"{folder}/_part-00000.txt"  # readers pass over this name

    def write(rows: Iterable) -> None:
        with open(unfinished, "r+b") as file:
            for part, end, line in rows:
                start = starts[part] + end - len(line) - 1
                if file.tell() != start:
                    file.seek(start)
                file.write(line)
                file.write(b"\n")

    os.makedirs(folder)
    open(unfinished, "xb").close()
    stored.select("part", "end", F.coalesce("line", F.lit("")).cast("binary")).foreachPartition(write)
    os.rename(unfinished, f"{folder}/part-00000.txt")


def _coord_line(x: Column, y: Column) -> Column:
    return F.format_string("%.9f,%.9f", x, y)


def export_vertices(df: DataFrame, path: str, x: str = "x", y: str = "y",
                    single_file: bool = False, mode: str = "errorifexists") -> None:
    """Vertices as ``%.9f,%.9f`` lines sorted by x, then y."""
    out = df.orderBy(x, y).select(_coord_line(F.col(x), F.col(y)).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def export_point_pair(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A pair ``(x1, y1, x2, y2)`` as two ``x,y`` lines (first point first)."""
    two = df.select(F.explode(F.array(
        F.struct(F.lit(0).alias("k"), F.col("x1").alias("x"), F.col("y1").alias("y")),
        F.struct(F.lit(1).alias("k"), F.col("x2").alias("x"), F.col("y2").alias("y")),
    )).alias("p")).select("p.*")
    two.orderBy("k").select(
        F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string")).alias("value")
    ).coalesce(1).write.mode(mode).text(path)


def write_versioned_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` by a new version, without deleting the earlier one.

    The rows go to a new folder and a record naming it is added under ``<path>/_versions``;
    :func:`read_versioned_table` reads the newest.  Returns the folder.
    """
    folder, records = f"{path}/{unique_name()}", f"{path}/_versions"
    df.write.mode("errorifexists").parquet(folder)
    earlier = newest(read_records(df.sparkSession, records))
    write_record(df.sparkSession, records, {"folder": folder, "schema": df.schema.json(), "version": earlier["version"] + 1 if earlier else 1})
    return folder


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written with :func:`write_versioned_table`."""
    record = newest(read_records(spark, f"{path}/_versions"))
    if record is None:
        raise FileNotFoundError(f"no table versions under {path}")
    return spark.read.schema(T.StructType.fromJson(json.loads(record["schema"]))).parquet(record["folder"])
