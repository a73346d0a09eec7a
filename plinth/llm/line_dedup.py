"""Delete runs of lines that repeat an earlier run anywhere in the corpus.

A run counts if it has a minimum of characters in all.  Every line of such a run lies in a shortest
window of the run: one that starts at a line and ends as soon as it has enough characters, or one that
ends at a line and starts as late as it can.  Where these windows start and end depends on their own
lines only, so both copies of a run have the same ones.  Hence it is enough to find equal windows, by
hash, and delete all but the earliest; together they cover repeated runs of any length exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.jobs import documents, free_names
from plinth.session import ensure_checkpoint_dir

MIN_CHARS = 50
#: Windows with more than one in this many of all places are joined by broadcast; there can be no more of them than this.
HOT_SHARE = 1000
#: Base of the hash of a window, a polynomial of its lines' hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))), dtype=np.uint64)


def shortest_windows(line: np.ndarray, chars: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of the shortest windows of texts whose lines lie one after another."""
    n = len(line)
    total = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
    at, text = np.arange(n), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = np.maximum(np.searchsorted(total, total[:-1] + min_chars, "left"), at + 1)
    first = np.minimum(np.searchsorted(total, total[1:] - min_chars, "right") - 1, at)
    onward, back = end <= offsets[text + 1], first >= offsets[text]
    back[back] = end[first[back]] != at[back] + 1  # else it is the window that starts there
    first, end = np.concatenate((at[onward], first[back])), np.concatenate((end[onward], at[back] + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(line * _powers(BASE, n)[:n], dtype=np.uint64)))
    return first, end, (sums[end] - sums[first]) * _powers(INVERSE, n)[first]


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_hash, runs`` of the documents with repeated lines.

    ``runs`` are the maximal runs ``first, end`` (line numbers from 0, end exclusive) covered by
    stretches of any number of lines that an earlier place has too and that have ``min_chars``
    characters in all.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    texts = texts.dropDuplicates(["doc_id", "text_hash"]).orderBy(F.asc_nulls_last("doc_id"), "text_hash")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33  # lines are numbered in document order
        for batch in batches:
            lists = batch.column(2)
            offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
            line, chars = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            first, end, key = shortest_windows(line.view(np.uint64), chars, offsets, min_chars)
            text = np.searchsorted(offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(text)) for c in (0, 1)), pa.array(first - offsets[text]), pa.array(end - offsets[text]),
                 pa.array(first + number), pa.array(key.view(np.int64))], ["doc_id", "text_hash", "first", "end", "s", "key"])
            number += len(line)

    found = texts.mapInArrow(windows, "doc_id long, text_hash long, first long, end long, s long, key long").withColumn(
        "size", F.col("end") - F.col("first")).checkpoint()
    earliest = found.groupBy("key", "size").agg(F.min("s").alias("earliest"), F.count("*").alias("members")).where("members > 1")
    # All places of one window would meet in one task of a shuffled join, so the most common windows go to the places instead.
    hot = F.col("members") * HOT_SHARE > found.count()
    looked_up = found.join(F.broadcast(earliest.where(hot)), ["key", "size"], "left")
    others = looked_up.where("members is null").drop("earliest", "members").join(earliest.where(~hot), ["key", "size"])
    later = looked_up.where("members is not null").unionByName(others).where("s > earliest")
    again = later.groupBy("doc_id", "text_hash", "first").agg(F.max("end").alias("end"))
    of_text = Window.partitionBy("doc_id", "text_hash").orderBy("first")
    reached = F.max("end").over(of_text.rowsBetween(Window.unboundedPreceding, -1))
    merged = again.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(of_text))
    runs = merged.groupBy("doc_id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    return runs.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, count_column: str | None = "removed_lines") -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted from ``text``.

    ``count_column`` names a column for how many lines went; it replaces one of that name, and None leaves it out.

    Earlier means a smaller doc_id, or further up in the same text.  Only runs of at least
    ``min_chars`` characters are deleted, so short lines that recur by chance stay.  All rows and
    columns stay; a null text stays null, a text that is all repetition becomes empty.  Rows with
    equal doc_id and text count as one document; rows without doc_id come last.  An empty table gives an
    empty result.
    """
    run_id, run_hash, run_list = free_names(docs, "run_id", "run_hash", "run_list")
    runs = repeated_runs(docs, min_chars).toDF(run_id, run_hash, run_list)
    names = [c for c in docs.columns if c != count_column]
    joined = docs.select(*names).join(runs, F.col("doc_id").cast("long").eqNullSafe(F.col(run_id)) & (F.xxhash64("text") == F.col(run_hash)), "left")
    joined = joined.select(*names, run_list)

    def cut(batches):
        for batch in batches:
            texts, removed = [], []
            for text, gone in zip(batch.column(batch.schema.get_field_index("text")).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                removed.append(sum(r["end"] - r["first"] for r in gone or ()))
                if gone:
                    lines, kept, at = text.split("\n"), [], 0
                    for r in gone:
                        kept += lines[at : r["first"]]
                        at = r["end"]
                    text = "\n".join(kept + lines[at:])
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(i) for i, n in enumerate(names)]
            if count_column:
                columns.append(pa.array(removed, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, out.names)

    out = docs.select(*names).schema
    if count_column:
        out = out.add(count_column, "long")
    return joined.mapInArrow(cut, out)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that repeat earlier ones."""
    return remove_repeated_lines(documents(spark, data_dir)).select("doc_id", "removed_lines", "text")
