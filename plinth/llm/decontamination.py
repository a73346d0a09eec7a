"""Find test items of benchmarks inside documents.

An item leaks into a document that holds at least ``containment`` of the item's distinct word
shingles, wherever they stand and however long the document is.

**Candidates.**  Items are partitioned by size, in powers of two of their number of shingles.  The
size class fixes how many of the smallest shingle hashes (MinHash values) represent an item: one
more than an item of the class may miss.  So every document that holds enough of an item holds one
of its values at least, and the search loses nothing.  Documents are matched against these few
values only.

**Check.**  Each candidate pair is then verified on the shingles themselves.

Everything runs as DataFrame expressions.  The table of values is written first, so Spark knows its
size and broadcasts it only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.session import run_dir
from plinth.sources.tables import read_table

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t\\n\\x0B\\f\\r]+"), "")


def _windows(words: Column, size: int, make) -> Column:
    """``make(list of words)`` for every window of ``size`` words; empty for shorter texts."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make([F.get(words, i + (k - 1)) for k in range(size)]))


def leaked_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, item_id, shared, item_shingles, containment`` for every document and item it holds.

    ``items`` has ``item_id`` and ``text``.  Items with fewer words than a shingle, null and empty
    texts match nothing.  Rows of ``docs`` that share a doc_id (null included) give one result per
    item, the largest.  Empty tables give an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    shingles = lambda w: _windows(w, shingle_words, lambda x: F.concat_ws(" ", *x))
    hashes = lambda w: _windows(w, shingle_words, lambda x: F.xxhash64(*x))
    sized = items.select("item_id", words(F.col("text")).alias("w")).select(
        "item_id", F.array_distinct(shingles(F.col("w"))).alias("item_set"), F.array_sort(F.array_distinct(hashes(F.col("w")))).alias("values"))
    class_top = F.pow(F.lit(2), F.floor(F.log2(F.greatest(F.size("values"), F.lit(1)))) + 1)
    sketch_size = (F.floor(F.lit(1 - containment + 1e-9) * class_top) + 1).cast("int")
    path = run_dir(spark, "benchmark-sketch")
    sized.select("item_id", F.explode_outer(F.slice("values", F.lit(1), sketch_size)).alias("value")).write.parquet(path)
    sketch = spark.read.parquet(path)

    known = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    # The words are a column of their own, and nothing filters on what is made of them before the next
    # shuffle: a filter would be pushed below that column and split the text again for every window.
    split = known.select("doc_id", words(F.col("text")).alias("w"))
    hits = split.select("doc_id", F.explode_outer(hashes(F.col("w"))).alias("value")).join(sketch, "value")
    pairs = hits.select(F.col("doc_id").alias("hit_id"), "item_id").distinct()
    held = known.join(pairs, F.col("doc_id").eqNullSafe(F.col("hit_id"))).join(sized.select("item_id", "item_set"), "item_id")
    checked = held.select("doc_id", "item_id", "item_set", words(F.col("text")).alias("w")).select(
        "doc_id", "item_id", F.size("item_set").alias("item_shingles"), F.size(F.array_intersect("item_set", shingles(F.col("w")))).alias("shared"))
    best = checked.groupBy("doc_id", "item_id").agg(F.max("shared").alias("shared"), F.max("item_shingles").alias("item_shingles"))
    return best.where(F.col("shared") >= F.lit(containment - 1e-9) * F.col("item_shingles")).withColumn(
        "containment", F.col("shared") / F.col("item_shingles"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id no leaked item was found for, with all their columns."""
    leaked = leaked_items(docs, items).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("long").eqNullSafe(leaked.leaked_id), "left_anti")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the table ``benchmark``, with the item."""
    return leaked_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
