"""Split a corpus into shards of equal bytes by a k-d tree over document metadata.

The tree starts with all documents and all shards.  A node that has several shards is cut across its
widest metadata dimension, at the weighted median of its bytes (or at the share that its halves
have, when the number of shards is odd), until every leaf has one shard.  Documents that are alike in
their metadata therefore share shards.

**Order.**  Along a dimension, documents are ordered by one number of 60 bits: the value, then a
hash of the text, then a hash of the id.  Equal texts with equal metadata are neighbours, and a cut
divides them only where together they outweigh ``SLACK``.  So a text that a third of all documents
repeat spreads over as many shards as it fills, and smaller groups of copies stay whole.

**Medians.**  Bytes are summed by the first 20 bits of that number.  Where the median lies among
documents that share them and outweigh ``SLACK``, these are summed by the next 20 bits, and so on.
Sums are taken before the shuffle, and a node gets about a million of them at most, however many
documents it has.  Only one row for each node reaches the driver, and there are fewer nodes than
shards.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.session import run_dir

#: Metadata that copies of a text share.  Their source differs, so it would tear them apart.
DIMENSIONS = ("lang", "n_chars")
#: Bits of the value, the text's hash and the id's hash in a document's number along a dimension.
VALUE_BITS, TEXT_BITS, ID_BITS = 16, 24, 20
#: Bits that one pass settles.
PASS_BITS = 20
#: Share of a shard's bytes by which a cut may miss its median to keep equal texts together.
SLACK = 0.005
#: Documents that are numbered in one task.
LOT_ROWS = 100_000

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal", "boolean", "timestamp")


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, and one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> Column:
    """Where a document lies: its bytes, its order among equals, and a value for each dimension.

    Numbers and times count as they are; other columns by a hash, which puts equal values at one
    point.  Null, NaN and infinite values lie at the lower end.
    """
    kinds = dict(docs.dtypes)

    def value(name: str) -> Column:
        column = F.col(f"`{name}`")
        if not kinds[name].startswith(NUMERIC):
            return F.when(column.isNotNull(), F.pmod(F.xxhash64(column.cast("string")), F.lit(1 << 31)).cast("double"))
        number = column.cast("double")
        return F.when(F.abs(number) < float("inf"), number)  # NaN is above infinity

    hashed = lambda column, bits: F.pmod(F.xxhash64(column), F.lit(1 << bits))
    order = F.shiftleft(hashed(F.coalesce("text", F.lit("")), TEXT_BITS), ID_BITS) + hashed(F.col("doc_id"), ID_BITS)
    return F.struct(document_bytes(F.col("text")).alias("bytes"), order.alias("order"),
                    F.array(*[value(d) for d in dimensions]).alias("at"))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of the driver's, with a row for a tree node at most."""
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


@dataclass
class ShardTree:
    """Cuts by level.  A node is named by its first shard; documents from ``cut`` on go to ``right``."""

    dimensions: tuple[str, ...]
    scales: list[tuple[float, float]]  #: lowest value and width of each dimension
    shards: int
    levels: list[list[dict]]

    def _number(self, place: str, dimension: Column) -> Column:
        """The document's number along ``dimension``."""
        top = float((1 << VALUE_BITS) - 1)
        values = F.array(*[F.coalesce((F.col(f"{place}.at")[i] - lo) / (width or 1.0) * top, F.lit(0.0)) for i, (lo, width) in enumerate(self.scales)])
        return F.shiftleft(F.get(values, dimension).cast("long"), TEXT_BITS + ID_BITS) + F.col(f"{place}.order")

    def assign(self, rows: DataFrame, place: str, shard: str = "shard") -> DataFrame:
        """``rows`` with their shard; column ``place`` holds :func:`place`.  No shuffle."""
        out = rows.withColumn(shard, F.lit(0))
        for cuts in self.levels:
            table = _table(rows.sparkSession, cuts, "__node int, __dimension int, __cut long, __right int")
            beyond = self._number(place, F.col("__dimension")) >= F.col("__cut")
            out = out.join(table, F.col(f"`{shard}`") == F.col("__node"), "left").withColumn(
                shard, F.when(beyond, F.col("__right")).otherwise(F.col(f"`{shard}`"))).drop("__node", "__dimension", "__cut", "__right")
        return out


def _medians(tree: ShardTree, rows: DataFrame, nodes: list[dict], slack: float) -> list[dict]:
    """Cuts of ``nodes``, which have ``__node, __dimension`` and ``want``: the bytes that go left."""
    spark, left, cuts = rows.sparkSession, VALUE_BITS + TEXT_BITS + ID_BITS, []
    nodes = [n | {"lead": 0, "below": 0} for n in nodes]
    while nodes:
        left -= PASS_BITS
        number = tree._number("place", F.col("__dimension"))
        same_lead = rows.join(_table(spark, nodes, "__node int, __dimension int, lead long, below long, want long"), F.col("shard") == F.col("__node")) \
            .where(F.shiftright(number, left + PASS_BITS) == F.col("lead"))
        sums = same_lead.groupBy("__node", "below", "want", F.shiftright(number, left).alias("next")).agg(F.sum("place.bytes").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("__node").orderBy("next")) + F.col("below")
        crossing = sums.withColumn("upto", upto).where("upto >= want").groupBy("__node").agg(F.min_by(F.struct("next", "bytes", "upto"), "next").alias("x"))
        found, rest = {r[0]: r.x for r in crossing.collect()}, []
        for n in nodes:
            x = found[n["__node"]]
            if x.bytes <= slack or not left:  # cut before or after it, whichever is nearer
                after = x.upto - n["want"] <= n["want"] - (x.upto - x.bytes)
                cuts.append(n | {"__cut": (x.next + after) << left})
            else:
                rest.append(n | {"lead": x.next, "below": x.upto - x.bytes})
        nodes = rest
    return cuts


def fit_tree(places: DataFrame, dimensions: tuple[str, ...], shards: int | None = None, target_bytes: int | None = None) -> ShardTree:
    """The tree for documents with a column ``place``: ``shards`` leaves, or as many as hold ``target_bytes`` at most on average."""
    def bounds(i: int) -> list[Column]:
        at = F.col("place.at")[i]
        return [F.min(at).alias(f"lo{i}"), F.max(at).alias(f"hi{i}")]

    ends = [c for i in range(len(dimensions)) for c in bounds(i)]
    all_rows = places.agg(F.coalesce(F.sum("place.bytes"), F.lit(0)).alias("bytes"), *ends).first()
    shards = shards or max(1, math.ceil(all_rows.bytes / (target_bytes or all_rows.bytes or 1)))
    scales = [(all_rows[f"lo{i}"] or 0.0, (all_rows[f"hi{i}"] or 0.0) - (all_rows[f"lo{i}"] or 0.0)) for i in range(len(dimensions))]
    tree, leaves = ShardTree(dimensions, scales, shards, []), {0: shards}
    while max(leaves.values()) > 1:
        rows = tree.assign(places, "place")
        nodes = []
        for r in rows.groupBy("shard").agg(F.sum("place.bytes").alias("bytes"), *ends).collect():
            widths = [((r[f"hi{i}"] or 0.0) - (r[f"lo{i}"] or 0.0)) / (scales[i][1] or 1.0) for i in range(len(dimensions))]
            if (n := leaves[r.shard]) > 1:
                nodes.append({"__node": r.shard, "__dimension": widths.index(max(widths)), "want": r.bytes * (n // 2) // n, "__right": r.shard + n // 2})
        if not nodes:
            break
        cuts = _medians(tree, rows, nodes, SLACK * all_rows.bytes / shards)
        tree.levels.append([{k: c[k] for k in ("__node", "__dimension", "__cut", "__right")} for c in cuts])
        leaves = {first: size for node, n in leaves.items() for first, size in ([(node, n)] if n == 1 else [(node, n // 2), (node + n // 2, n - n // 2)])}
    return tree


def with_slots(rows: DataFrame, per_lot: int = LOT_ROWS) -> DataFrame:
    """``rows`` (``doc_id, shard`` and more) with ``slot``, their number within the shard from 0 on.

    A shard's rows are dealt into lots by a hash of the id.  Lots are numbered on their own, each from
    where the lots before it end, so no task sees a whole shard.
    """
    lots = max(1, (rows.count() + per_lot - 1) // per_lot)
    lotted = rows.withColumn("__lot", F.pmod(F.xxhash64("doc_id"), F.lit(lots)))
    before = Window.partitionBy("shard").orderBy("__lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = lotted.groupBy("shard", "__lot").count().select("shard", "__lot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("shard", "__lot").orderBy("doc_id")) - 1
    return lotted.withColumn("slot", within).join(starts, ["shard", "__lot"]).withColumn("slot", F.col("slot") + F.col("__start")).drop("__lot", "__start")


def shard_places(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                 dimensions: tuple[str, ...] = DIMENSIONS) -> tuple[DataFrame, ShardTree]:
    """``doc_id, text_crc32, place, shard`` of every row of ``docs``, and the tree that says so.

    Repeated rows count as often as they occur; rows that share id and text share a shard.  Null texts
    are like empty ones.  An empty table gives no rows.  A document longer than a shard has one for
    itself, as far as its neighbours allow.  Other columns are not read.
    """
    path = run_dir(docs.sparkSession, "document-places")
    docs.select(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                place(docs, dimensions).alias("place")).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    tree = fit_tree(places, dimensions, shards, target_bytes)
    return tree.assign(places, "place"), tree


def write_shards(docs: DataFrame, path: str, shards: int | None = None, target_bytes: int | None = None,
                 dimensions: tuple[str, ...] = DIMENSIONS) -> ShardTree:
    """Write the documents with all their columns to ``path``, in a folder ``shard=<i>`` for each shard.

    Texts are not shuffled: each task appends to the shards its documents belong to.
    """
    _, tree = shard_places(docs, shards, target_bytes, dimensions)
    tree.assign(docs.withColumn("__place", place(docs, dimensions)), "__place").drop("__place").write.partitionBy("shard").parquet(path)
    return tree


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, place in it, bytes and checksum of every document, over eight shards of equal bytes."""
    rows, _ = shard_places(documents(spark, data_dir), shards=8)
    slim = rows.select("doc_id", F.col("place.bytes").alias("size"), "text_crc32", "shard")
    return with_slots(slim).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                   F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
