"""Rounds of questions between blocks of documents and buckets of keys.

Some operators must know, for very many small pieces of every text, what the rest of the corpus has
of them.  One row for each piece would be far larger than the texts.  Here documents are dealt into
blocks of a few megabytes.  In a round, each block asks about its distinct pieces: their hashes, as
packed arrays, go to buckets by hash; each bucket answers every block in the same order.  However
often a piece occurs in a block, it is asked about once, so frequent pieces overload no task.

The steps of an operator form one Spark plan.  All rounds group the same documents by block, so
Spark shuffles the texts once and reuses that exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: A bucket gets the keys of about this many bytes of text.
BUCKET_BYTES = 32 << 20

_ROWS = "block int, bucket int, payload binary"
Sent = dict[int, bytes]  #: payloads by bucket


def pack(values: np.ndarray, width: int | None = None) -> bytes:
    """Integers as bytes, the lowest byte of all first: equal high bytes lie together and compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return planes[:width].tobytes()


def unpack(payload: bytes, dtype: str, width: int | None = None) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(payload, np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, : planes.shape[0]] = planes.T
    return out.view(dtype).ravel()


def pack_ascending(keys: np.ndarray, width: int | None = None) -> bytes:
    """Ascending 64-bit keys as the steps between them, which are smaller than the keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)), width)


def unpack_ascending(payload: bytes, width: int | None = None) -> np.ndarray:
    return np.cumsum(unpack(payload, "<u8", width), dtype=np.uint64)


def in_blocks(docs: DataFrame, extra: tuple[str, ...] = (), block_bytes: int | None = None) -> tuple[DataFrame, int]:
    """``block, doc_id, text`` and the columns ``extra`` of ``docs``, and a number of buckets fit for their size.

    In larger blocks (``BLOCK_BYTES`` of text by default) more pieces repeat, so fewer are asked about.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, buckets = math.ceil(total / (block_bytes or BLOCK_BYTES)) or 1, max(shuffles, math.ceil(total / BUCKET_BYTES))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    return docs.select(block, F.col("doc_id").cast("long"), "text", *extra), buckets


def _squeeze(payload: bytes) -> bytes:
    """A payload as it is stored and sent, after its size.  Most of it are small counts, which Spark's
    own compression of shuffled data leaves at a byte each and this one at a few bits."""
    return len(payload).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(payload, asbytes=True)


def _restore(sent: bytes) -> bytes:
    return pa.Codec("zstd").decompress(sent[8:], int.from_bytes(sent[:8], "little"), asbytes=True)


def _rows(block: int, sent: Sent) -> pa.Table:
    buckets = list(sent)
    return pa.table({"block": pa.array([block] * len(buckets), pa.int32()), "bucket": pa.array(buckets, pa.int32()),
                     "payload": pa.array([_squeeze(sent[b]) for b in buckets], pa.binary())})


def _by_bucket(replies: pa.Table) -> Sent:
    return dict(zip(replies.column("bucket").to_pylist(), map(_restore, replies.column("payload").to_pylist())))


def ask(blocks: DataFrame, replies: DataFrame | None, question: Callable[[pa.Table, Sent], Sent],
        answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """One round.  ``question`` gets a block's documents and the replies of the last round, and
    returns what to ask each bucket; under key -1 it may leave a note, which comes back to the block
    unchanged.  ``answer`` gets all questions to a bucket and returns a reply to each.
    """

    def first(docs: pa.Table) -> pa.Table:
        return send(docs, {})

    def later(docs: pa.Table, told: pa.Table) -> pa.Table:
        return send(docs, _by_bucket(told))

    def send(docs: pa.Table, told: Sent) -> pa.Table:
        block = docs.column("block")[0].as_py()
        sent = question(docs, told)
        if -1 in sent:
            sent[-1 - block] = sent.pop(-1)
        return _rows(block, sent)

    def reply(asked: pa.Table) -> pa.Table:
        if asked.column("bucket")[0].as_py() < 0:
            return asked.set_column(1, "bucket", pa.array([-1] * asked.num_rows, pa.int32()))
        return asked.set_column(2, "payload", pa.array(map(_squeeze, answer(list(map(_restore, asked.column("payload").to_pylist())))), pa.binary()))

    asked = blocks.groupBy("block").applyInArrow(first, _ROWS) if replies is None else (
        blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(later, _ROWS))
    return asked.groupBy("bucket").applyInArrow(reply, _ROWS)


def conclude(blocks: DataFrame, replies: DataFrame, result: Callable[[pa.Table, Sent], pa.Table], schema: str) -> DataFrame:
    """The result rows that each block makes of its documents and the replies of the last round."""
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(lambda docs, told: result(docs, _by_bucket(told)), schema)
