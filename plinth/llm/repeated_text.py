"""Remove text that repeats an earlier document, by a depth-limited radix sort of suffixes.

A byte is removed if a string of ``DEPTH`` bytes that covers it also starts in a document with a
smaller doc_id.  Suffixes need ordering only through that depth: equal groups are the repeated
strings.  The sort takes the most significant part first and lets go of settled groups:

1. *First 32 bytes.*  Only suffixes at anchors take part: within any ``DEPTH`` bytes, the place
   whose next eight bytes have the smallest hash.  Equal strings have the same anchor.  Groups
   within a single document are settled, which ends the search for most of the text.
2. *All strings around the anchor.*  Anchors with equal surroundings form a class.  All but the
   class's first document repeat that one and are settled.
3. *Single strings.*  The first documents of the classes that share an anchor are compared string
   by string of full depth.

Passes compare 64-bit hashes.  Each is a round between blocks of documents and buckets of keys (see
``rounds``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.llm.rounds import Sent, ask, conclude, in_blocks, pack, unpack
from plinth.llm.words import mix, utf8

DEPTH = 50
FIRST = 32
PLACES = DEPTH - FIRST + 1  #: places of an anchor within a string
KEY_BITS = 40  #: of the first pass, beside the bucket; a false match there only costs work


def _slide(values: np.ndarray, span: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[: len(values) - (span - width)], values[span - width :]) if span > width else values


class _Block:
    """The texts of a block in order of doc_id, and their anchors."""

    def __init__(self, docs: pa.Table):
        ids = docs.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, texts = ids[order], utf8(docs.column("text")).take(pa.array(order))
        self.null = docs.column("doc_id").is_null().to_numpy()[order]
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[self.offsets[0] : self.offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        self.offsets = self.offsets - self.offsets[0]
        self.data = raw
        self.size = np.diff(self.offsets)
        self.at = np.zeros(0, np.int64)
        if len(raw) >= DEPTH:
            eight = np.concatenate((raw, np.zeros(8, np.uint8))).astype(np.uint64)
            for shift in (1, 2, 4):
                eight[:-shift] |= eight[shift:] << np.uint64(8 * shift)
            self.eight = eight  # the eight bytes from each place on, as a number
            self.at = self._anchors()
        self.doc = np.searchsorted(self.offsets, self.at, "right") - 1
        self.id = self.ids[self.doc]

    def _anchors(self) -> np.ndarray:
        n = len(self.data)
        order = (((self.eight ^ (self.eight >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.uint32) + np.uint32(1)
        least = _slide(order[: n - FIRST + 1], PLACES, np.minimum)
        for end in self.offsets[1:-1]:  # strings lie within one document
            least[max(0, end - DEPTH + 1) : end] = 0
        edge = np.zeros(PLACES - 1, np.uint32)
        return np.flatnonzero(_slide(np.concatenate((edge, least, edge)), PLACES, np.maximum) == order[: n - FIRST + 1])

    def _hash(self, places: list[np.ndarray], seed: np.ndarray | int) -> np.ndarray:
        h = np.zeros(len(places[0]), np.uint64) + np.uint64(1) + np.asarray(seed).astype(np.uint64)
        for p in places:
            h = mix(h * np.uint64(0x2545F4914F6CDD1D) + self.eight[p])
        return h

    def keys(self, buckets: int) -> np.ndarray:
        """Bucket and key of each anchor's first bytes, in one number."""
        h = self._hash([self.at + k for k in range(0, FIRST, 8)], 0) if len(self.at) else np.zeros(0, np.uint64)
        return ((h % np.uint64(buckets)) << np.uint64(KEY_BITS)) | (h >> np.uint64(64 - KEY_BITS))

    def reach(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the strings that hold each of these anchors."""
        at, doc = self.at[which], self.doc[which]
        return np.maximum(at - PLACES + 1, self.offsets[doc]), np.minimum(at, self.offsets[doc + 1] - DEPTH)

    def surroundings(self, which: np.ndarray) -> np.ndarray:
        if not len(which):
            return np.zeros(0, np.uint64)
        low, high = self.reach(which)
        end = high + DEPTH
        return self._hash([*(low + k for k in range(0, 48, 8)), end - 24, end - 16, end - 8],
                          (self.at[which] - low) * 64 + (high - low))

    def strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and doc_id of the strings that hold these anchors."""
        if not len(which):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        low, high = self.reach(which)
        size = np.maximum(high - low + 1, 0)
        start = np.unique(np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size))
        doc = np.searchsorted(self.offsets, start, "right") - 1
        return start, self._hash([*(start + k for k in range(0, 48, 8)), start + DEPTH - 8], 0), self.ids[doc]


def _split(bucket: np.ndarray) -> list[tuple[int, int, int]]:
    """(bucket, first, end) of the runs of a sorted bucket column."""
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else np.zeros(1, int)
    return [(int(bucket[a]), int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:])]


def _aligned(told: Sent, bucket: np.ndarray) -> np.ndarray:
    """The replies, one byte for each key that was asked, in order of the keys."""
    return np.concatenate([np.frombuffer(told[b], np.uint8) for b, _, _ in _split(bucket)] or [np.zeros(0, np.uint8)])


def _firsts(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal rows: the order that sorts them, where groups begin, and each sorted row's group."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _mark(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of n places lie in one of the ranges first..last."""
    steps = np.bincount(first, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _in_two_documents(block: _Block, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, each anchor's place among them, and which occur in two documents of the block."""
    distinct, place = np.unique(keys, return_inverse=True)
    low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(low, place, block.id)
    np.maximum.at(high, place, block.id)
    return distinct, place, high > low


def _classes(block: _Block, keys: np.ndarray, alive: np.ndarray):
    """Classes of the anchors ``alive`` by key and surroundings: bucket, key, surroundings and first doc_id
    of each class, and each anchor's class."""
    around = block.surroundings(alive)
    order, begin, group = _firsts(keys[alive], around)  # stable, so the smallest doc_id of a class comes first
    of = np.empty(len(alive), np.int64)
    of[order] = group
    lead = alive[order[begin]]
    return (keys[lead] >> np.uint64(KEY_BITS)).astype(np.int64), keys[lead], around[order[begin]], block.id[lead], of


def _strings_asked(block: _Block, which: np.ndarray, buckets: int):
    """Distinct strings by bucket: bucket, hash, first doc_id; start, doc_id and string of every place."""
    start, h, ids = block.strings(which)
    bucket = (h % np.uint64(buckets)).astype(np.int64)
    order, begin, group = _firsts(bucket, h)
    of = np.empty(len(start), np.int64)
    of[order] = group
    lead = order[begin]
    return bucket[lead], h[lead], ids[lead], start, ids, of


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the bytes that are left, in order; ``n_spans`` counts the maximal removed runs.
    Strings are judged on the input, not on what is left.  A null text is empty.  Rows with equal
    doc_ids do not remove each other's text; a null doc_id counts as larger than any other.
    """
    blocks, buckets = in_blocks(docs)

    def ask_first_bytes(table: pa.Table, _: Sent) -> Sent:
        distinct = np.unique(_Block(table).keys(buckets))
        return {b: pack(distinct[i:j], KEY_BITS // 8) for b, i, j in _split((distinct >> np.uint64(KEY_BITS)).astype(np.int64))} | {-1: b""}

    def in_two_blocks(payloads: list[bytes]) -> list[bytes]:
        keys = [unpack(p, "<u8", KEY_BITS // 8) for p in payloads]
        order, begin, group = _firsts(np.concatenate(keys))
        shared = np.empty(len(order), np.uint8)
        shared[order] = (np.diff(np.append(begin, len(order))) > 1)[group]
        return [x.tobytes() for x in np.split(shared, np.cumsum([len(k) for k in keys])[:-1])]

    def ask_surroundings(table: pa.Table, told: Sent) -> Sent:
        block = _Block(table)
        keys = block.keys(buckets)
        distinct, place, local = _in_two_documents(block, keys)
        repeated = (local | (_aligned(told, (distinct >> np.uint64(KEY_BITS)).astype(np.int64)) > 0))[place]
        bucket, key, around, doc_id, _ = _classes(block, keys, np.flatnonzero(repeated))
        sent = {b: pack(key[i:j]) + pack(around[i:j]) + pack(doc_id[i:j]) for b, i, j in _split(bucket)}
        return sent | {-1: np.packbits(repeated).tobytes()}

    def settle_classes(payloads: list[bytes]) -> list[bytes]:
        """1: an earlier document has the same surroundings; 2: first of its class, and there are other classes."""
        thirds = lambda p: (p[: len(p) // 3], p[len(p) // 3 : 2 * len(p) // 3], p[2 * len(p) // 3 :])
        parts = [np.stack([unpack(third, "<u8") for third in thirds(p)]) for p in payloads]
        key, around, doc_id = np.concatenate(parts, axis=1)
        doc_id = doc_id.view(np.int64)
        order, begin, group = _firsts(key, around)
        least = np.minimum.reduceat(doc_id[order], begin)
        first_key = key[order[begin]]
        alone = np.ones(len(begin), bool)
        alone[1:] &= first_key[1:] != first_key[:-1]
        alone[:-1] &= first_key[1:] != first_key[:-1]
        verdict = np.empty(len(order), np.uint8)
        verdict[order] = np.where(least[group] < doc_id[order], 1, np.where(alone[group], 0, 2))
        return [x.tobytes() for x in np.split(verdict, np.cumsum([p.shape[1] for p in parts])[:-1])]

    def ask_strings(table: pa.Table, told: Sent) -> Sent:
        block = _Block(table)
        alive = np.flatnonzero(np.unpackbits(np.frombuffer(told[-1], np.uint8), count=len(block.at)))
        bucket, _, _, first_id, of = _classes(block, block.keys(buckets), alive)
        verdict = _aligned(told, bucket)
        settled = (verdict[of] == 1) | (block.id[alive] > first_id[of])
        low, high = block.reach(alive[settled])
        repeated = _mark(len(block.data), low, high)
        open_ = np.zeros(len(block.at), bool)
        open_[alive[~settled & (verdict[of] == 2)]] = True
        bucket, h, doc_id, *_ = _strings_asked(block, np.flatnonzero(open_), buckets)
        sent = {b: pack(h[i:j]) + pack(doc_id[i:j]) for b, i, j in _split(bucket)}
        return sent | {-1: np.packbits(np.concatenate((repeated, open_))).tobytes()}

    def earlier_strings(payloads: list[bytes]) -> list[bytes]:
        h = np.concatenate([unpack(p[: len(p) // 2], "<u8") for p in payloads])
        doc_id = np.concatenate([unpack(p[len(p) // 2 :], "<i8") for p in payloads])
        order, begin, group = _firsts(h)
        earlier = np.empty(len(order), np.uint8)
        earlier[order] = np.minimum.reduceat(doc_id[order], begin)[group] < doc_id[order]
        return [x.tobytes() for x in np.split(earlier, np.cumsum([len(p) // 16 for p in payloads])[:-1])]

    def cut(table: pa.Table, told: Sent) -> pa.Table:
        block = _Block(table)
        n = len(block.data)
        notes = np.unpackbits(np.frombuffer(told[-1], np.uint8), count=n + len(block.at)).astype(bool)
        repeated = notes[:n]
        bucket, _, first_id, start, ids, of = _strings_asked(block, np.flatnonzero(notes[n:]), buckets)
        if len(start):
            repeated[start[(_aligned(told, bucket)[of] > 0) | (ids > first_id[of])]] = True
        starts = np.flatnonzero(repeated)
        gone = _mark(n, starts, starts + DEPTH - 1) if n else repeated
        begins = gone & ~np.concatenate(([False], gone[:-1])) if n else gone
        begins[block.offsets[:-1][block.size > 0]] = gone[block.offsets[:-1][block.size > 0]]
        count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[block.offsets])
        removed = count(gone)
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        return pa.table({"doc_id": pa.array(block.ids, pa.int64(), mask=block.null), "n_bytes": pa.array(block.size), "n_removed": pa.array(removed, pa.int64()),
                         "n_spans": pa.array(count(begins), pa.int64()), "kept": pa.array(kept, pa.binary())})

    replies = ask(blocks, None, ask_first_bytes, in_two_blocks)
    replies = ask(blocks, replies, ask_surroundings, settle_classes)
    replies = ask(blocks, replies, ask_strings, earlier_strings)
    return conclude(blocks, replies, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a checksum of what is left."""
    cleaned = remove_repeated(documents(spark, data_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
