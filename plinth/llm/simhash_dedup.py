"""Near-duplicate documents by SimHash fingerprints, compared at the anchor points of a covering code.

A fingerprint has 64 bits.  Two fingerprints are linked if at most ``max_bits`` bits differ, and
linked documents form components.

**Anchors.**  The bits are split into three blocks of 23, 23 and 18.  At least one of the three
pairs of blocks holds no more than two thirds of the differing bits: two of four.  The anchors of a
pair of blocks are pairs of code words of the binary Golay code, which has 4,096 words and covers
every 23-bit value within radius 3.  Two fingerprints that differ in two bits of the pair have a
point between them that is one bit from each.  So each fingerprint is copied to all anchors that
cover some point within one bit of it, and any two linked fingerprints meet at an anchor.  That is
about 30 copies of a fingerprint, spread over some 50 million anchors.

**Comparison.**  Fingerprints that meet at an anchor are compared.  In a large group a search
from linked neighbour to linked neighbour yields one link for each fingerprint it reaches, never all
pairs.  Equal fingerprints take part once, however many documents have them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.components import connected_components
from plinth.llm.jobs import documents, free_names
from plinth.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
#: First bit and width of each block.
BLOCKS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code.
GOLAY = 0b110001110101
#: Groups up to this size are compared pair by pair, larger ones by a search; both give the same components.
SMALL_GROUP = 24

_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of the text's word shingles, as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = text.translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (the fingerprint as a signed long) for every row of ``docs``."""

    def run(batches):
        for batch in batches:
            marks = [fingerprint((t or "").encode(), shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.array(marks, np.uint64).view(np.int64))],
                                             ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, fp long")


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials modulo the generator: 0 for code words."""
    r = values.astype(np.int64)
    for bit in range(22, 10, -1):
        r = np.where(r >> bit & 1, r ^ (GOLAY << (bit - 11)), r)
    return r


def cover_table(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What turns a value into the code words that cover it or a neighbour, by the value's remainder.

    Returns (first, masks, steps): entries ``first[r] : first[r + 1]`` belong to remainder r; value
    XOR mask is a code word, and ``steps`` says whether it covers the value (0) or only a value one
    bit away (1) among the lowest ``width`` bits.
    """
    flips = [0] + [sum(1 << b for b in c) for n in (1, 2, 3) for c in combinations(range(23), n)]
    nearest = np.zeros(2048, np.int64)
    nearest[_remainder(np.array(flips))] = flips
    first, masks, steps = [0], [], []
    single = [1 << b for b in range(width)]
    single_remainder = _remainder(np.array(single))
    for r in range(2048):
        own = int(nearest[r])
        near = {int(e ^ nearest[r ^ s]) for e, s in zip(single, single_remainder)} - {own}
        masks += [own, *sorted(near)]
        steps += [0] + [1] * len(near)
        first.append(len(masks))
    return np.array(first), np.array(masks), np.array(steps)


def _expand(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges first[i]:end[i]: the owner i and the position of every element."""
    size = end - first
    owner = np.repeat(np.arange(len(size)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)


def anchors(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``fps``, anchor) for every anchor that each fingerprint is copied to."""
    tables = {width: cover_table(width) for _, width in BLOCKS}
    values = [(fps >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in BLOCKS]
    near = []
    for value, (_, width) in zip(values, BLOCKS):
        first, masks, steps = tables[width]
        r = _remainder(value)
        row, entry = _expand(first[r], first[r + 1])
        near.append((row, value[row] ^ masks[entry], steps[entry]))
    rows, keys = [], []
    for k, (i, j) in enumerate(combinations(range(3), 2)):
        (row_i, word_i, step_i), (row_j, word_j, step_j) = near[i], near[j]
        home_i, home_j = word_i[step_i == 0], word_j[step_j == 0]  # one for each row, in order
        rows += [row_i, row_j[step_j == 1]]
        keys += [k << 46 | word_i << 23 | home_j[row_i], k << 46 | home_i[row_j[step_j == 1]] << 23 | word_j[step_j == 1]]
    return np.concatenate(rows), np.concatenate(keys)


def group_links(key: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys (sorted by key) that join all that are connected."""
    begin = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    size = np.diff(np.append(begin, len(key)))
    left, right = [], []
    small = (size > 1) & (size <= SMALL_GROUP)
    stop = np.repeat((begin + size)[small], size[small])
    _, members = _expand(begin[small], (begin + size)[small])
    owner, other = _expand(members + 1, stop)
    near = np.bitwise_count(fps[members[owner]] ^ fps[other]) <= max_bits
    left.append(fps[members[owner[near]]])
    right.append(fps[other[near]])
    for at, n in zip(begin[size > SMALL_GROUP], size[size > SMALL_GROUP]):
        rest = np.unique(fps[at : at + n])
        frontier: list[int] = []
        while len(rest):
            if not frontier:
                frontier, rest = [rest[0]], rest[1:]
            from_fp = frontier.pop()
            near = np.bitwise_count(rest ^ from_fp) <= max_bits
            if near.any():
                reached = rest[near]
                left.append(np.full(len(reached), from_fp, np.uint64))
                right.append(reached)
                frontier.extend(reached)
                rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``fp`` that connect all within ``max_bits``."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the anchors find pairs that differ in at most four bits")

    def copy_to_anchors(batches):
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(fps), 20_000):
                row, key = anchors(fps[at : at + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[at : at + 20_000][row].view(np.int64))], ["anchor", "fp"])

    def compare(batches):
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        for batch in batches:
            key = np.concatenate((held[0], batch.column(0).to_numpy(zero_copy_only=False)))
            fps = np.concatenate((held[1], batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on
            held = (key[cut:], fps[cut:])
            if cut:
                yield links(key[:cut], fps[:cut])
        if len(held[0]):
            yield links(*held)

    def links(key, fps):
        a, b = group_links(key, fps, max_bits)
        pairs = np.unique(np.stack((a, b), axis=1).view(np.int64), axis=0) if len(a) else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    copies = distinct.select("fp").mapInArrow(copy_to_anchors, "anchor long, fp long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def _components(marks: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """From :func:`fingerprints`: the ``root`` of each ``fp``, and the ``first`` row of each root by doc_id."""
    distinct = marks.groupBy("fp").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")).alias("first"))
    linked = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(linked, distinct.fp == linked.vertex, "left").select("fp", "first", F.coalesce("root", "fp").alias("root")).checkpoint()
    return rooted.select("fp", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` has 16 lower-case hexadecimal digits; ``component_id`` is the smallest doc_id
    reachable over links.  A text without words (null, empty, white space) has fingerprint zero and
    is linked like any other; a text shorter than a shingle is one shingle.  Rows without doc_id
    join components but never name them: a component of such rows alone has a null id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle_words).checkpoint()
    roots, firsts = _components(marks, max_bits)
    named = roots.join(firsts, "root").select("fp", F.col("first.doc_id").alias("component_id"))
    return marks.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, with all its columns: that of the smallest doc_id; rows without doc_id come last."""
    ensure_checkpoint_dir(docs.sparkSession)
    _, firsts = _components(fingerprints(docs, shingle_words).checkpoint(), max_bits)
    no_id = F.lit(-(1 << 63))  # with the text's hash beside it, no other document is taken for one without id
    keys = free_names(docs, "first_id", "first_hash")
    firsts = firsts.select(F.coalesce("first.doc_id", no_id).alias(keys[0]), F.col("first.text_hash").alias(keys[1]))
    keyed = docs.withColumns({keys[0]: F.coalesce(F.col("doc_id").cast("long"), no_id), keys[1]: F.xxhash64("text")})
    return keyed.join(firsts, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir))
