"""Score texts with a Katz back-off word-pair model learned from the corpus.

Tokens are lower-cased words, and one end mark for each text.  The probability of a token after its
predecessor is

* the pair's discounted count over the predecessor's count, if the pair was seen in training;
* else the predecessor's back-off weight times the token's own probability, which in turn is its
  discounted share of all tokens, or for a token never seen the share that discounting set free.

Counts up to ``RARE`` are discounted by Good-Turing's rule.  Higher ones lose a twentieth of one
occurrence, so every context leaves something for unseen pairs.  The back-off weight makes the
probabilities after each context sum to exactly one.

The count tables are partitioned by key; blocks of documents look up what they need in rounds (see
``rounds``), so the model may be far larger than any one machine's memory.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plinth.llm.jobs import documents
from plinth.llm.rounds import Sent, ask, conclude, in_blocks, pack, pack_ascending, unpack, unpack_ascending
from plinth.llm.words import Words, mix, pieces, utf8

END, BEGIN = np.uint64(1), np.uint64(2)
RARE = 5
LOSS = 0.05
BLOCK_BYTES = 12 << 20
KEY_BYTES = 6  #: of a word's or pair's key, beside its bucket
ONE = 1 << 40  #: Sums of probabilities are sent as whole numbers of this fraction, so their order does not matter.


class _Tokens:
    """The tokens of a block, their predecessors, and which texts are held out of training."""

    def __init__(self, docs: pa.Table, folds: int):
        self.ids = docs.column("doc_id").combine_chunks()
        self.held_out = np.array([crc32(("" if i is None else str(i)).encode()) % folds == 0 for i in self.ids.to_pylist()], bool)
        hashes, sizes = [], []
        for _, _, data, offsets in pieces(utf8(docs.column("text"))):
            words = Words(data, offsets, lower=True)
            hashes.append(words.hash)
            sizes.append(words.per_doc)
        self.size = np.concatenate(sizes) + 1
        last = np.cumsum(self.size) - 1
        self.doc = np.repeat(np.arange(len(self.size)), self.size)
        self.token = np.full(len(self.doc), END)
        inner = np.ones(len(self.doc), bool)
        inner[last] = False
        self.token[inner] = np.concatenate(hashes)
        self.before = np.concatenate(([BEGIN], self.token[:-1]))
        self.before[last[:-1] + 1] = BEGIN
        self.train = ~self.held_out[self.doc]
        self.word, self.of_word = np.unique(self.token, return_inverse=True)
        end = np.searchsorted(self.word, END)
        self.of_before = np.concatenate(([end], self.of_word[:-1]))  # a text begins as often as one ends
        self.of_before[last[:-1] + 1] = end

    def pairs(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of the word pairs, bucket first, and the pair of each token."""
        h = mix(self.before * np.uint64(0x9E3779B97F4A7C15) + self.token)
        bits = np.uint64(8 * KEY_BYTES)
        return np.unique(((h % np.uint64(buckets)) << bits) | (h >> (np.uint64(64) - bits)), return_inverse=True)


def discounts(rare: np.ndarray) -> np.ndarray:
    """What is left of a count of 1 .. ``RARE``, as a share, from how many keys have count 1 .. RARE + 1.

    Where Good-Turing's rule gives no share between 0 and 1, as on tiny inputs, counts lose half an occurrence.
    """
    r = np.arange(1, RARE + 1)
    with np.errstate(all="ignore"):
        cut = (RARE + 1) * rare[RARE] / rare[0]
        share = ((r + 1) * rare[1:] / (r * rare[:-1]) - cut) / (1 - cut)
    return np.where(np.isfinite(share) & (share > 0) & (share < 1), share, (r - 0.5) / r)


def freed(count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What discounting takes from each count.  Summed by itself, it is not lost beside large counts."""
    return np.where(count > RARE, LOSS, count * (1 - np.concatenate(([0.0], share))[np.minimum(count, RARE)]))


def reduced(count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Discounted counts; 0 stays 0."""
    return count - freed(count, share)


def _header(counts: np.ndarray) -> np.ndarray:
    """Tokens, distinct keys, and keys with count 1 .. RARE + 1, of one bucket."""
    return np.concatenate(([counts.sum(), (counts > 0).sum()], np.bincount(np.minimum(counts, RARE + 2), minlength=RARE + 3)[1 : RARE + 2]))


def _answered(told: Sent, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed headers of all buckets, and the replies in order of bucket."""
    replies = [unpack(told[b], "<i8") for b in range(buckets)]
    return np.sum([r[: RARE + 3] for r in replies], axis=0), np.concatenate([r[RARE + 3 :] for r in replies])


def score_texts(docs: DataFrame, folds: int = 10) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the texts whose doc_id, as text, has a CRC-32 that ``folds`` does not
    divide; the others are ``held_out``.  ``score`` is the log10 probability of the text,
    ``base_score`` that of its tokens one by one with 0.1 added to each count; ``n_known`` counts
    tokens seen in training.  A null text is empty and has one token, its end.  A null doc_id counts
    as empty text and is held out.  Without any training text, scores rest on one unseen token.
    """
    blocks, buckets = in_blocks(docs, block_bytes=BLOCK_BYTES)
    in_bucket = lambda words: (words % np.uint64(buckets)).astype(np.int64)

    def by_bucket(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(in_bucket(words), kind="stable")
        return order, np.searchsorted(in_bucket(words)[order], np.arange(buckets + 1))

    def word_keys(words: np.ndarray) -> bytes:
        """Keys of the words of one bucket, in ascending order."""
        return pack_ascending(words >> np.uint64(64 - 8 * KEY_BYTES), KEY_BYTES)

    def cuts(pairs: np.ndarray) -> np.ndarray:
        return np.searchsorted(pairs, np.arange(buckets + 1).astype(np.uint64) << np.uint64(8 * KEY_BYTES))

    def ask_words(table: pa.Table, _: Sent) -> Sent:
        t = _Tokens(table, folds)
        count = np.bincount(t.of_word[t.train], minlength=len(t.word))
        order, cut = by_bucket(t.word)
        return {b: word_keys(t.word[order[i:j]]) + pack(count[order[i:j]]) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:]))}

    def count_words(payloads: list[bytes]) -> list[bytes]:
        size = [len(p) // (KEY_BYTES + 8) for p in payloads]
        keys = np.concatenate([unpack_ascending(p[: KEY_BYTES * n], KEY_BYTES) for p, n in zip(payloads, size)])
        counts = np.concatenate([unpack(p[KEY_BYTES * n :], "<i8") for p, n in zip(payloads, size)])
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)
        head = _header(total)
        return [pack(np.concatenate((head, x))) for x in np.split(total[place], np.cumsum(size)[:-1])]

    def ask_pairs(table: pa.Table, told: Sent) -> Sent:
        t = _Tokens(table, folds)
        head, replies = _answered(told, buckets)
        order, _ = by_bucket(t.word)
        count = np.empty(len(t.word), np.int64)
        count[order] = replies
        pairs, of = t.pairs(buckets)
        seen = np.bincount(of[t.train], minlength=len(pairs)).astype(np.uint32)
        cut, low = cuts(pairs), np.uint64((1 << 8 * KEY_BYTES) - 1)
        return {b: pack_ascending(pairs[i:j] & low, KEY_BYTES) + pack(seen[i:j]) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:]))} | {-1: pack(np.concatenate((head, count)))}

    def count_pairs(payloads: list[bytes]) -> list[bytes]:
        """Twice the pair's count, and one more for the first block that has it in training."""
        size = [len(p) // (KEY_BYTES + 4) for p in payloads]
        keys = np.concatenate([unpack_ascending(p[: KEY_BYTES * n], KEY_BYTES) for p, n in zip(payloads, size)])
        seen = np.concatenate([unpack(p[KEY_BYTES * n :], "<u4") for p, n in zip(payloads, size)])
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, seen, minlength=len(distinct)).astype(np.int64)
        reply = 2 * total[place]
        trained = np.flatnonzero(seen)
        reply[trained[np.unique(place[trained], return_index=True)[1]]] += 1
        head = _header(total)
        return [pack(np.concatenate((head, x))) for x in np.split(reply, np.cumsum(size)[:-1])]

    def own_probability(head: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Probability of each word by itself; of any unseen one where the count is 0."""
        total = head[0]
        share = discounts(head[2:])
        rare = np.arange(1, RARE + 1)
        kept = (rare * share * head[2:-1]).sum() + (total - (rare * head[2:-1]).sum()) - LOSS * (head[1] - head[2:-1].sum())
        return np.where(count > 0, reduced(count, share) / max(total, 1), 1 - kept / total if total else 1.0)

    def ask_contexts(table: pa.Table, told: Sent) -> Sent:
        t = _Tokens(table, folds)
        note = unpack(told[-1], "<i8")
        head, count = note[: RARE + 3], note[RARE + 3 :]
        pair_head, replies = _answered(told, buckets)
        pairs, of = t.pairs(buckets)
        one = np.empty(len(pairs), np.int64)  # a token that ends with each pair
        one[of] = np.arange(len(of))
        own = np.flatnonzero(replies & 1)
        context, word = t.of_before[one[own]], t.of_word[one[own]]
        group = np.minimum(replies[own] >> 1, RARE + 1) - 1
        followers = np.bincount(group * len(t.word) + context, minlength=(RARE + 1) * len(t.word)).reshape(RARE + 1, -1).astype(np.uint32)
        likely = np.zeros(len(t.word), np.int64)
        np.add.at(likely, context, np.rint(own_probability(head, count)[word] * ONE).astype(np.int64))
        order, cut = by_bucket(t.word)
        share = discounts(pair_head[2:]).tobytes()
        sent = {b: share + word_keys(t.word[order[i:j]]) + pack(likely[order[i:j]], KEY_BYTES) + pack(followers[:, order[i:j]].ravel())
                for b, (i, j) in enumerate(zip(cut[:-1], cut[1:]))}
        return sent | {-1: pack(np.concatenate((note, pair_head, replies >> 1)))}

    def weigh_contexts(payloads: list[bytes]) -> list[bytes]:
        """What discounting set free after each word, over the probability by itself of all that never follows it."""
        share, fixed = np.frombuffer(payloads[0][: 8 * RARE]), 2 * KEY_BYTES
        payloads = [p[8 * RARE :] for p in payloads]
        size = [len(p) // (fixed + 4 * (RARE + 1)) for p in payloads]
        keys = np.concatenate([unpack_ascending(p[: KEY_BYTES * n], KEY_BYTES) for p, n in zip(payloads, size)])
        likely = np.concatenate([unpack(p[KEY_BYTES * n : fixed * n], "<i8", KEY_BYTES) for p, n in zip(payloads, size)])
        followers = np.concatenate([unpack(p[fixed * n :], "<u4").reshape(RARE + 1, n) for p, n in zip(payloads, size)], axis=1)
        distinct, place = np.unique(keys, return_inverse=True)
        summed = lambda values: np.bincount(place, values, minlength=len(distinct))
        free = sum(f * summed(x) for f, x in zip(freed(np.arange(1, RARE + 2), share), followers))
        weight = (free / np.maximum(1 - summed(likely) / ONE, 1e-9)).astype(np.float32)
        return [pack(x) for x in np.split(weight[place], np.cumsum(size)[:-1])]

    def score(table: pa.Table, told: Sent) -> pa.Table:
        t = _Tokens(table, folds)
        note = unpack(told[-1], "<i8")
        head, count, rest = note[: RARE + 3], note[RARE + 3 : RARE + 3 + len(t.word)], note[RARE + 3 + len(t.word) :]
        share, pair_count = discounts(rest[2 : RARE + 3]), rest[RARE + 3 :]
        order, _ = by_bucket(t.word)
        weight = np.empty(len(order))
        weight[order] = np.concatenate([unpack(told[b], "<f4") for b in range(buckets)])
        alone = own_probability(head, count)
        left = np.where(count > 0, weight / np.maximum(count, 1), 1.0)
        _, of = t.pairs(buckets)
        pair = pair_count[of]
        p = np.where(pair > 0, reduced(pair, share) / np.maximum(count[t.of_before], 1), np.maximum(left[t.of_before], 1e-12) * alone[t.of_word])
        base = np.log10((count + 0.1) / (head[0] + 0.1 * (head[1] + 1)))
        n = len(t.size)
        per_text = lambda values: np.bincount(t.doc, values, minlength=n)
        return pa.table({"doc_id": t.ids, "held_out": pa.array(t.held_out), "n_tokens": pa.array(t.size.astype(np.int64)),
                         "n_known": pa.array(per_text(count[t.of_word] > 0).astype(np.int64)),
                         "train_tokens": pa.array(np.full(n, head[0], np.int64)),
                         "base_score": pa.array(per_text(base[t.of_word])), "score": pa.array(per_text(np.log10(p)))})

    replies = ask(blocks, None, ask_words, count_words)
    replies = ask(blocks, replies, ask_pairs, count_pairs)
    replies = ask(blocks, replies, ask_contexts, weigh_contexts)
    return conclude(blocks, replies, score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word-pair model of nine tenths of the documents."""
    return score_texts(documents(spark, data_dir))
