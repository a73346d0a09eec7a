"""Group spelling variants: link each word to the more frequent words that are one edit away.

**Search.**  One inserted, deleted or replaced letter lies either in a word's first or in its second
half, so the other half is found unchanged in the variant.  Two searches cover all cases: match the
first half exactly and go on to the right, or match the second half exactly and go on to the left, each
time allowing one error in the rest.  The searches run on FM-indexes over the delimited vocabulary, one
of the words as written and one of them reversed.  A state of a search is an interval of suffix ranks:
all words that begin (or end) with what was matched so far.

**Parts.**  Words go to the index part that belongs to their half and length, queries to the part of
their own half.  So a part has every word that its queries can find there, and no word is compared with
the whole vocabulary.  Words that share a half with very many others are dealt over several parts, and
their queries go to each of these.

Each part returns one row for each query, with the number of its near words and the best of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.session import ensure_checkpoint_dir

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 2
#: One in so many occurrences loses a letter, to have typing errors whose right form is known.
ERROR_EVERY = 97
#: Words in one index part, about, and words of one half that stay together.
PART_WORDS = 50_000
#: Queries that a part follows at once.
QUERY_BLOCK = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class WordIndex:
    """FM-index over words, read from their first letter on.

    The text is every word reversed, each followed by a delimiter.  Delimiters are ordered like their
    words, so all suffixes differ.  ``step`` prepends a letter to what is matched, that is, it reads the
    words' next letter.
    """

    def __init__(self, words: list[str]):
        codes = [np.frombuffer(w.encode("utf-32-le"), np.uint32)[::-1] for w in words]
        sizes = np.array([len(c) for c in codes]) + 1
        ends = np.cumsum(sizes) - 1
        text = np.zeros(sizes.sum(), np.int64)
        letter = np.ones(len(text), bool)
        letter[ends] = False
        self.alphabet, text[letter] = np.unique(np.concatenate(codes), return_inverse=True)
        text[letter] += 1
        self.word_at = np.repeat(np.arange(len(words)), sizes)
        # Ranks of all suffixes by prefix doubling.
        rank = np.where(letter, text + len(words), 0)
        rank[ends] = np.arange(len(words))
        reach = 1
        while True:
            following = np.append(rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64))[: len(rank)]
            distinct, rank = np.unique(rank * (len(rank) + len(words) + len(self.alphabet) + 2) + following, return_inverse=True)
            if len(distinct) == len(rank):
                break
            reach *= 2
        suffixes = np.empty(len(rank), np.int64)
        suffixes[rank] = np.arange(len(rank))
        self.suffixes = suffixes
        self.before = text[suffixes - 1]  # the letter before each suffix: what the words read next
        self.size = len(text)
        # Ranks sorted by that letter.  Suffixes that start with a letter are in the order of what follows
        # it, so an entry's place here is the rank of the suffix that has the letter in front.
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        self.words = len(words)

    def letters(self, word: str) -> np.ndarray:
        """Letters as the index numbers them; one that no word has gets a number beyond all."""
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        at = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes
        return np.where(known, at + 1, len(self.alphabet) + 1)

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with ``letter`` read next."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for every letter that can be read next in each interval."""
        all_letters = len(self.alphabet)
        take = np.minimum(high - low, all_letters)
        owner = np.repeat(np.arange(len(low)), take)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(take) - take, take)
        listed = (high - low <= all_letters)[owner]
        letter = np.where(listed, self.before[np.minimum(low[owner] + nth, self.size - 1)], nth + 1)
        pairs = np.unique((owner * (all_letters + 1) + letter)[letter > 0])
        return pairs // (all_letters + 1), pairs % (all_letters + 1)

    def ended(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, word) where a word has been read to its end."""
        low, high = self.step(np.zeros(len(low), np.int64), low, high)
        hit = np.flatnonzero(high > low)  # words differ, so at most one ends in an interval
        return hit, self.word_at[self.suffixes[self.places[low[hit]] % self.size]]


def one_error(index: WordIndex, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) for words one edit away that begin with the query's first ``exact`` letters."""
    sizes = np.array([len(q) for q in queries])
    starts = np.cumsum(sizes) - sizes
    letters = np.append(index.letters("".join(queries)), 0)
    query, at = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.words)  # after every word's start
    wrong: list[tuple[np.ndarray, ...]] = []
    found_query, found_word = [], []
    while len(query) or wrong:
        # One error made: the rest of the query must follow, and the word must end there.
        parts = [np.concatenate(x) for x in zip(*wrong)] if wrong else [np.zeros(0, np.int64)] * 4
        q, i, lo, hi = parts
        done = i == sizes[q]
        hit, word = index.ended(lo[done], hi[done])
        found_query.append(q[done][hit])
        found_word.append(word)
        q, i, lo, hi = (x[~done] for x in parts)
        lo, hi = index.step(letters[starts[q] + i], lo, hi)
        live = hi > lo
        wrong = [(q[live], i[live] + 1, lo[live], hi[live])] if live.any() else []
        # No error yet: make it here, or read the right letter.
        free = at >= exact[query]
        q, i, lo, hi = query[free], at[free], low[free], high[free]
        owner, letter = index.next_letters(lo, hi)
        lo_next, hi_next = index.step(letter, lo[owner], hi[owner])
        live = hi_next > lo_next
        owner, letter, lo_next, hi_next = owner[live], letter[live], lo_next[live], hi_next[live]
        more = i < sizes[q]
        replaced = more[owner] & (letter != letters[starts[q[owner]] + i[owner]])
        new = [(q[owner], i[owner], lo_next, hi_next),  # inserted
               (q[owner][replaced], i[owner][replaced] + 1, lo_next[replaced], hi_next[replaced]),
               (q[more], i[more] + 1, lo[more], hi[more])]  # deleted
        wrong += [x for x in new if len(x[0])]
        going = at < sizes[query]
        query, at, low, high = query[going], at[going], low[going], high[going]
        low, high = index.step(letters[starts[query] + at], low, high)
        live = high > low
        query, at, low, high = query[live], at[live] + 1, low[live], high[live]
    pairs = np.unique(np.concatenate(found_query) * index.words + np.concatenate(found_word))
    return pairs // index.words, pairs % index.words


def corpus_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, error_every: int = ERROR_EVERY) -> DataFrame:
    """``word, n``: distinct words of all texts with their number of occurrences.

    Words are runs of Latin letters; only A-Z are lower-cased.  By a checksum of document and word, one
    in ``error_every`` occurrences loses one letter.  Null and empty texts have no words; other columns
    are not read.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    each = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    each = each.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")))
    cut = (F.col("h") % F.length("run")).cast("int")
    word = F.when(F.col("h") % error_every == 0, F.concat(F.substring("run", F.lit(1), cut), F.substring("run", cut + 2, F.length("run")))).otherwise(F.col("run"))
    return each.select(word.alias("word")).where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halves(word: Column, size: Column, backwards: bool) -> Column:
    """Key of the half that a query of ``size`` letters keeps, for a word read in its direction."""
    half = F.floor(size / 2).cast("int")
    return F.xxhash64(F.lit(backwards), size, F.substring(word, F.lit(1), size - half if backwards else half))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away from ``word``, and the most frequent of
    them (``n, word``; of equally frequent ones the first in code-point order).

    ``words`` has distinct words with their ``n``; it is read several times.  Words without a near one
    are left out.
    """
    ensure_checkpoint_dir(words.sparkSession)
    parts = max(1, -(-6 * words.count() // part_words))
    entries, queries = [], []
    for backwards in (False, True):
        read = F.reverse("word") if backwards else F.col("word")
        known = words.select("word", "n", read.alias("read"), F.length("word").alias("size"))
        lengths = F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1))
        entries.append(known.select("word", "n", "read", lengths.alias("of")).select(
            "word", "n", F.lit(backwards).alias("backwards"), _halves(F.col("read"), F.col("of"), backwards).alias("half")))
        queries.append(known.select("word", "n", F.lit(backwards).alias("backwards"), _halves(F.col("read"), F.col("size"), backwards).alias("half")))
    entries, queries = entries[0].union(entries[1]), queries[0].union(queries[1])
    crowded = entries.groupBy("half").count().where(F.col("count") > part_words).select(
        F.col("half").alias("crowded"), F.ceil(F.col("count") / part_words).cast("int").alias("shares")).checkpoint()
    shared = lambda rows: rows.join(crowded, F.col("half") == F.col("crowded"), "left").drop("crowded").withColumn("shares", F.coalesce("shares", F.lit(1)))
    own_share = F.pmod(F.xxhash64("word"), F.col("shares")).cast("int")
    part = F.pmod(F.xxhash64("half", "share"), F.lit(parts)).cast("int")
    columns = ["part", "backwards", "word", "n", "shares", "share"]
    rows = shared(entries).withColumn("share", own_share).withColumn("part", part).select(*columns, F.lit(False).alias("asks")).union(
        shared(queries).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).withColumn("part", part).select(*columns, F.lit(True)))
    # A word's share, which its part needs to answer each query once.
    rows = rows.withColumn("spread", F.xxhash64("word"))

    found = rows.groupBy("part", "backwards").applyInArrow(_answer, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best"))


def _answer(rows: pa.Table) -> pa.Table:
    """The near words that one part has for its queries."""
    backwards, asks = rows.column("backwards")[0].as_py(), rows.column("asks").to_numpy()
    word, n, spread = rows.column("word").to_pylist(), rows.column("n").to_numpy(), rows.column("spread").to_numpy()
    shares, share = rows.column("shares").to_numpy(), rows.column("share").to_numpy()
    entries = sorted({word[i]: i for i in np.flatnonzero(~asks)}.items())
    asked = np.flatnonzero(asks)
    out: list[list] = [[], [], [], []]
    if entries and len(asked):
        turn = (lambda w: w[::-1]) if backwards else (lambda w: w)
        names, at = [w for w, _ in entries], np.array([i for _, i in entries])
        index = WordIndex([turn(w) for w in names])
        for block in range(0, len(asked), QUERY_BLOCK):
            some = asked[block : block + QUERY_BLOCK]
            texts = [word[i] for i in some]
            half = np.array([len(w) // 2 for w in texts])
            exact = np.array([len(w) for w in texts]) - half if backwards else half
            query, near = one_error(index, [turn(w) for w in texts], exact)
            keep = spread[at[near]] % shares[some[query]] == share[some[query]]
            if backwards:  # the forward search has those that keep the first half
                keep &= np.array([names[v][: half[q]] != texts[q][: half[q]] for q, v in zip(query, near)], bool)
            query, near = query[keep], near[keep]
            order = np.lexsort((near, -n[at[near]], query))  # names are in code-point order
            query, near = query[order], near[order]
            first = np.flatnonzero(np.diff(query, prepend=-1))
            out[0] += [texts[q] for q in query[first]]
            out[1] += np.diff(np.append(first, len(query))).tolist()
            out[2] += [names[v] for v in near[first]]
            out[3] += n[at[near[first]]].tolist()
    return pa.table({"word": pa.array(out[0], pa.string()), "n_near": pa.array(out[1], pa.int64()),
                     "near": pa.array(out[2], pa.string()), "near_n": pa.array(out[3], pa.int64())})


def spelling_groups(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word``, ``n``).

    ``form`` is the most frequent near word if it is at least ``form_ratio`` times as frequent, else
    null.  ``root`` is where following forms ends: the word itself if it has none.  Counts grow along the
    way, so there are no circles, and jumps that double in length end after a few rounds.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    form = F.when(F.col("best.n") >= form_ratio * F.col("n"), F.col("best"))
    linked = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form")).checkpoint()
    roots = linked.where("form is not null").select("word", F.col("form.word").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return linked.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n"))


def spelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and root of every word that occurs three times or more in ``documents``."""
    return spelling_groups(corpus_words(documents(spark, data_dir)))
