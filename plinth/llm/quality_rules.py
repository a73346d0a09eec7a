"""Reject documents that do not look like running text of their language.

Two checks decide.  Plain rules reject a text with too few words or with mostly repeated word
triples.  Then two histograms of the text -- classes of characters, and common words of its
language -- are compared with the language's reference histograms by Jensen-Shannon distance.  A
reference holds the median share of each class or word over the distinct texts of the language that
pass the plain rules.  So neither copies nor long texts move it, nor does any junk that makes up less
than half of these texts.  Short texts have noisy histograms, so each comparison has a minimum length,
below which it is skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.llm.words import Words, mix, pieces, utf8, word_hash
from plinth.session import ensure_checkpoint_dir

#: Function words that make up much of any running text of the language.
COMMON_WORDS = {
    "en": "the of and to in is that it for was on are as with his they be at this have from or by not but you",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus es",
}
#: Classes of bytes of UTF-8 text: lower-case letters, capitals, digits, white space, sentence
#: marks, symbols, other punctuation, and everything beyond ASCII.
CLASSES = ("lower", "capital", "digit", "space", "sentence", "symbol", "mark", "other")
SYMBOLS = "#*$%&|<>"
#: Medians are taken of shares in whole steps of one in this many, so few values need counting.
STEPS = 1000

_CLASS = np.full(256, CLASSES.index("mark"), np.int64)
_CLASS[97:123] = CLASSES.index("lower")
_CLASS[65:91] = CLASSES.index("capital")
_CLASS[48:58] = CLASSES.index("digit")
_CLASS[[9, 10, 11, 12, 13, 32]] = CLASSES.index("space")
_CLASS[[ord(c) for c in ".,;:!?"]] = CLASSES.index("sentence")
_CLASS[[ord(c) for c in SYMBOLS]] = CLASSES.index("symbol")
_CLASS[128:] = CLASSES.index("other")

N_COMMON = max(len(set(v.split())) for v in COMMON_WORDS.values())
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _later_copies(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items (group, value): is an equal item earlier; does any other equal item exist."""
    order = np.lexsort((value, group))
    g, v = group[order], value[order]
    same = (g[1:] == g[:-1]) & (v[1:] == v[:-1])
    later, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order[1:]] = same
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    return later, shared


def _measure(data: np.ndarray, offsets: np.ndarray, langs: list, common: dict) -> dict[str, np.ndarray]:
    """Measures and histograms of some texts, one array entry per text."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    out = {"n_words": words.per_doc}
    sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    starts_char = (data & 0xC0) != 0x80
    space = _CLASS[data] == CLASSES.index("space")
    out["word_chars"] = sums(starts_char & ~space)
    out["n_symbols"] = sums(_CLASS[data] == CLASSES.index("symbol"))

    # Lines are told apart by their bytes: texts are cut at line feeds only to hash whole lines.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], breaks + 1)))
    begin = begin[begin < len(data)]
    dup_lines = np.zeros(n, np.int64)
    if len(begin) and len(words.start):
        has_word = np.diff(np.searchsorted(words.start, np.append(begin, len(data)))) > 0
        begin, stop = begin[has_word], np.append(begin[1:], len(data))[has_word]
        line_doc = np.searchsorted(offsets, begin, "right") - 1
        stop = np.minimum(stop, offsets[line_doc + 1])
        stop = stop - ((data[stop - 1] == 10) & (stop > begin))
        raw = data.tobytes()
        ids: dict[bytes, int] = {}
        line = np.array([ids.setdefault(raw[a:b], len(ids)) for a, b in zip(begin.tolist(), stop.tolist())])
        later, _ = _later_copies(line_doc, line)
        dup_lines = np.bincount(line_doc[later], minlength=n)
    out["n_dup_lines"] = dup_lines

    repeated = np.zeros(len(words.hash), bool)
    if len(words.hash) > 2:
        h, doc = words.hash, words.doc
        whole = doc[2:] == doc[:-2]
        triple = mix(mix(h[:-2] + np.uint64(1)) * np.uint64(3) + mix(h[1:-1] + np.uint64(2)) * np.uint64(5) + h[2:])[whole]
        at = np.flatnonzero(whole)
        _, shared = _later_copies(doc[at], triple)
        for k in range(3):
            repeated[at[shared] + k] = True
    out["n_repeat_words"] = np.bincount(words.doc[repeated], minlength=n)

    doc_of_byte = np.repeat(np.arange(n), np.diff(offsets))
    out["classes"] = np.bincount(doc_of_byte * len(CLASSES) + _CLASS[data], minlength=n * len(CLASSES)).reshape(n, -1)
    counts = np.zeros((n, N_COMMON + 1), np.int64)
    lower = Words(data, offsets, lower=True)
    language = np.array([list(common).index(x) if x in common else -1 for x in langs])
    for k, table in enumerate(common.values()):
        of = np.flatnonzero(language[lower.doc] == k)
        place = np.searchsorted(table, lower.hash[of])
        place[table[np.minimum(place, len(table) - 1)] != lower.hash[of]] = N_COMMON
        counts += np.bincount(lower.doc[of] * (N_COMMON + 1) + place, minlength=n * (N_COMMON + 1)).reshape(n, -1)
    out["common"] = counts
    out["n_bytes"], out["n_listed"] = np.diff(offsets), counts.sum(axis=1)
    return out


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text, lang``): the measures named in ``MEASURES``, and the two
    histograms ``classes`` and ``common`` with their totals ``n_bytes`` and ``n_listed`` (the second
    is all zero where the language has no word list)."""
    common = {lang: np.sort(np.array([word_hash(w) for w in set(v.split())], np.uint64)) for lang, v in COMMON_WORDS.items()}

    def run(batches):
        for batch in batches:
            texts, langs = utf8(batch.column(1)), batch.column(2).to_pylist()
            for first, end, data, offsets in pieces(texts):
                m = _measure(data, offsets, langs[first:end], common)
                lists = [pa.array(list(m[k]), pa.list_(pa.int64())) for k in ("classes", "common")]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, end - first) for c in (0, 2, 3)),
                     *(pa.array(m[k], pa.int64()) for k in (*MEASURES, "n_bytes", "n_listed")), *lists],
                    ["doc_id", "lang", "text_hash", *MEASURES, "n_bytes", "n_listed", "classes", "common"])

    columns = ", ".join(f"{m} long" for m in (*MEASURES, "n_bytes", "n_listed"))
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id long, lang string, text_hash long, {columns}, classes array<long>, common array<long>")


def js_distance(p: str, p_total: str, q: str, q_total: str):
    """Jensen-Shannon distance (0 to 1) of two histogram columns with known totals; null if one is empty."""
    shares = F.zip_with(p, q, lambda a, b: F.struct((a / F.col(p_total)).alias("a"), (b / F.col(q_total)).alias("b")))
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    spread = F.aggregate(shares, F.lit(0.0), lambda s, x: s + (part(x.a, (x.a + x.b) / 2) + part(x.b, (x.a + x.b) / 2)) / 2)
    return F.when((F.col(p_total) > 0) & (F.col(q_total) > 0), F.sqrt(F.greatest(spread, F.lit(0.0))))


def typical_texts(measured: DataFrame) -> DataFrame:
    """Reference histograms ``ref_classes`` and ``ref_common`` of each ``ref_lang`` with their totals
    ``ref_bytes`` and ``ref_listed``, from the rows of ``measured`` that are not ``base_failed``."""
    shares = lambda c, total: F.transform(c, lambda x: F.round(STEPS * x / F.nullif(F.col(total), F.lit(0))).cast("int")).alias(c)
    texts = measured.where("not base_failed").select(
        F.col("lang").alias("ref_lang"), "text_hash", shares("classes", "n_bytes"), shares("common", "n_listed")).distinct()
    medians = lambda c, n: F.array(*(F.percentile(F.col(c)[i], 0.5) for i in range(n)))
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda s, x: s + x)
    return texts.groupBy("ref_lang").agg(
        medians("classes", len(CLASSES)).alias("ref_classes"), medians("common", N_COMMON + 1).alias("ref_common")).withColumns(
        {"ref_bytes": total("ref_classes"), "ref_listed": total("ref_common")})


def judge(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, class_limit: float = 0.25,
          class_min_words: int = 100, common_limit: float = 0.28, common_min_words: int = 100) -> DataFrame:
    """Measures, distances and verdict of every row of ``docs``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, common_distance, kept,
    text_hash`` (of the text, to tell apart rows that share an id).  ``base_failed`` marks texts with fewer than
    ``min_words`` words, or with more than ``max_repeat_percent`` of them in repeated triples;
    others are kept unless a distance from the language's reference exceeds its limit in a text
    long enough for it.  A null text has no words.  A null language forms a group of its own; a
    language without a word list is judged by character classes alone.  Distances are null where no
    text of the language passes the plain rules.  Repeated rows are judged one by one; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure(docs).checkpoint()  # a few numbers a text: read for the references and again for the verdicts
    measured = measured.withColumn(
        "base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    compared = measured.join(typical_texts(measured), F.col("lang").eqNullSafe(F.col("ref_lang")), "left")
    compared = compared.withColumns({
        "class_distance": js_distance("classes", "n_bytes", "ref_classes", "ref_bytes"),
        "common_distance": js_distance("common", "n_listed", "ref_common", "ref_listed")})
    far = lambda distance, limit, least: F.coalesce((F.col(distance) > limit) & (F.col("n_words") >= least), F.lit(False))
    return compared.select(
        "doc_id", *MEASURES, "base_failed", "class_distance", "common_distance",
        (~F.col("base_failed") & ~far("class_distance", class_limit, class_min_words)
         & ~far("common_distance", common_limit, common_min_words)).alias("kept"), "text_hash")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns."""
    gone = judge(docs).where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    same = docs["doc_id"].cast("long").eqNullSafe(gone.gone_id) & (F.xxhash64(docs["text"]) == gone.gone_hash)
    return docs.join(gone, same, "left_anti")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge(documents(spark, data_dir))
