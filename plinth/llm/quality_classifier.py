"""Estimate the quality of documents from their text and from the site they come from.

**Document evidence.**  A logistic model is fitted on a bounded sample of labelled documents.  It
sees how many words or word beginnings that mark rejected documents a text has, how densely it uses
them, and how much of it is symbols, capitals or immediate repetition.

**Site evidence.**  The estimates of a site's other documents form the site's rate.  Rates are
shrunk by empirical Bayes: a host toward the whole corpus, a path of a host toward the host.  The
prior's weight comes from how much rates differ between groups beyond chance, so sparse sites keep
close to their prior.  The path's rate then shifts the odds of each of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.llm.words import Words, mix, pieces, utf8
from plinth.session import ensure_checkpoint_dir
from plinth.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most; half choose marker words, half weigh them.
SAMPLE_ROWS = 20_000
#: Words that mark rejected documents, at most, the clearest first.
MARKER_WORDS = 2_000
#: A marker word must be this many standard deviations more frequent in rejected documents.
MARKER_DEVIATIONS = 5.0
#: Bytes of a word's beginning, which inflected forms of a word share.
STEM_BYTES = 6
SHAPES = ("marks", "density", "symbols", "echoes", "capitals")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>=_{}[]\\^~!"]] = True
#: Words are compared without the ASCII marks around them.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def document_words(sample: DataFrame) -> DataFrame:
    """``rejected, likeness, words`` of labelled texts: the distinct hashes of words
    and word beginnings, and a hash that near copies tend to share."""

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in pieces(utf8(batch.column(0))):
                w = Words(_PLAIN[data], offsets, lower=True, stem=STEM_BYTES)
                cut = np.cumsum(w.per_doc) - w.per_doc
                lists, likeness = [], []
                for a, n in zip(cut, w.per_doc):
                    h = w.hash[a : a + n]
                    lists.append(np.unique(np.concatenate((h, w.stem[a : a + n]))).view(np.int64))
                    runs = mix(h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:]) if n > 2 else h
                    likeness.append(int(runs.min() >> np.uint64(1)) if n else 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(first, end - first), pa.array(likeness, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                    ["rejected", "likeness", "words"])

    return sample.select("text", "rejected").mapInArrow(run, "rejected int, likeness long, words array<long>")


def marker_words(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and weights of the words that mark rejected documents."""
    once = document_words(sample).dropDuplicates(["likeness"]).select("rejected", "words").checkpoint()
    n, bad = once.agg(F.count("*"), F.sum("rejected")).first()
    if not bad or bad == n:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = once.select("rejected", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("rejected").alias("hits"), F.count("*").alias("docs"))
    rate = bad / n
    deviations = (F.col("hits") - rate * F.col("docs")) / F.sqrt(F.lit(rate * (1 - rate)) * F.col("docs"))
    clear = counts.where(F.col("docs") >= 5).withColumn("clear", deviations).where(F.col("clear") >= MARKER_DEVIATIONS)
    rows = clear.orderBy(F.desc("clear"), "word").limit(MARKER_WORDS).collect()
    words = np.array([r.word for r in rows], np.int64).view(np.uint64)
    hits, docs = np.array([r.hits for r in rows], float), np.array([r.docs for r in rows], float)
    weights = np.log((hits + 0.5) / (docs - hits + 0.5) * (1 - rate) / rate)
    order = np.argsort(words)
    return words[order], weights[order]


def shapes(docs: DataFrame, markers: tuple[np.ndarray, np.ndarray], others: list[str]) -> DataFrame:
    """The columns ``others`` of ``docs`` and the model's inputs, named in ``SHAPES``."""
    known, weights = markers

    def marked(hashes, doc):
        """Which markers occur in which text, as text * number of markers + marker."""
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = np.flatnonzero(known[place] == hashes)
        return doc[hit] * len(known) + place[hit]

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in pieces(utf8(batch.column(0))):
                w = Words(_PLAIN[data], offsets, lower=True, stem=STEM_BYTES)
                n = end - first
                size = np.maximum(w.per_doc, 1)
                marks = density = np.zeros(n)
                if len(known):
                    uses = np.concatenate([marked(h, w.doc) for h in (w.hash, w.stem)])
                    marks, density = (np.bincount(u // len(known), weights[u % len(known)], minlength=n) for u in (np.unique(uses), uses))
                symbols = np.diff(np.concatenate(([0], np.cumsum(_SYMBOL[data])))[offsets]) / size
                echo = (w.hash[1:] == w.hash[:-1]) & (w.doc[1:] == w.doc[:-1])
                echoes = np.bincount(w.doc[1:][echo], minlength=n) / size
                capital = np.diff(np.concatenate(([0], np.cumsum((data >= 65) & (data <= 90))))[offsets]) / np.maximum(np.diff(offsets), 1)
                values = (np.minimum(marks, 20) / 5, np.minimum(10 * density / size, 5), np.minimum(symbols, 1), np.minimum(echoes, 1), capital)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i + 1).slice(first, n) for i in range(len(others))), *(pa.array(v.astype(float)) for v in values)],
                    [*others, *SHAPES])

    source = docs.select("text", *others)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[1:])
    return source.mapInArrow(run, ", ".join([kept, *(f"{s} double" for s in SHAPES)]))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights (the constant first) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack((np.ones(len(x)), x))
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _shrunk(scored: DataFrame, keys: list[str], prior: Column) -> DataFrame:
    """Add ``rate``: the mean estimate of the other rows of the group ``keys``, shrunk toward ``prior``."""
    groups = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("estimate").alias("total"), F.avg(prior).alias("expected"))
    groups = groups.select(*(F.col(k).alias(f"g_{k}") for k in keys), "n", "total", "expected")
    mean, spread = F.col("total") / F.col("n"), F.col("expected") * (1 - F.col("expected"))
    # Squared distance from the prior, beyond what chance gives, relative to the spread of one row.
    share = groups.agg(F.sum((mean - F.col("expected")) ** 2 * F.col("n") - spread).alias("beyond"), F.sum(spread * F.col("n")).alias("of")).first()
    between = max((share.beyond or 0.0) / share.of if share.of else 0.0, 1e-4)
    weight = 1 / between
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"g_{k}"))
    rate = (F.col("total") - F.col("estimate") + weight * prior) / (F.col("n") - 1 + weight)
    return scored.join(groups, same).withColumn("rate", rate).drop("n", "total", "expected", *(f"g_{k}" for k in keys))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id, document_score, site_rate, quality, kept`` for every row of ``docs``.

    ``labels`` has ``doc_id, quality, toxic``; a document is good if its quality is 1 and it is not
    toxic, and ``quality`` is the estimated probability of that.  ``host`` and ``path`` name the
    columns that say where a document comes from; null is a value like any other.  A null text
    counts as empty.  Without labels of both kinds all documents get the same document score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.select(F.col("doc_id").cast("long"), "text", F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    marked = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long"), (~((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))).cast("int").alias("rejected"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(2 * max(1, -(-marked.count() // SAMPLE_ROWS))))
    half = lambda k: known.where(part == k).join(marked.where(part == k).dropDuplicates(["doc_id"]), "doc_id").select("text", "rejected")
    markers = marker_words(half(0))
    rows = shapes(half(1), markers, ["rejected"]).limit(SAMPLE_ROWS).collect()
    y = np.array([1 - r.rejected for r in rows], float)
    if len(set(y)) == 2:
        model = fit_logistic(np.array([[r[s] for s in SHAPES] for r in rows]), y)
    else:
        model = np.array([np.log((y.sum() + 1) / (len(y) - y.sum() + 1))] + [0.0] * len(SHAPES))
    score = sum((F.lit(float(w)) * F.col(s) for w, s in zip(model[1:], SHAPES)), F.lit(float(model[0])))
    scored = shapes(known, markers, ["doc_id", "host", "path"]).select(
        "doc_id", "host", "path", (1 / (1 + F.exp(-score))).alias("estimate")).checkpoint()
    overall = scored.agg(F.avg("estimate")).first()[0] or 0.5
    hosts = _shrunk(scored, ["host"], F.lit(overall)).withColumnRenamed("rate", "host_rate")
    sites = _shrunk(hosts, ["host", "path"], F.col("host_rate"))
    quality = 1 / (1 + F.exp(-(_logit(F.col("estimate")) + _logit(F.col("rate")) - _logit(F.lit(overall)))))
    return sites.select("doc_id", F.col("estimate").alias("document_score"), F.col("rate").alias("site_rate"),
                        quality.alias("quality")).withColumn("kept", F.col("quality") >= 0.5)


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quality of every document, by its text, source and language section."""
    return classify(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
