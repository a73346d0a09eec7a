"""Spelling groups against a comparison of all words, and word counts against the same rules in Python."""

import random
import re
import zlib
from collections import Counter

import pytest

from plinth.llm import spelling


def one_edit(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return out - {word}


def by_all_words(counts):
    alphabet = set("".join(counts))
    near = {w: [v for v in one_edit(w, alphabet) if v in counts] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [40, 50_000])
def test_equals_a_comparison_of_all_words(spark, part_words, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (part_words,))
    r = random.Random(part_words)
    words = {"".join(r.choice("abé") for _ in range(r.randrange(1, 8))) for _ in range(900)} | {"aaaa" + "".join(r.choice("abcdefgh") for _ in range(3)) for _ in range(300)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500, "x" * 2999 + "y", "𝒜bcde", "𝒜bcdef", "ÿÿÿÿÿ", "ÿÿÿÿz"}
    counts = {w: int(3 * 2 ** r.uniform(0, 12)) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = [tuple(x) for x in spelling.spelling_groups(df).collect()]
    assert len(got) == len(counts) and set(got) == by_all_words(counts)


def corpus_counts(rows, every):
    found = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % every == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def test_words_of_odd_texts(documents, odd_rows, sentences):
    rows = odd_rows + [(100 + i, sentences(300, i).title() + " Ünïted ÄÖÜÀß déjà×vu straße STRASSE") for i in range(40)]
    docs = documents(rows, ["word", "n", "run", "h", "id"])
    for every in (3, 97):
        got = {r.word: r.n for r in spelling.corpus_words(docs, error_every=every).collect()}
        assert got == corpus_counts(rows, every) and got


def test_whole_job(documents, odd_rows, sentences, monkeypatch):
    rows = odd_rows + [(100 + i, sentences(900, i)) for i in range(30)]
    monkeypatch.setattr(spelling, "documents", lambda spark, data_dir: documents(rows))
    got = spelling.spelling_job(documents([]).sparkSession, "")
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == by_all_words(corpus_counts(rows, 97))


def test_empty_table(documents):
    assert spelling.spelling_groups(spelling.corpus_words(documents([]))).collect() == []
    assert spelling.spelling_groups(spelling.corpus_words(documents([(1, None), (2, "")]))).collect() == []
