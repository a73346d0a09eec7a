"""The back-off model: base figures by plain counting, probabilities that sum to one, better than single words."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from plinth.llm import language_model


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def held(i):
    return crc32(("" if i is None else str(i)).encode()) % 10 == 0


def by_counting(rows):
    train = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total, distinct = sum(train.values()), len(train)
    out = []
    for i, text in rows:
        ts = tokens(text)
        base = sum(math.log10((train[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in ts)
        out.append((i, held(i), len(ts), sum(train[t] > 0 for t in ts), total, base))
    return out


def key(row):
    return str(row[:5])


def compare(scored, rows):
    got = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored), key=lambda r: (key(r), r[5]))
    want = sorted(by_counting(rows), key=lambda r: (key(r), r[5]))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want], rel=1e-9)


def test_base_figures_and_held_out_gain(documents, sentences, monkeypatch):
    monkeypatch.setattr("plinth.llm.language_model.BLOCK_BYTES", 5000)
    rows = [(i, sentences(60 + i % 50, i % 90).upper() if i % 5 else sentences(90, i)) for i in range(200)]
    scored = language_model.score_texts(documents(rows)).collect()
    compare(scored, rows)
    held_out = [r for r in scored if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in scored)


def by_definition(rows):
    """Probability of a token after another, straight from the definition, and the training vocabulary."""
    texts = [tokens(t) for i, t in rows if not held(i)]
    single = Counter(t for text in texts for t in text)
    pairs = Counter(p for text in texts for p in zip([None, *text], text))  # a text begins after an end

    def discounted(counts):
        rare = np.array([sum(c == r for c in counts.values()) for r in range(1, language_model.RARE + 2)])
        share = language_model.discounts(rare)
        return {k: float(language_model.reduced(np.array([c]), share)[0]) for k, c in counts.items()}

    total = sum(single.values())
    alone = {t: c / total for t, c in discounted(single).items()}
    unseen = 1 - sum(alone.values())
    after = {}
    for (a, b), c in discounted(pairs).items():
        after.setdefault(a, {})[b] = c / single[a]

    def probability(a, b):
        seen = after.get(a, {})
        if b in seen:
            return seen[b]
        weight = (1 - sum(seen.values())) / (1 - sum(alone[t] for t in seen)) if seen else 1
        return weight * alone.get(b, unseen)

    return probability, single


def test_probabilities_by_definition_sum_to_one(documents, sentences, monkeypatch):
    monkeypatch.setattr("plinth.llm.language_model.BLOCK_BYTES", 3000)
    rows = [(i, sentences(50, i)) for i in range(150)] + [(500, "the unseenword of"), (501, "")]
    probability, single = by_definition(rows)
    for context in [*list(single)[:20], "unseenword"]:
        assert sum(probability(context, t) for t in single) + probability(context, "another unseen") == pytest.approx(1)
    want = {i: sum(math.log10(probability(a, b)) for a, b in zip([None, *tokens(t)], tokens(t))) for i, t in rows}
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(rows)).collect()}
    assert got == pytest.approx(want, rel=1e-4)


def test_very_frequent_word_leaves_something_for_unseen_pairs(documents, sentences):
    held_out = next(i for i in range(1000, 10**4) if held(i))
    rows = [(i, "hot next " * 40_000) for i in range(40)] + [(100 + i, sentences(50, i)) for i in range(50)] + [(held_out, "hot the")]
    probability, _ = by_definition(rows)
    want = sum(math.log10(probability(a, b)) for a, b in [(None, "hot"), ("hot", "the"), ("the", None)])
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(rows)).collect()}
    assert got[held_out] == pytest.approx(want, rel=1e-6)


def test_odd_rows(documents, odd_rows):
    compare(language_model.score_texts(documents(odd_rows, ["block", "score", "payload"])).collect(), odd_rows)


def test_no_training_text_and_empty_table(documents):
    only = next(i for i in range(10**4) if held(i))
    row = language_model.score_texts(documents([(only, "a b")])).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)
    assert language_model.score_texts(documents([])).collect() == []
