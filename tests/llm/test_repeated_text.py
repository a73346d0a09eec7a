"""Removal of repeated text, against a search over all strings."""

import hashlib
import random

from plinth.llm import repeated_text

DEPTH = repeated_text.DEPTH


def by_all_strings(rows):
    data = [(10**18 if i is None else i, i, (t or "").encode()) for i, t in rows]
    first = {}
    for key, _, text in data:
        for at in range(len(text) - DEPTH + 1):
            piece = text[at : at + DEPTH]
            first[piece] = min(first.get(piece, key), key)
    out = []
    for key, i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - DEPTH + 1):
            if first[text[at : at + DEPTH]] < key:
                gone[at : at + DEPTH] = b"\1" * DEPTH
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for at, g in enumerate(gone) if g and (not at or not gone[at - 1]))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()), key=str)


def test_mixed_passages(documents, monkeypatch):
    monkeypatch.setattr("plinth.llm.rounds.BLOCK_BYTES", 4000)
    r = random.Random(3)
    word = lambda k: "".join(r.choice("abcdé ") for _ in range(k))
    shared = [word(r.choice((30, 49, 50, 51, 70, 120))) for _ in range(12)]
    rows = [(i, "".join(r.choice(shared) if r.random() < 0.6 else word(r.randrange(40)) for _ in range(r.randrange(9)))) for i in range(90)]
    rows += [(200 + i, "ab" * n) for i, n in enumerate((24, 25, 26, 60, 200))] + [(300, "a" * 49), (301, "a" * 50), (302, "a" * 500)]
    assert found(repeated_text.remove_repeated(documents(rows))) == by_all_strings(rows)


def test_odd_rows(documents, odd_rows):
    assert found(repeated_text.remove_repeated(documents(odd_rows, ["block", "bucket", "payload", "kept"]))) == by_all_strings(odd_rows)


def test_empty_table(documents):
    assert repeated_text.remove_repeated(documents([])).collect() == []
