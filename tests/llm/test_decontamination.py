"""Benchmark items found in documents, against a comparison of every item with every document."""

import random

from plinth.llm import decontamination


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_all_pairs(rows, items):
    out = {}
    for i, text in rows:
        have = shingles(text)
        for item, t in items:
            want = shingles(t)
            if want and len(want & have) >= 0.8 * len(want) - 1e-9:
                out[i, item] = max(out.get((i, item), 0), len(want & have))
    return out


def test_items_in_documents(spark, documents, sentences, odd_rows):
    r = random.Random(4)
    items = [(k, sentences(r.choice((5, 6, 9, 20, 40, 90)), 1000 + k)) for k in range(40)] + [(90, None), (91, ""), (92, "too short"), (None, "an item that has no number"), (3, sentences(30, 2000))]
    rows = list(odd_rows)
    for i in range(80):
        words = r.choice(items)[1]
        words = (words or "").split()
        for _ in range(r.randrange(4)):
            if words:
                words[r.randrange(len(words))] = "other"
        rows.append((100 + i, f"{sentences(r.randrange(1, 80), i)} {' '.join(words).upper()}\n{sentences(30, 500 + i)}"))
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id", "'x' as value")
    docs = documents(rows, ["item_id", "value", "w"])
    got = {(x.doc_id, x.item_id): x.shared for x in decontamination.leaked_items(docs, bench).collect()}
    want = by_all_pairs(rows, [x for x in items if x[0] != 3])
    assert {k: v for k, v in got.items() if k[1] != 3} == want and len(want) > 20
    clean = decontamination.keep_clean(docs, bench)
    assert clean.columns == docs.columns
    assert sorted((str(x.doc_id) for x in clean.collect())) == sorted(str(i) for i, _ in rows if i not in {k for k, _ in got})


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    some = documents([(1, "a b c d e f")])
    assert decontamination.leaked_items(some, none).collect() == []
    assert decontamination.leaked_items(documents([]), none).collect() == []
    assert decontamination.keep_clean(some, none).count() == 1
