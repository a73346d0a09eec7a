"""The corpus pipeline on a small made-up corpus: what each stage drops, and that the rest arrives whole."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from plinth.llm.jobs import tokenizer_file


def corpus(sentences):
    """Rows of ``documents`` and what should become of them."""
    clean = [(i, sentences(150, i)) for i in range(40)]
    notice = "\n".join(f"standard notice, part {k}: nothing in this text may be sold or lent" for k in range(4))
    question = " ".join(f"item{k} of the held test" for k in range(12))
    return clean, notice, question, [
        *clean,
        (50, None), (51, ""), (52, "too short"), (53, "buy now " * 80),  # no running text
        (60, sentences(150, 60) + "\n" + notice), (61, sentences(150, 61) + "\n" + notice),  # lines repeated in the second
        (70, clean[5][1].replace("\n", " ")), (71, sentences(150, 71)), (71, sentences(150, 71)),  # a copy with other line breaks, and a repeated row
        (80, sentences(150, 80) + " " + question + " " + sentences(50, 81)),  # holds a benchmark item
        (None, sentences(150, 90)),
    ]


def test_every_stage(spark, documents, sentences, tmp_path):
    clean, notice, question, rows = corpus(sentences)
    documents(rows, ["first_id", "run_id", "removed_lines"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question), (2, None), (3, "short")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.documents(spark, str(tmp_path))
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert sorted(docs.columns) == sorted(columns)
        kept.append(sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()))
    judged, cut, distinct, unleaked = kept
    whole = sorted((-1 if i is None else i, t) for i, t in rows if i not in (50, 51, 52, 53))
    assert judged == whole
    assert cut == [(i, t.removesuffix("\n" + notice) if i == 61 else t) for i, t in whole]
    assert distinct == sorted(set(cut) - {(70, dict(cut)[70])})
    assert unleaked == [(i, t) for i, t in distinct if i != 80]
    assert set(clean) <= set(unleaked)

    packed = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed.setdefault(-1 if r.doc_id is None else r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    encoder = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    want = {i: encoder.encode(t, add_special_tokens=False).ids + [1] for i, t in unleaked}
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in packed.items()} == want


def test_empty_tables(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
