"""Token counts and packed tokens, against the tokenizer libraries on whole texts."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from plinth.llm import packing, token_counts
from plinth.llm.jobs import tokenizer_file

ODD_TEXTS = ["<s> a </s><unk> <0x41> x", "▁▁ a▁b", "  two  spaces \n\n\t tab", "a b c", "<|endoftext|> a<|endoftext|>b", "﻿é é ﬁ İ ẞ",
             "don't it's I'LL 123 4,5", " ", "\n", "\r\n"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    letters = "aeiou tnshrdl \n.,'AÉß日本🙂́▁<>|0123"
    return [*ODD_TEXTS, *("".join(r.choice(letters) for _ in range(r.randrange(300))) for _ in range(150))]


def test_counts(documents, odd_rows, texts):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    ranks = token_counts.read_ranks(tokenizer_file("piece_bpe_32k.model"))
    got = token_counts.count_tokens(documents(rows, ["n_tokens"]), ranks).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(documents([]), ranks).collect() == []


def test_packing_is_an_exact_round_trip(documents, odd_rows, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = {i: t for i, t in odd_rows if i is not None} | {100 + i: t for i, t in enumerate(texts)}
    vocabulary = packing.read_text(tokenizer_file("word_bpe_49k.json"))
    got = packing.pack_documents(documents(rows.items(), ["ids", "start"]), vocabulary, end_id=1).collect()
    pieces = defaultdict(list)
    for p in got:
        pieces[p.doc_id].append(p)
    for i, text in rows.items():
        own = sorted(pieces.pop(i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert all(p.length.bit_count() == 1 and p.length <= 2048 and p.doc_tokens == len(ids) for p in own)
    assert not pieces
    assert len({p.sequence_id for p in got}) == len(got) and {p.offset for p in got} == {0}


def test_repeated_rows_and_empty_table(documents):
    vocabulary = packing.read_text(tokenizer_file("word_bpe_49k.json"))
    got = packing.pack_documents(documents([(1, "a b"), (1, "a b"), (None, None)]), vocabulary, end_id=1).collect()
    assert sorted((str(p.doc_id), p.length) for p in got) == [("1", 1), ("1", 1), ("1", 2), ("1", 2), ("None", 1)]
    assert packing.pack_documents(documents([]), vocabulary, end_id=1).collect() == []


def test_stored_by_length(spark, documents, sentences, tmp_out):
    vocabulary = packing.read_text(tokenizer_file("word_bpe_49k.json"))
    packing.write_by_length(packing.pack_documents(documents([(1, sentences(300, 1)), (2, "a")]), vocabulary, end_id=1), f"{tmp_out}/packed")
    lengths = spark.read.parquet(f"{tmp_out}/packed").selectExpr("length", "length(ids) / 4 as n").collect()
    assert lengths and all(r.length == r.n for r in lengths)
