"""Pack tokenised documents into training sequences whose lengths are powers of two.

A document of n tokens is cut into full sequences of the maximum length and then into one piece for
every binary digit of the remainder, longest first.  Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding; training batches are drawn from one length at a
time (:func:`write_by_length`).
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents, tokenizer_file

#: Distinct words remembered by a Python worker; the memory is emptied when full, which changes no result.
REMEMBERED_WORDS = 600_000
#: Words are encoded in lines of many, with this word between them; words that hold it go alone.
BETWEEN = "|"


def piece_lengths(n: int, longest: int) -> list[int]:
    """The lengths a document of ``n`` tokens is cut into; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


@lru_cache(maxsize=1)
def worker_memory(tokenizer_json: str) -> tuple:
    """The encoder of a vocabulary, and the ids of the words it has met.  Spark keeps its Python
    workers between tasks, so later tasks on the same worker find both ready."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core; more threads only take memory
    return Tokenizer.from_str(tokenizer_json), {}


def encode_words(encoder, words: list[str]) -> list[bytes]:
    """The ids of each word, as little-endian 32-bit numbers, under a ``tokenizers`` vocabulary
    that treats white space as a word border and drops it."""
    border = encoder.encode(BETWEEN, add_special_tokens=False).ids
    together = [i for i, w in enumerate(words) if BETWEEN not in w] if len(border) == 1 else []
    lines = [together[at : at + 100] for at in range(0, len(together), 100)]
    lines += [[i] for i in sorted(set(range(len(words))) - set(together))]
    texts = [f" {BETWEEN} ".join([words[i] for i in line]) for line in lines]
    out = [b""] * len(words)
    for line, coded in zip(lines, encoder.encode_batch_fast(texts, add_special_tokens=False)):
        ids = np.array(coded.ids, "<u4")
        ends = [*(4 * np.flatnonzero(ids == border[0])).tolist(), 4 * len(ids)] if len(line) > 1 else [4 * len(ids)]
        packed, start = ids.tobytes(), 0
        for i, end in zip(line, ends, strict=True):
            out[i] = packed[start:end]
            start = end + 4
    return out


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document into sequences: ``doc_id, start, length, ids, doc_tokens, sequence_id,
    offset``, with ``ids`` as little-endian 32-bit numbers.

    ``tokenizer_json`` is the text of a vocabulary file that treats white space as a word border
    and drops it, so every distinct word is encoded once per Python worker.  ``end_id`` closes each
    document; a null or empty text gives that one token.  Repeated rows and null ids are packed as
    they come; other columns are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def pack(batches):
        encoder, known = worker_memory(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                texts = [(t or "").encode().split() for t in rows.column(1).to_pylist()]
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                new = list({w for words in texts for w in words if w not in known})
                for at in range(0, len(new), 5_000):
                    part = new[at : at + 5_000]
                    known.update(zip(part, encode_words(encoder, [w.decode() for w in part])))
                out = []
                for doc_id, words in zip(rows.column(0).to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    n, start = len(ids) // 4, 0
                    for length in piece_lengths(n, longest):
                        out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                        start += length
                out.sort(key=lambda piece: -piece[2])  # equal lengths lie together
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Store packed sequences with one folder for each length, to be batched without padding."""
    pieces.write.partitionBy("length").parquet(path)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; a checksum stands for the ids."""
    pieces = pack_documents(documents(spark, data_dir), read_text(tokenizer_file("word_bpe_49k.json")), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
