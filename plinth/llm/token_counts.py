"""Count the tokens of texts under a byte-pair vocabulary, without producing token ids.

Every text is cut where no merge can reach across (before a run of word marks, and around line
breaks).  Each distinct unit is merged once per task with a heap of adjacent pairs over a linked
list of symbols: the pair of lowest rank is merged first, the leftmost among equals.  The count is
the number of initial symbols minus the number of merges; a character outside the vocabulary
counts one token per UTF-8 byte.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents, tokenizer_file

MARK = "▁"
#: Distinct units remembered by a task; the memory is emptied when full, which changes no result.
REMEMBERED_UNITS = 400_000


def read_ranks(model_file: str) -> dict[str, float]:
    """Rank of every piece that merging may form (lower merges first) from a byte-pair
    SentencePiece model with byte fallback and without text normalisation."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    trainer, normal = model.trainer_spec, model.normalizer_spec
    kinds = pb.ModelProto.SentencePiece
    ranks = {p.piece: -p.score for p in model.pieces if p.type == kinds.NORMAL}
    supported = (
        trainer.model_type == pb.TrainerSpec.BPE
        and trainer.byte_fallback
        and normal.add_dummy_prefix
        and normal.escape_whitespaces
        and not normal.remove_extra_whitespaces
        and not normal.precompiled_charsmap
        and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        and not any(MARK in p.lstrip(MARK) or "\n" in p for p in ranks)
    )
    if not supported:
        raise ValueError(f"{model_file} is not a plain byte-pair model with byte fallback")
    return ranks


def merged_count(unit: str, ranks: dict[str, float]) -> int:
    """Number of tokens of one unit."""
    n = len(unit)
    count = n
    for c in unit:
        if c not in ranks:
            count += len(c.encode()) - 1
    if n == 1:
        return count
    piece = list(unit)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        pair = unit[i : i + 2]
        if pair in ranks:
            heap.append((ranks[pair], i, pair))
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if piece[left] is None or right >= n or piece[left] + piece[right] != pair:
            continue  # one of the two has been merged since
        piece[left], piece[right] = pair, None
        count -= 1
        after[left] = follow = after[right]
        if follow < n:
            before[follow] = left
            new = pair + piece[follow]
            if new in ranks:
                heappush(heap, (ranks[new], left, new))
        lead = before[left]
        if lead >= 0:
            new = piece[lead] + pair
            if new in ranks:
                heappush(heap, (ranks[new], lead, new))
    return count


def count_tokens(docs: DataFrame, ranks: dict[str, float], limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows and null ids are returned as
    they come; other columns are not read.
    """

    def count(batches):
        units = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall
        known: dict[str, int] = {}
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                total = 0
                for unit in units(MARK + text.replace(" ", MARK)) if text else ():
                    tokens = known.get(unit)
                    if tokens is None:
                        if len(known) >= REMEMBERED_UNITS:
                            known.clear()
                        tokens = merged_count(unit, ranks)
                        if len(unit) < 100:
                            known[unit] = tokens
                    total += tokens
                n_bytes.append(len(text.encode()))
                n_tokens.append(total)
            yield pa.record_batch([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(documents(spark, data_dir), read_ranks(tokenizer_file("piece_bpe_32k.model")))
