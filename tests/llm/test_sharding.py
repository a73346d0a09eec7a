"""Sharding by a k-d tree: balance, whole groups of copies, gapless slots, texts that survive the round trip."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plinth.llm import sharding


def shards_of(docs, **options):
    rows, tree = sharding.shard_places(docs, **options)
    return [(r.doc_id, r.place.bytes, r.shard) for r in rows.collect()], tree


@pytest.mark.parametrize("shards", [1, 2, 5, 8])
def test_bytes_are_balanced_and_copies_stay_together(documents, sentences, shards):
    rows = [(i, sentences(20 + i % 90, i // 3)[: 100 + i % 3]) for i in range(3000)]
    got, tree = shards_of(documents(rows, ["place", "shard"]), shards=shards)
    assert Counter(i for i, _, _ in got) == Counter(i for i, _ in rows)
    total, loads, homes = sum(b for _, b, _ in got), Counter(), defaultdict(set)
    text = dict(rows)
    for i, size, shard in got:
        loads[shard] += size
        homes[text[i]].add(shard)
    assert sorted(loads) == list(range(shards)) and tree.shards == shards
    assert max(abs(b - total / shards) for b in loads.values()) < 0.02 * total / shards
    assert all(len(s) == 1 for s in homes.values())


def test_a_text_that_a_third_repeat_fills_several_shards(documents, sentences):
    rows = [(i, sentences(60, 0) if i % 3 == 0 else sentences(60, i)) for i in range(6000)]
    got, _ = shards_of(documents(rows), shards=8)
    loads, total = Counter(), sum(b for _, b, _ in got)
    for _, size, shard in got:
        loads[shard] += size
    assert max(abs(b - total / 8) for b in loads.values()) < 0.02 * total / 8
    assert len({shard for i, _, shard in got if i % 3 == 0}) < 6


def test_cuts_follow_metadata(documents, sentences):
    docs = documents([(i, sentences(50, i)) for i in range(2000)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "de").otherwise("en"))
    rows, _ = sharding.shard_places(docs, shards=8)
    by_shard = defaultdict(Counter)
    for i, shard in rows.select("doc_id", "shard").collect():
        by_shard[shard][i % 2] += 1
    assert sum(min(c[0], c[1]) for c in by_shard.values()) < 40  # all but what lies beside one cut


def test_target_bytes_set_the_number_of_shards(documents, sentences):
    docs = documents([(i, sentences(50, i)) for i in range(500)])
    total = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    _, tree = shards_of(docs, target_bytes=total // 6)
    assert tree.shards == 7


def test_slots_are_gapless_whatever_the_lots(documents, sentences):
    rows, _ = sharding.shard_places(documents([(i, sentences(9, i)) for i in range(1000)]), shards=3)
    slots = defaultdict(list)
    for r in sharding.with_slots(rows, per_lot=70).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 1000


def test_written_shards_hold_every_row_with_all_columns(spark, documents, odd_rows, tmp_out):
    docs = documents(odd_rows, ["place", "bytes", "slot"]).withColumn("n_chars", F.when(F.col("doc_id") != 7, F.col("n_chars")))
    sharding.write_shards(docs, f"{tmp_out}/shards", shards=4, dimensions=("n_chars", "lang", "source"))
    back = spark.read.parquet(f"{tmp_out}/shards")
    key = lambda df: Counter(map(tuple, df.select(docs.columns).collect()))
    assert key(back) == key(docs)


def test_job_columns_on_odd_rows(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(sharding, "documents", lambda spark, data_dir: documents(odd_rows))
    got = sharding.sharding_job(documents([]).sparkSession, "")
    assert [f"{n} {t}" for n, t in got.dtypes] == ["doc_id bigint", "size bigint", "text_crc32 bigint", "law string", "shard int", "slot bigint", "grown_shard int"]
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in odd_rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got.collect()) == want


def test_empty_table(documents):
    assert shards_of(documents([]), shards=8)[0] == []
