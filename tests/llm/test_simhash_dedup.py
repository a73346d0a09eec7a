"""SimHash near-duplicates, against fingerprints by definition and a comparison of all pairs."""

import random
import re
from functools import reduce

import pytest
import xxhash

from plinth.llm import simhash_dedup
from plinth.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    """Smallest reachable node of each, by comparing all pairs."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(nodes)
    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if linked(a, b):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {n: top(n) for n in nodes}


def by_all_pairs(rows):
    fps = {i: fingerprint(t) for i, t in rows}
    component = roots(fps, lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    return {(i, f"{fps[i]:016x}", component[i]) for i in fps}


def test_documents(documents, sentences):
    r = random.Random(1)
    rows = []
    for i in range(60):
        words = sentences(200, i % 20).split(" ")
        for _ in range(i // 20):
            words[r.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words).title() if i % 2 else " ".join(words)))
    rows += [(100, None), (101, ""), (102, "two words"), (103, "Two\tWORDS "), (104, "x" * 100_000)]
    got = simhash_dedup.near_duplicates(documents(rows, ["fp", "root", "component_id"])).collect()
    assert {tuple(r) for r in got} == by_all_pairs(rows) and len(got) == len(rows)


@pytest.mark.parametrize("group", [1, 60])
def test_links_connect_all_within_four_bits(spark, group):
    r = random.Random(group)
    fps = set()
    for _ in range(240 // group):
        base = r.getrandbits(64)
        for _ in range(group + 3):  # chains of steps up to six bits
            base = reduce(lambda x, b: x ^ (1 << b), r.sample(range(64), r.randrange(1, 7)), base)
            fps.add(base)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(signed(x),) for x in fps], "fp long").repartition(3))
    got = {row.vertex: row.root for row in connected_components(links).collect()}
    want = roots({signed(x) for x in fps}, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4)
    assert {n: got.get(n, n) for n in want} == want


def test_one_document_of_each_group_stays(documents, odd_rows):
    kept = simhash_dedup.keep_first(documents(odd_rows, ["fp", "component_id", "root", "first_id", "First_Hash"]))
    assert kept.columns == documents([], ["fp", "component_id", "root", "first_id", "First_Hash"]).columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    groups = {}
    for i, t in odd_rows:
        groups.setdefault(fingerprint(t), []).append((i is None, i or 0, t or ""))
    assert len(got) == len(groups)  # no two of these fingerprints are within four bits
    assert {fingerprint(t): i for i, t in got} == {fp: min(g)[1] for fp, g in groups.items()}


def test_empty_table(documents):
    assert simhash_dedup.near_duplicates(documents([])).collect() == []
    assert simhash_dedup.keep_first(documents([])).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(1, 80)] + [(5000, 5001), (5001, 5002), (5002, 5000), (7, 7), (None, 3)]
    got = {r.vertex: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(80)} | {5000: 5000, 5001: 5000, 5002: 5000}
