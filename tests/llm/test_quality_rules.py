"""Quality measures by plain counting, and the verdict on text unlike its language."""

import random
import re
from collections import Counter

from plinth.llm import quality_rules


def by_counting(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_measures(documents, odd_rows):
    r = random.Random(2)
    pool = ["a", "b", "ü#", "c\n", "\n", "d\r\n", "a b", "\t", "e$ ", "", "$$"]
    rows = odd_rows + [(100 + i, " ".join(r.choice(pool) for _ in range(r.randrange(150)))) for i in range(60)]
    got = quality_rules.judge(documents(rows, ["common", "classes", "n_words"])).collect()
    assert sorted(((x.doc_id, *x[1:6], x.base_failed) for x in got), key=str) == sorted(((i, *by_counting(t)) for i, t in rows), key=str)
    assert not any(x.kept for x in got if x.base_failed)


def test_prose_stays_and_other_text_goes(spark, sentences):
    r = random.Random(5)
    rows = [(i, sentences(200, i), "en") for i in range(60)] + [(i, sentences(200, i), None) for i in range(60, 70)]
    rows.append((100, " ".join("".join(r.choice("0123456789#$%&") for _ in range(6)) for _ in range(200)), "en"))  # symbols
    rows.append((101, " ".join("".join(r.choice("bcdfgh") for _ in range(6)) for _ in range(200)), "en"))  # no common words
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as gone_id")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == set(range(70))


def test_prose_stays_where_a_third_of_the_bytes_is_junk(spark, sentences):
    prose = [(i, sentences(200, i), "en") for i in range(60)]
    capitals = [(100 + i, sentences(200, 100 + i).upper(), "en") for i in range(20)]  # made-up junk
    copies = [(200 + i, capitals[0][1], "en") for i in range(10)]
    prose += [(300 + i, sentences(200, i), "de") for i in range(5)]
    long = [(400, sentences(20_000, 400).upper(), "de")]
    kept = quality_rules.keep_good(spark.createDataFrame(prose + capitals + copies + long, "doc_id long, text string, lang string"))
    assert {x.doc_id for x in kept.collect()} == {i for i, _, _ in prose}


def test_empty_table(documents):
    assert quality_rules.judge(documents([])).collect() == []
    assert quality_rules.keep_good(documents([])).collect() == []
