"""Personal data: confirmed spans against Python's patterns, added spans, and redaction.

All addresses and numbers here are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from plinth.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def check_digit_fits(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": lambda: True, "ip": lambda: all(int(p[-400:]) <= 255 for p in found.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and check_digit_fits(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def by_patterns(text):
    return [(k, m.start(), m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0])]


def with_check_digit(digits):
    return next(digits + str(d) for d in range(10) if check_digit_fits(digits + str(d)))


def test_confirmed_spans(documents, odd_rows):
    r = random.Random(9)
    parts = ["a.b@c-d.org", "@", "x@y", "1.2.3.4", "300.1.1.1", ".5", "0255.1.1.1", " ", "-", "+49 (30) 1234-567", "+1", "7", "é", "🙂", "_z@q.de",
             with_check_digit("4" + "12345678901234"), "4111 1111 1111 1111", "(", "word ", "\n", "12 34", "+"]
    rows = odd_rows + [(100 + i, "".join(r.choice(parts) for _ in range(r.randrange(40)))) for i in range(200)]
    rows.append((999, " 1.2.3.4 a@b.cd" * 3000))
    got = personal_data.find_personal_data(documents(rows, ["confirmed", "candidates", "text_hash"])).collect()
    assert sorted(((x.doc_id, [tuple(s) for s in x.confirmed]) for x in got), key=str) == sorted(((i, by_patterns(t)) for i, t in rows), key=str)
    assert all({tuple(s) for s in x.confirmed} <= {tuple(s) for s in x.spans} for x in got)


def test_other_formats_are_found_and_lookalikes_left(documents, sentences):
    plain = [(i, f"{sentences(30, i)} mail person{i}@example{i % 7}.org or call +49 30 5{i:04d}{i % 90 + 10} {sentences(20, i)}") for i in range(200)]
    hidden = [(1000 + i, f"{sentences(20, i)} bob{i} (at) example (dot) org or call 030 555 {i:04d} 12 {sentences(9, i)}") for i in range(100)]
    alike = [(2000 + i, f"{sentences(40, i)} in 2019, 2020, 2021 some {i + 1},234,567,890 people paid 3.14159265{i:03d} {sentences(40, i)}") for i in range(100)]
    prose = [(3000 + i, sentences(100, i)) for i in range(60)]
    docs = documents(plain + hidden + alike + prose)
    texts = dict(plain + hidden)
    found = {x.doc_id: [(personal_data.KINDS[s.kind_no], s.begin, s.end) for s in x.spans] for x in personal_data.find_personal_data(docs).collect()}
    assert all([k for k, _, _ in found[i]] == ["email", "phone"] for i, _ in plain)
    written = {i: [(k, texts[i][b:e]) for k, b, e in found[i]] for i, _ in hidden}
    assert sum(("email", f"bob{i - 1000} (at) example (dot) org") in written[i] for i in written) >= 90
    assert sum(("phone", f"030 555 {i - 1000:04d} 12") in written[i] for i in written) >= 90
    assert not any(found[i] for i, _ in alike + prose)


def test_redaction_and_empty_table(documents):
    docs = documents([(1, "écrivez à jo@example.org ou +49 30 1234567."), (2, None)])
    found = personal_data.find_personal_data(docs).select("doc_id", "spans").join(docs, "doc_id")
    got = {x.doc_id: x.clean for x in found.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert got == {1: "écrivez à [email] ou [phone].", 2: None}
    assert personal_data.find_personal_data(documents([])).collect() == []
