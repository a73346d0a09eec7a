"""Small corpora for the tests of text operators.  All texts are made up."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns of the given names."""

    def build(rows, extra=()):
        df = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
        return df.repartition(3).selectExpr("*", *(f"'x' as `{name}`" for name in extra))

    return build


@pytest.fixture(scope="session")
def sentences():
    """``sentences(n, seed)``: n words of invented prose, in sentences and lines."""
    vocabulary = ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was"] + [
        a + b + c for a in ("mar", "tel", "no", "bri", "ka", "sol") for b in ("i", "an", "o", "ure") for c in ("da", "n", "lt", "ges", "pro")]

    def text(n, seed):
        r = random.Random(seed)
        words = [r.choice(vocabulary[:10]) if r.random() < 0.45 else r.choice(vocabulary) for _ in range(n)]
        return "".join(w + ("." if i % 11 == 10 else "") + ("\n" if i % 33 == 32 else " ") for i, w in enumerate(words)).strip()

    return text


@pytest.fixture(scope="session")
def odd_rows(sentences):
    """Rows that operators must survive: null and empty texts, white space, a very long text, a very
    long word, repeated rows, one id with two texts, no id."""
    return [(1, sentences(80, 1)), (2, None), (3, ""), (4, " \n\t \r\n"), (5, sentences(60_000, 5)), (6, sentences(80, 1)),
            (6, sentences(80, 1)), (7, sentences(70, 7)), (7, sentences(70, 8)), (None, sentences(80, 1)), (None, None),
            (8, "x" * 100_000), (9, "naïve Übung　 日本語 🙂 é \x00 end"), (10, "one"), (11, "7" * 60_000)]
