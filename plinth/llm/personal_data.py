"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

**Confirmed spans** match a strict pattern and pass its check (number ranges, check digit, digit
count).  They are always reported.

**Further spans** come from a learned judgement.  Generators propose every stretch that could be
personal data, often as several kinds at once.  Boosted trees score each candidate by its format and
context.  They learn from the corpus itself: each confirmed span gives a positive example, written in
another format (``jo (at) site (dot) org``, a phone number without ``+``, a card number with dots), and
a negative one, a look-alike made of the same characters in the same place (a price, a list of years,
a wrong check digit).  Unconfirmed numbers with no word such as "phone" before them are negative, too;
those with one are left for the trees to judge.  For each kind the lowest threshold that keeps the
wanted precision on all examples that did not train the trees selects what is added; where no
threshold does, and for kinds without any confirmed span, nothing is added.

Everything runs as DataFrame expressions and MLlib stages; no Python code touches the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.jobs import documents
from plinth.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns.  A match may only begin where a run of its characters begins or where the last
#: match ended: other places cannot start a match, and trying them is slow in very long words.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Texts without a match of these cannot hold a match of the strict pattern.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: What the generators propose: addresses with a written-out or spaced "at", and runs of digits.
MAIL_LIKE = (r"(?:\G|(?<![\w.%+-]))[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]++"
             r"(?:(?:\.| \. | ?\(dot\) ?| ?\[dot\] ?)[\w-]++)++")
NUMBER_LIKE = r"\+?\(?[0-9](?:[ ().,/-]{0,2}[0-9])++"
FEATURES = ("kind_no", "n_chars", "n_digits", "n_letters", "n_marks", "n_groups", "longest_group", "n_years", "n_commas",
            "one_point", "fits", "handle", "ends_in_digit", "after_word", "before_word", "own_word")
#: Words that announce each kind.
OWN_WORDS = {"email": r"(?i)\b(?:e-?mail|mail|contact|write)\b", "ip": r"(?i)\b(?:ip|address|host|server)\b",
             "card": r"(?i)\b(?:card|visa|mastercard|amex)\b", "phone": r"(?i)\b(?:tel|telephone|phone|call|fax|mobile)\b"}
#: Examples of each kind and label that train the trees, about; all others calibrate them.
TRAINING_ROWS = 2_500
#: Positions are summed in runs of this many, so texts with very many matches stay linear.
RUN = 256


def _running_starts(lengths: Column) -> Column:
    """For an array of lengths: the sum of all before each element."""
    empty = F.array().cast("array<long>")

    def scan(values: Column, begin: Column, size) -> Column:
        return F.aggregate(values, F.struct(begin.alias("at"), empty.alias("starts")), lambda s, v: F.struct(
            (s.at + size(v)).alias("at"), F.array_append(s.starts, s.at).alias("starts"))).starts

    total = lambda run: F.aggregate(run, F.lit(0).cast("long"), lambda s, v: s + v)
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / RUN).cast("int")),
                       lambda g: F.slice(lengths, g * RUN + 1, F.lit(RUN)))
    return F.flatten(F.zip_with(runs, scan(runs, F.lit(0).cast("long"), total), lambda run, begin: scan(run, begin, lambda v: v)))


def matches(text: Column, pattern: str, hint: str) -> Column:
    """Leftmost matches that do not overlap: array of ``begin, end, found`` (code points, end exclusive)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    both = F.zip_with(gaps, found, lambda gap, hit: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(hit).cast("long").alias("size"), hit.alias("found")))
    starts = _running_starts(F.transform(both, lambda x: x.gap + x.size))
    spans = F.zip_with(starts, both, lambda at, x: F.struct(
        (at + x.gap).alias("begin"), (at + x.gap + x.size).alias("end"), x.found.alias("found")))
    none = F.array().cast("array<struct<begin:long,end:long,found:string>>")
    return F.when(text.rlike(hint) & (F.size(found) > 0), spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _check_digit_fits(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    n = F.length(_digits(found))
    if kind == "phone":
        return n.between(9, 15)
    return F.when(n.between(13, 19), _check_digit_fits(_digits(found))).otherwise(False)


def _confirmed(text: Column, kind: str) -> Column:
    passing = F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda x: _passes(kind, x.found))
    return F.transform(passing, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind_no"), x.begin.alias("begin"), x.end.alias("end")))


def _candidates(text: Column) -> Column:
    """Proposed spans with what stands around them."""
    def proposal(kind: str, x: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), x.begin.alias("begin"), x.end.alias("end"), x.found.alias("found"),
                        F.substring(text, F.greatest(x.begin - 24, F.lit(0)).cast("int") + 1, F.least(x.begin, F.lit(24)).cast("int")).alias("before"),
                        F.substring(text, x.end.cast("int") + 1, F.lit(1)).alias("after"))

    mails = F.transform(matches(text, MAIL_LIKE, r"@|[(\[]at[)\]]"), lambda x: proposal("email", x))
    numbers = F.filter(matches(text, NUMBER_LIKE, r"[0-9][ ().,/-]{0,2}[0-9]"), lambda x: F.length(x.found) >= 7)
    size = lambda x: F.length(_digits(x.found))
    as_kind = lambda kind, fits: F.transform(F.filter(numbers, fits), lambda x: proposal(kind, x))
    return F.concat(mails,
                    as_kind("ip", lambda x: x.found.rlike(r"^[0-9]+(?:[.,][0-9]+){3}$")),
                    as_kind("card", lambda x: size(x).between(13, 19)),
                    as_kind("phone", lambda x: size(x).between(9, 15)))


def _with_features(candidates: DataFrame) -> DataFrame:
    c, n = F.col, lambda pattern: F.length(F.regexp_replace("found", pattern, ""))
    groups = F.filter(F.split("found", "[^0-9]+"), lambda g: F.length(g) > 0)
    by_kind = lambda value: F.coalesce(*(F.when(c("kind") == k, value(k)) for k in KINDS))
    return candidates.withColumns({
        "kind_no": by_kind(lambda k: F.lit(KINDS.index(k))),
        "n_chars": F.length("found"), "n_digits": n("[^0-9]"), "n_letters": n(r"[^\p{L}]"), "n_marks": n(r"[\p{L}0-9]"),
        "n_groups": F.size(groups), "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        "n_years": F.size(F.filter(groups, lambda g: g.rlike("^(?:19|20)[0-9]{2}$"))), "n_commas": n("[^,]"),
        "one_point": c("found").rlike(r"^[0-9]+[.,][0-9]+$").cast("int"),
        "fits": F.when(c("kind") == "card", _passes("card", c("found"))).otherwise(False).cast("int"),
        "handle": c("found").rlike(r"\w @\w").cast("int"), "ends_in_digit": c("found").rlike("[0-9]$").cast("int"),
        "after_word": c("after").rlike(r"\w").cast("int"), "before_word": c("before").rlike(r"\w$").cast("int"),
        "own_word": by_kind(lambda k: c("before").rlike(OWN_WORDS[k])).cast("int")})


def _rewritten(kind: Column, found: Column, form: Column) -> tuple[Column, Column]:
    """A confirmed span in another format, and a look-alike that is no personal data; the number ``form`` chooses among the formats."""
    def pick(*forms: Column) -> Column:
        return F.element_at(F.array(*forms), form % len(forms) + 1)

    address = F.regexp_extract(found, PATTERNS["email"], 0)
    name, site, digits = F.substring_index(address, "@", 1), F.substring_index(address, "@", -1), _digits(found)
    dots = lambda text: F.regexp_replace(site, r"\.", text)
    cut = lambda text, size, mark: F.regexp_replace(text, f"(?<=[0-9])(?=(?:[0-9]{{{size}}})+$)", mark)
    last = F.translate(F.right(digits, F.lit(1)), "0123456789", "1234567890")
    wrong = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), last)
    real = F.when(kind == "email", pick(F.concat(name, F.lit(" (at) "), dots(" (dot) ")), F.concat(name, F.lit("[at]"), dots("[dot]")),
                                        F.concat(name, F.lit(" (at) "), site)))
    real = real.when(kind == "card", pick(cut(digits, 4, "."), cut(digits, 4, "/"), cut(digits, 4, "  ")))
    local = F.regexp_replace(found, r"^\+[0-9]{1,2}[ .-]*", "0")
    real = real.when(kind == "phone", pick(F.regexp_replace(found, r"^\+", ""), local, F.regexp_replace(found, r"^\+", "00"),
                                           cut(_digits(local), 2, " "), cut(_digits(local), 3, " "), cut(_digits(local), 4, " ")))
    fake = F.when(kind == "email", pick(F.concat(name, F.lit(" @ 12.50")), F.concat(name, F.lit(" @"), site), F.concat(name, F.lit(" (at) 10.30"))))
    fake = fake.when(kind == "card", pick(cut(wrong, 4, "."), cut(wrong, 4, "/"), cut(wrong, 4, "  ")))
    years = F.regexp_replace(F.substring(digits, 1, 6), "([0-9]{2})(?=[0-9])", "20$1, ")
    fake = fake.when(kind == "phone", pick(cut(digits, 3, ","), F.regexp_replace(years, "([0-9]{2})$", "20$1"),
                                           F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 20))))
    return real, fake


def _examples(candidates: DataFrame) -> DataFrame:
    """Labelled candidates: two made from each confirmed span, and what is surely no personal data."""
    c = F.col
    real, fake = _rewritten(c("kind"), c("found"), F.pmod(F.xxhash64("found"), F.lit(60)).cast("int"))
    made = candidates.where("confirmed").withColumn("made", F.explode(F.array(
        F.struct(real.alias("found"), F.lit(1.0).alias("label")), F.struct(fake.alias("found"), F.lit(0.0).alias("label")))))
    made = made.withColumns({"found": c("made.found"), "label": c("made.label")}).drop("made").where("found is not null")
    unnamed = F.coalesce(*(F.when(c("kind") == k, ~c("before").rlike(OWN_WORDS[k])) for k in KINDS))
    plain = candidates.where(~c("confirmed") & ~c("overlaps") & (c("kind") != "email") & unnamed).withColumn("label", F.lit(0.0))
    return made.unionByName(plain)


def _accepted(candidates: DataFrame, precision: float) -> DataFrame | None:
    """The unconfirmed candidates that trained trees accept; None if there is nothing to learn from."""
    examples = _examples(candidates)
    sizes = examples.groupBy("kind", "label").count().collect()  # at most two for each kind
    if len({r.label for r in sizes}) < 2:
        return None
    every = F.coalesce(*(F.when((F.col("kind") == r.kind) & (F.col("label") == r.label), max(2, -(-r["count"] // TRAINING_ROWS))) for r in sizes))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vectors.transform(_with_features(examples)).select(
        "kind", "label", "features", (F.pmod(F.xxhash64("text_hash", "begin", "kind"), every) == 0).alias("trains"))
    train = examples.where("trains").coalesce(2)
    if train.agg(F.countDistinct("label")).first()[0] < 2:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7, maxBins=32).fit(train)
    in_bins = lambda rows: trees.transform(rows).withColumn("bin", F.floor(vector_to_array("probability")[1] * 100).cast("int"))
    bins = in_bins(examples.where("not trains")).groupBy("kind", "bin").agg(F.sum("label").alias("hits"), F.count("*").alias("n")).collect()
    accept = F.lit(False)
    for kind in KINDS:  # at most 101 bins for each kind
        hits = total = 0
        threshold = None
        for row in sorted((r for r in bins if r.kind == kind), key=lambda r: -r.bin):
            hits, total = hits + row.hits, total + row.n
            if hits < precision * total:
                break
            threshold = row.bin
        if threshold is not None:
            accept = accept | ((F.col("kind") == kind) & (F.col("bin") >= threshold))
    judged = in_bins(vectors.transform(_with_features(candidates.where("not confirmed and not overlaps")))).where(accept)
    # A stretch proposed as several kinds becomes the likeliest one.
    return judged.groupBy("doc_id", "text_hash", "begin", "end").agg(F.max_by("kind_no", F.struct("bin", "kind_no")).alias("kind_no"))


def find_personal_data(docs: DataFrame, precision: float = 0.99) -> DataFrame:
    """Spans of personal data for every row of ``docs``: ``doc_id``, ``confirmed`` and ``spans``.

    Both are arrays of ``kind_no, begin, end`` in that order (kinds as in ``KINDS``; code points,
    end exclusive); ``spans`` holds the confirmed and the added ones.  A null text has none.  Rows
    with equal doc_id and text get equal spans, and null ids are returned as they come.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_confirmed(text, kind) for kind in KINDS))
    scanned = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), found.alias("confirmed"),
                          _candidates(text).alias("candidates")).checkpoint()
    meets = lambda c: lambda s: (s.begin < c.end) & (s.end > c.begin)
    c = F.col("c")
    single = scanned.where(F.size("candidates") > 0).dropDuplicates(["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", F.col("confirmed").alias("known"), F.explode("candidates").alias("c")).select(
        "doc_id", "text_hash", "c.*", F.exists("known", meets(c)).alias("overlaps"),
        F.exists("known", lambda s: meets(c)(s) & (F.element_at(F.array(*map(F.lit, KINDS)), s.kind_no + 1) == c.kind)).alias("confirmed"))
    more = _accepted(_with_features(single), precision)
    if more is None:
        return scanned.select("doc_id", "confirmed", F.col("confirmed").alias("spans"))
    added = more.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(
        F.col("kind_no").cast("int").alias("kind_no"), "begin", "end")).alias("added")).withColumnsRenamed({"doc_id": "added_id", "text_hash": "added_hash"})
    joined = scanned.select("doc_id", "text_hash", "confirmed").join(
        added, F.col("doc_id").eqNullSafe(F.col("added_id")) & (F.col("text_hash") == F.col("added_hash")), "left")
    return joined.select("doc_id", "confirmed", F.when(F.col("added").isNull(), F.col("confirmed")).otherwise(
        F.array_sort(F.concat("confirmed", "added"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[email]``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    name = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    cut = lambda s, x: F.when(x.begin < s.at, s).otherwise(F.struct(
        F.concat(s.done, F.substring(text, s.at.cast("int") + 1, (x.begin - s.at).cast("int")), F.element_at(name, x.kind_no + 1)).alias("done"),
        x.end.alias("at")))
    by_place = F.array_sort(spans, lambda a, b: (a.begin - b.begin).cast("int"))
    return F.aggregate(by_place, start, cut, lambda s: F.concat(s.done, F.substring(text, s.at.cast("int") + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:begin:end`` joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s.kind_no + 1), s.begin, s.end)), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: confirmed spans counted by kind, and the list of all spans."""
    found = find_personal_data(documents(spark, data_dir))

    def count(i: int) -> Column:
        return F.size(F.filter("confirmed", lambda s: s.kind_no == i)).cast("long")

    return found.select("doc_id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(span_list(F.col("confirmed")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
