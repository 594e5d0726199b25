"""Find personal data by fixed patterns and by contexts learned from them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They then serve as seeds: the words that stand before them are
patterns, and other identifier-like strings that follow the same words are
instances. A few passes over this graph of patterns and instances score both;
patterns whose instances are mostly known or trusted find the identifiers that
no fixed form describes. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import broadcast_if_small, let, stored

# Java patterns. The look-behinds only skip places where no leftmost match can
# begin, and possessive repeats only avoid retries, so long runs stay linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A run of visible characters with a digit, and the word before it.
TOKEN = r"(?:(?<![^\x20\x09-\x0D])|\G)[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "identifier")

# An identifier has this many letters and digits at least.
MIN_IDENTIFIER = 8
MIN_PATTERN_VALUES = 3
MIN_PATTERN_SCORE = 0.5
PASSES = 3
SPANS = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """All matches as (start, end, value), in code points with an exclusive end."""
    empty = F.array().cast(SPANS)

    def place(values: Column, between: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(values, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), begin, step, lambda a: a["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, let(F.split(text, pattern, -1), lambda between: place(values, between))).otherwise(empty))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def weight(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + weight(i))
    return total % 10 == 0


def formed_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that has a fixed form; matches that fail the kind's check are dropped."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    has = lambda mark, spans: F.when(text.contains(mark), spans).otherwise(F.array().cast(SPANS))
    numbers = lambda pattern: F.when(text.rlike("[0-9]"), find_spans(text, pattern)).otherwise(F.array().cast(SPANS))
    return {
        "email": has("@", find_spans(text, EMAIL)),
        "ip": F.filter(numbers(IP), lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": F.filter(numbers(CARD), lambda s: F.when(
            F.length(digits(s)).between(16, 19), passes_luhn(digits(s))).otherwise(False)),
        "phone": F.filter(has("+", find_spans(text, PHONE)), lambda s: F.length(digits(s)).between(8, 15)),
    }


def _candidates(text: Column, formed: Column) -> Column:
    """Identifier-like tokens with the word and the name part before them; ``seed`` if a formed span lies there."""
    def describe(s: Column) -> Column:
        name = F.regexp_extract(s["value"], r"^(.*[=:\"'(<\[])[^=:\"'(<\[]*[0-9A-Za-z]", 1)
        value = F.regexp_replace(F.substr(s["value"], F.length(name) + 1), r"[^0-9A-Za-z]+$", "")
        start = s["start"] + F.length(name)
        before = F.substr(text, F.greatest(s["start"] - 40, F.lit(0)) + 1, F.least(s["start"], F.lit(40)))
        return F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), F.xxhash64(value).alias("value"),
            F.array(F.concat(F.lit("word "), F.lower(F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))),
                    F.concat(F.lit("name "), F.lower(name))).alias("patterns"),
            F.exists(formed, lambda f: (f["start"] < s["end"]) & (f["end"] > s["start"])).alias("seed"),
            F.length(F.regexp_replace(value, "[^0-9A-Za-z]", "")).alias("size"))

    found = F.when(text.rlike("[0-9]"), find_spans(text, TOKEN)).otherwise(F.array().cast(SPANS))
    return F.filter(F.transform(found, describe), lambda c: c["seed"] | (c["size"] >= MIN_IDENTIFIER))


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Score (pattern, value, seed) rows in a few passes and return the trusted patterns.

    A pattern scores the mean trust in its distinct values, with one doubtful
    value added; a value is trusted if it is a seed, or as far as any of its
    patterns speak for it.
    """
    edges = stored(candidates.where("pattern <> 'name '").groupBy("pattern", "value").agg(
        F.max(F.col("seed").cast("double")).alias("trust")))
    for left in reversed(range(PASSES)):
        patterns = edges.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("score"), F.count("*").alias("n"))
        if not left:
            return patterns.where((F.col("n") >= MIN_PATTERN_VALUES) & (F.col("score") >= MIN_PATTERN_SCORE)).select("pattern")
        scored = edges.join(broadcast_if_small(patterns), "pattern")
        doubt = F.sum(F.log(1 - F.least(F.when(F.col("n") >= MIN_PATTERN_VALUES, F.col("score")).otherwise(0.0), F.lit(0.99))))
        values = scored.groupBy("value").agg(F.greatest(F.max("trust"), 1 - F.exp(doubt)).alias("trust"))
        edges = stored(edges.drop("trust").join(broadcast_if_small(values), "value"))


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, email, ip, card, phone, identifier): the spans of each kind in every document.

    Spans are (start, end) in code points. ``identifier`` holds what trusted
    contexts found outside the other kinds. ``key`` is a hash of id and text,
    by which spans can be joined back; equal rows have equal spans. A null
    text is empty and has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    formed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text")).select(
        "id", "key", "text", *[spans.alias(kind) for kind, spans in formed_spans(F.col("text")).items()])
    plain = lambda kind: F.transform(kind, lambda s: F.struct(s["start"], s["end"])).alias(kind)
    found = stored(formed.select("id", "key", *map(plain, KINDS[:4]), _candidates(
        F.col("text"), F.concat(*KINDS[:4])).alias("candidates")))
    candidates = found.select("key", F.explode("candidates").alias("c")).select(
        "key", "c.*").withColumn("pattern", F.explode("patterns"))
    trusted = broadcast_if_small(trusted_patterns(candidates.select("pattern", "value", "seed")))
    discovered = candidates.where("NOT seed").join(trusted, "pattern", "left_semi").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("identifier"))
    return found.drop("candidates").join(broadcast_if_small(discovered), "key", "left").withColumn(
        "identifier", F.coalesce("identifier", F.array().cast("array<struct<start:int,end:int>>")))


def private_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each kind, a digest of the formed spans, and all spans as text."""
    found = find_private_data(docs)
    named = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    listed = lambda kinds: F.array_join(F.concat(*map(named, kinds)), ",")
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(KINDS[:4]), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
        F.size("identifier").cast("long").alias("n_identifier"))


def redact_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    named = lambda kind: F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    spans = find_private_data(docs, id_col, text_col).select(
        "key", F.array_sort(F.concat(*map(named, KINDS))).alias("spans")).where(
        F.size("spans") > 0).dropDuplicates(["key"])
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        kept = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, F.concat(
            acc["done"], F.array(kept, F.concat(F.lit("<"), s["kind"], F.lit(">"))))).otherwise(acc["done"]).alias("done"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("done"))
    redacted = F.aggregate("spans", begin, step, lambda a: F.concat(F.array_join(a["done"], ""), F.substr(text, a["at"] + 1)))
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.xxhash64(
        F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    joined = packed.join(broadcast_if_small(spans), "key", "left")
    return joined.select(*[F.when(F.col("spans").isNotNull(), redacted).otherwise(text).alias(c) if c == text_col
                           else F.col("row")[c].alias(c) for c in docs.columns])
