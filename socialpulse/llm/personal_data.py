"""Personal data: pattern matches, and identifiers found by the words around them.

Emails, IP addresses, card numbers and phone numbers in their usual forms are the seeds.
Each seed gives several lexical patterns: the word before it, the two words before it, the
label that starts its line ("Phone:") and the two words after it.  Patterns and values
form a graph: a pattern is trusted for a kind as far as trusted values of that kind,
rather than others, follow it, and an unseen value as far as its patterns are.  Once no
further pattern gains trust, the trusted ones mark number and address shapes that no seed
form covers.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents, written
from socialpulse.llm.spans import (count_kind, found_spans, joined, listed, masked, ordered, outside)

KINDS = ("email", "ip", "card", "phone")
TRUST = 0.8
#: Weight of doubt: a pattern needs eight different values of one kind, and no other, to be trusted.
DOUBT = 2.0
LOCAL = "A-Za-z0-9._%+-"

EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Shapes that are no seed: an address without a full domain, and a number of several digits.
LOOSE_EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[0-9(](?:[\x20().-]?[0-9])++(?![0-9A-Za-z])"
#: The words around a value that make a pattern, and how far from it they are looked for.
WORD = r"(\p{L}+)[^\p{L}\p{N}]*$"
WORDS = r"(\p{L}+[^\p{L}\p{N}]+\p{L}+)[^\p{L}\p{N}]*$"
LABEL = r"\n[^\p{L}\p{N}\n]*(\p{L}+(?:[^\p{L}\p{N}\n]+\p{L}+){0,2})[^\p{L}\p{N}\n]*$"
AFTER = r"^[^\p{L}\p{N}]*(\p{L}+[^\p{L}\p{N}]+\p{L}+)"
REACH = 60
#: How much each value not yet trusted counts against a pattern.  Where such values are many,
#: as order numbers after "your number", the pattern tells nothing of a kind.
UNKNOWN = 0.2


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether 16 to 19 digits pass the Luhn check."""
    number = digits(value)
    places = F.sequence(F.lit(1), F.length(number))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(
            digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return (F.length(number).between(16, 19)
            & (F.when(F.length(number).between(16, 19), F.aggregate(places, F.lit(0), add)) % 10 == 0))


def seed_spans(text: Column) -> Column:
    """Spans of all seed forms in a text, by kind and then start."""
    digit = F.regexp_like(text, F.lit("[0-9]"))
    return joined([
        found_spans(text, EMAIL, 0, F.contains(text, F.lit("@"))),
        found_spans(text, ADDRESS, 1, digit,
                    lambda m: F.regexp_like(m, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        found_spans(text, CARD, 2, digit, passes_luhn),
        found_spans(text, PHONE, 3, F.contains(text, F.lit("+")),
                    lambda m: F.length(digits(m)).between(8, 15))])


def loose_spans(text: Column) -> Column:
    """Address and number shapes; a number is a phone number up to 15 digits, else a card's."""
    digit = F.regexp_like(text, F.lit("[0-9]"))
    numbers = found_spans(text, LOOSE_NUMBER, 3, digit, lambda m: F.length(digits(m)).between(7, 19))
    return F.concat(
        found_spans(text, LOOSE_EMAIL, 0, F.contains(text, F.lit("@"))),
        F.transform(numbers, lambda s: s.withField("kind", F.when(
            F.length(digits(s["value"])) > 15, 2).otherwise(3))))


def patterns(text: Column, start: Column, end: Column) -> Column:
    """The lexical patterns around a span, in lower case, each led by its form."""
    begin = F.greatest(start - REACH, F.lit(0))
    # The start of a text is the start of a line.
    before = F.concat(F.when(begin == 0, "\n").otherwise(""),
                      F.lower(F.substring(text, begin + 1, start - begin)))
    after = F.lower(F.substring(text, end + 1, F.lit(REACH)))

    def pattern(form: str, side: Column, words: str) -> Column:
        found = F.regexp_replace(F.regexp_extract(side, words, 1), r"[^\p{L}]+", " ")
        return F.when(found != "", F.concat(F.lit(f"{form}:"), found))

    return F.array_compact(F.array(pattern("word", before, WORD), pattern("words", before, WORDS),
                                   pattern("label", before, LABEL), pattern("after", after, AFTER)))


def in_context(text: Column, spans: Column, seed: bool) -> Column:
    """Spans with the patterns around them."""
    return F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.xxhash64(F.lower(s["value"])).alias("value"), F.lit(seed).alias("seed"),
        patterns(text, s["start"], s["end"]).alias("patterns")))


def identifiers(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, a key of the row's content, seeds and other shapes with their context."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"))
            .withColumn("seeds", seed_spans(F.col("text")))
            .withColumn("loose", outside(loose_spans(F.col("text")), F.col("seeds")))
            .select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                    in_context(F.col("text"), F.col("seeds"), True).alias("seeds"),
                    in_context(F.col("text"), F.col("loose"), False).alias("loose")))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Trusted patterns (pattern, kind): the graph is scored until no further one gains trust.

    Each pair of pattern and value counts once, however often copies repeat it.
    """
    edges = written(found.select(F.inline(F.concat("seeds", "loose")))
                    .select("kind", "value", "seed", F.explode("patterns").alias("pattern"))
                    .groupBy("pattern", "kind", "value")
                    .agg(F.max(F.col("seed").cast("double")).alias("trust")), "pattern-graph")
    trusts, before = edges, 0
    while True:
        by_kind = trusts.groupBy("pattern", "kind").agg(F.sum("trust").alias("of_kind"))
        every = trusts.groupBy("pattern").agg(F.sum(F.greatest("trust", F.lit(UNKNOWN))).alias("of_all"))
        scores = written(
            by_kind.join(every, "pattern")
            .select("pattern", "kind", (F.col("of_kind") / (F.col("of_all") + DOUBT)).alias("score"))
            .filter(F.col("score") >= TRUST), "trusted-patterns")
        now = scores.count()
        if now <= before:
            return scores.select("pattern", "kind")
        before = now
        reached = (edges.filter("trust < 1").join(scores, ["pattern", "kind"])
                   .groupBy("kind", "value").agg(F.max("score").alias("score")))
        trusts = written(edges.join(reached, ["kind", "value"], "left").select(
            "pattern", "kind", "value", F.greatest("trust", F.coalesce("score", F.lit(0.0))).alias("trust")),
            "pattern-graph")


def discovered_spans(found: DataFrame) -> DataFrame:
    """Spans after trusted patterns, as (key, added), for the rows that have any."""
    shapes = (found.filter(F.size("loose") > 0).select("key", F.inline("loose"))
              .select("key", "kind", "start", "end", F.explode("patterns").alias("pattern")))
    return (shapes.join(trusted_patterns(found), ["pattern", "kind"])
            .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text (``doc_id``, ``text``), one row per input row.

    ``n_...`` and ``base_sha256`` cover the seed forms, ``spans`` also what trusted
    patterns add, ``n_added`` how many.  A null text counts as empty and has no spans;
    repeated rows get equal results.
    """
    found = written(identifiers(docs), "identifiers")
    base = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end")))
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return (found.withColumn("base", base).join(discovered_spans(found), "key", "left")
            .withColumn("added", F.coalesce("added", none))
            .select("doc_id", *[count_kind(F.col("base"), i).alias(f"n_{kind}")
                                for i, kind in enumerate(KINDS)],
                    F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
                    listed(ordered(F.concat("base", "added"), "kind", "start"), KINDS).alias("spans"),
                    F.size("added").cast("long").alias("n_added")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind."""
    found = written(identifiers(docs), "identifiers")
    added = written(discovered_spans(found), "discovered")
    columns = [F.col(f"own.{c}") for c in docs.columns]
    seeds = F.transform(seed_spans(F.col("own.text")), lambda s: s.dropFields("value"))
    spans = F.when(F.col("added").isNull(), seeds).otherwise(F.concat(seeds, F.col("added")))
    return (docs.select(F.struct("*").alias("own"),
                        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"))
            .join(added, "key", "left")
            .select(*[masked(c, spans, KINDS).alias("text") if name == "text" else c
                      for name, c in zip(docs.columns, columns)]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return find_personal_data(documents(spark, data_dir))
