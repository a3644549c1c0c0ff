"""Secrets in documents, told apart by how many owners and repositories share them.

Assignments to names like ``password``, access keys and long hex strings are always
reported.  Every candidate value is then counted over the whole corpus: it looks live if
few repositories and few owners hold it and one owner has all its repositories.  One in
many repositories, with many owners, or in different repositories of several owners is a
copied example.  Live-looking tokens of mixed letters and digits are reported too.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents, written
from socialpulse.llm.spans import count_kind, found_spans, joined, listed, ordered, outside

KINDS = ("assign", "access", "hex", "token")
#: A value in more repositories than this is a copied example, even if one owner has them all.
REPOSITORIES = 10
#: So is one with more owners than this, even if they all hold it in the same repository.
OWNERS = 3

VALUE = "[A-Za-z0-9+/_.=-]+"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?{VALUE}"""
ASSIGNED = rf"""[:=]\x20*["']?({VALUE})$"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"


def assigned(match: Column) -> Column:
    """The value that an assignment gives."""
    return F.regexp_extract(match, ASSIGNED, 1)


def base_spans(text: Column) -> Column:
    """Spans of assignments, access keys and hex strings, in this order."""
    return joined([
        found_spans(text, ASSIGN, 0, F.regexp_like(text, F.lit("[:=]")),
                    lambda m: F.length(assigned(m)) >= 6),
        found_spans(text, ACCESS, 1, F.contains(text, F.lit("AKIA")), lambda m: F.length(m) >= 20),
        found_spans(text, HEX, 2, F.regexp_like(text, F.lit("[0-9]|[a-f]{24}")))])


def mixed_tokens(text: Column) -> Column:
    """Spans of long tokens that hold capitals, small letters and several digits."""
    def mixed(match: Column) -> Column:
        return (F.regexp_like(match, F.lit("[a-z]")) & F.regexp_like(match, F.lit("[A-Z]"))
                & (F.length(F.regexp_replace(match, "[^0-9]", "")) >= 3))
    return found_spans(text, TOKEN, 3, F.regexp_like(text, F.lit("[0-9]")), mixed)


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Per row: ``doc_id``, a key of its content, who holds it, base spans and mixed tokens."""
    def hashed(s: Column) -> Column:
        value = F.when(s["kind"] == 0, assigned(s["value"])).otherwise(s["value"])
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.xxhash64(value).alias("value"))

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"), F.col(owner).alias("owner"),
                        F.col(repository).alias("repository"))
            .withColumn("base", base_spans(F.col("text")))
            .withColumn("tokens", outside(mixed_tokens(F.col("text")), F.col("base")))
            .select("doc_id", F.xxhash64("doc_id", "text").alias("key"),
                    F.xxhash64("owner").alias("owner"), F.xxhash64("repository").alias("repository"),
                    F.transform("base", hashed).alias("base"),
                    F.transform("tokens", hashed).alias("tokens")))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 most_repositories: int = REPOSITORIES, most_owners: int = OWNERS) -> DataFrame:
    """Secrets in every whole text (``doc_id``, ``text``), one row per input row.

    ``owner`` and ``repository`` name the columns that say who holds a text; nulls count
    as one owner.  With ``text`` as the repository, copies of a text count once, so a value
    that a few other owners hold only in such copies still looks live.  One with more than
    ``most_repositories`` or ``most_owners`` is copied.  ``n_assign``, ``n_access``, ``n_hex``
    and ``base_sha256`` cover the base forms, ``spans`` also live-looking tokens (``n_added``).  ``n_live`` and ``n_copied``
    count all spans whose value looks live or copied.  A null text counts as empty.
    """
    found = written(candidates(docs, owner, repository), "secret-candidates")
    places = (found.select("key", "owner", "repository", F.inline(F.concat("base", "tokens")))
              .distinct())
    most = (places.groupBy("value", "owner").agg(F.count_distinct("repository").alias("held"))
            .groupBy("value").agg(F.max("held").alias("most_held"), F.count("*").alias("n_owners")))
    holders = (places.groupBy("value").agg(F.count_distinct("repository").alias("n_held"))
               .join(most, "value"))
    live = ((F.col("n_held") <= most_repositories) & (F.col("n_owners") <= most_owners)
            & (F.col("most_held") == F.col("n_held")))
    span = F.struct("kind", "start", "end")
    judged = (places.join(holders, "value").groupBy("key")
              .agg(F.collect_set(F.when(live & (F.col("kind") == 3), span)).alias("added"),
                   F.count_if(live).alias("n_live"),
                   F.count_if(~live & (F.col("kind") < 3)).alias("n_copied")))
    base = F.transform("base", lambda s: s.dropFields("value"))
    none = F.array().cast("array<struct<kind: int, start: int, end: int>>")
    return (found.withColumn("base", ordered(base, "start", "kind")).join(judged, "key", "left")
            .withColumn("added", F.coalesce("added", none))
            .select("doc_id", *[count_kind(F.col("base"), i).alias(f"n_{kind}")
                                for i, kind in enumerate(KINDS[:3])],
                    F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
                    listed(ordered(F.concat("base", "added"), "start", "kind"), KINDS).alias("spans"),
                    F.size("added").cast("long").alias("n_added"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"),
                    F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents; each distinct text counts as a repository, its source as the owner."""
    return find_secrets(documents(spark, data_dir), repository="text")
