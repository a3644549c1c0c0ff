"""Spans of a text that match a pattern, found with Spark's own string functions.

A span is ``(kind, start, end)`` in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: int, start: int, end: int, value: string>>"


def found_spans(text: Column, pattern: str, kind: int, maybe: Column,
                holds: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` for which ``holds`` is true.

    The text between matches gives their places.  ``maybe`` is a cheap test that every
    matching text passes; the others are not searched.
    """
    none = F.array().cast(SPANS)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.arrays_zip(matches.alias("m"), F.slice(between, 1, F.size(matches)).alias("g"))

    def step(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["g"])
        end = start + F.length(one["m"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        one["m"].alias("value"))
        kept = F.concat(state["found"], F.array(span))
        return F.struct(end.alias("at"), (F.when(holds(one["m"]), kept).otherwise(state["found"])
                                          if holds else kept).alias("found"))

    every = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                        lambda state: state["found"])
    return F.when(maybe & F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False)),
                  every).otherwise(none)


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in their order."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def ordered(spans: Column, *by: str) -> Column:
    """Spans sorted by the named fields."""
    parts = ("kind", "start", "end")
    keys = [*by, *(p for p in parts if p not in by)]
    turned = F.transform(spans, lambda s: F.struct(*[s[k].alias(k) for k in keys]))
    return F.transform(F.array_sort(turned), lambda s: F.struct(*[s[p].alias(p) for p in parts]))


def outside(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that touch none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, kinds: tuple[str, ...]) -> Column:
    """The text with ``[KIND]`` in place of each span; of overlapping ones the first counts."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in kinds])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        taken = F.struct(s["end"].alias("at"), F.concat(
            state["parts"], F.array(F.concat(before, F.get(labels, s["kind"])))).alias("parts"))
        longer = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(s["start"] >= state["at"], taken).otherwise(longer)

    return F.when(F.size(spans) > 0, F.aggregate(
        ordered(spans, "start"), start, step,
        lambda state: F.concat(F.array_join(state["parts"], ""),
                               F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text)


def joined(parts: list[Column]) -> Column:
    return reduce(F.concat, parts)
