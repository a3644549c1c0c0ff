"""Periodic runs: stretches of words that repeat one block at least four times in a row.

Periods are searched by scale, one octave [scale, 2 * scale) at a time.  On each scale a
document is cut at regular boundaries into overlapping tiles, which Spark deals out
separately.  A tile is solved by Z-functions from its boundary: they tell for every period
how far words that many places apart agree, back and ahead.  These fragments meet again by
document and period, where overlapping ones are stitched to whole runs.

A run's words all recur within less than two scales, so only boundaries within such
stretches get a tile, and documents without any skip all of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.llm.corpus import written

#: A run has at least so many words, and so many periods.
WORDS, PERIODS = 6, 4
TILE = 1024
#: What separates words: a space or one of the control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
PLACES = "struct<words: binary, places: array<struct<scale: int, head: int, tail: int>>>"
FRAGMENTS = "array<struct<period: bigint, first: bigint, last: bigint>>"
RUNS = "array<struct<start: bigint, period: bigint, length: bigint>>"


def word_numbers(text: bytes) -> np.ndarray:
    """One number per word; equal words have equal numbers.  ``split`` cuts at ``BLANKS``."""
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(word, len(seen)) for word in text.split()], np.int32)


def ways_to_next(words: np.ndarray) -> np.ndarray:
    """How far on each word comes again; beyond the text's length if it doesn't."""
    order = np.argsort(words, kind="stable")
    ways = np.full(len(words), 2 * len(words) + 2, np.int64)
    again = words[order[1:]] == words[order[:-1]]
    ways[order[:-1][again]] = np.diff(order)[again]
    return ways


def boundaries(ways: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(scale, first, last) of all tiles that may hold part of a run.

    A tile's boundaries lie two scales apart.  Small scales have several, for tiles of about
    ``TILE`` words.
    """
    scale, count = 1, len(ways)
    far = np.arange(count)
    while PERIODS * scale <= count:
        far = far[ways[far] >= 2 * scale]
        edges = np.concatenate([[-1], far, [count]])
        for at in np.flatnonzero(np.diff(edges) > (PERIODS - 1) * scale):
            first = -(-(edges[at] + 1) // (2 * scale)) * 2 * scale
            places = range(first, edges[at + 1], 2 * scale)
            step = max(1, TILE // (2 * scale))
            for begin in range(0, len(places), step):
                some = places[begin:begin + step]
                yield scale, int(some[0]), int(some[-1])
        scale *= 2


def tiled(texts: pa.Array) -> pa.Array:
    """A text's word numbers and its tiles; null for a text without any."""
    rows = []
    for text in texts.to_pylist():
        words = word_numbers(text or b"")
        places = [dict(zip(("scale", "head", "tail"), tile)) for tile in boundaries(ways_to_next(words))]
        rows.append({"words": words.tobytes(), "places": places} if places else None)
    place = pa.struct([(name, pa.int32()) for name in ("scale", "head", "tail")])
    return pa.array(rows, pa.struct([("words", pa.binary()), ("places", pa.list_(place))]))


def has_tiles(texts: pa.Array) -> pa.Array:
    return pa.array([next(boundaries(ways_to_next(word_numbers(text or b""))), None) is not None
                     for text in texts.to_pylist()], pa.bool_())


def z_function(items: list[int]) -> list[int]:
    """For each place, how many items from there on equal those from the start on."""
    count = len(items)
    same, begin, end = [count] + [0] * (count - 1), 0, 0
    for at in range(1, count):
        size = min(end - at, same[at - begin]) if at < end else 0
        while at + size < count and items[size] == items[at + size]:
            size += 1
        if at + size > end:
            begin, end = at, at + size
        same[at] = size
    return same


def periods_at(words: list[int], at: int, scale: int) -> Iterator[tuple[int, int, int]]:
    """Periods of this scale around the boundary ``at``, as (period, back, ahead).

    ``words[i]`` equals ``words[i + period]`` from ``at - back`` up to ``at + ahead``, for at
    least one period.  A period that is only a multiple of a smaller one is left out.
    """
    upto = min(len(words), at + 2 * scale - 1)
    if upto == at:
        return
    periods = np.arange(1, upto - at + 1)
    ahead = np.array([*z_function(words[at:]), 0])[periods]
    mirrored = z_function([*words[:at][::-1], -1, *words[:upto][::-1]])
    back = np.array(mirrored)[upto + 1 - periods]
    left = np.flatnonzero(back + ahead >= periods)
    while len(left):
        i = left[0]
        if periods[i] >= scale:
            yield int(periods[i]), int(back[i]), int(ahead[i])
        repeated = ((periods[left] % periods[i] == 0) & (back[left] <= back[i])
                    & (ahead[left] + periods[left] - periods[i] <= ahead[i]))
        left = left[~repeated]


def fragments_of(words: list[int], start: int, scale: int, head: int, tail: int) -> Iterator[dict]:
    """A tile's (period, first, last): stretches of words equal to those a period further on."""
    held: dict[int, dict] = {}
    for at in range(head, tail + 1, 2 * scale):
        left = max(at - 2 * scale, start)
        for period, back, ahead in periods_at(words[left - start:at + 4 * scale - start], at - left, scale):
            if period in held and at - back <= held[period]["last"]:
                held[period]["last"] = max(held[period]["last"], at + ahead)
                continue
            if period in held:
                yield held[period]
            held[period] = {"period": period, "first": at - back, "last": at + ahead}
    yield from held.values()


def solved(*columns: pa.Array) -> pa.Array:
    """The fragments of each tile (words, start, scale, head, tail)."""
    part = pa.struct([(n, pa.int64()) for n in ("period", "first", "last")])
    return pa.array([list(fragments_of(np.frombuffer(tile, np.int32).tolist(), *rest))
                     for tile, *rest in zip(*(c.to_pylist() for c in columns))], pa.list_(part))


def stitched(fragments: DataFrame, keys: list[str]) -> DataFrame:
    """Whole runs from fragments (``first``, ``last``) that meet within ``keys`` and period."""
    along = Window.partitionBy(*keys, "period").orderBy("first", "last")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (fragments.withColumn("fresh", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("fresh").over(along.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "period", "run").agg(F.min("first").alias("start"), F.max("last").alias("last"))
            .withColumn("length", F.col("last") - F.col("start") + F.col("period"))
            .filter(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period")))
            .select(*keys, "start", "length", "period"))


def collapsed(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts without the words that repeat a run's first period, one blank between words."""
    out = []
    for text, found in zip(texts.to_pylist(), runs.to_pylist()):
        words = (text or b"").split()
        kept = np.ones(len(words), bool)
        for run in found:
            kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
        out.append(b" ".join([words[i] for i in np.flatnonzero(kept)]).decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text (``doc_id``, ``text``), one row per input row.

    ``runs`` lists (``start``, ``period``, ``length``) in words, in this order; a run can't be longer
    and keep its period, which is its smallest.  ``collapsed`` is the text with one period of
    each run, words joined by a blank.  A null text counts as empty and has no runs; repeated
    rows get equal results.  Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    raw = F.col("text").cast("binary")

    def udf(function, returns: str):
        # Nondeterministic, so that Spark doesn't run it once for a filter and again for its value.
        return F.arrow_udf(function, returns).asNondeterministic()

    cut = written(docs.withColumn("cut", udf(tiled, PLACES)(raw)).filter("cut is not null")
                  .withColumn("content", F.sha2(raw, 256)).select("doc_id", "content", "text", "cut.*"),
                  "repetitive-texts")
    keys = ["doc_id", "content"]
    start = F.greatest(F.col("head") - 2 * F.col("scale"), F.lit(0))
    tiles = (cut.select(*keys, "words", F.inline("places")).withColumn("start", start)
             .select(*keys, "start", "scale", "head", "tail", F.expr(
                 "substring(words, 4 * start + 1, 4 * (tail + 4 * scale - start))").alias("tile")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = (tiles.repartition(parts, *keys, "scale", "head")
                 .select(*keys, F.inline(udf(solved, FRAGMENTS)("tile", "start", "scale", "head", "tail"))))
    runs = (stitched(fragments, keys).groupBy(*keys)
            .agg(F.array_sort(F.collect_set(F.struct("start", "period", "length"))).alias("runs"))
            .withColumnsRenamed({k: f"run_{k}" for k in keys}))
    none = F.array().cast(RUNS)
    same = F.col("doc_id").eqNullSafe(F.col("run_doc_id")) & (F.col("content") == F.col("run_content"))
    repetitive = (cut.select(*keys, "text").join(runs, same, "left")
                  .withColumn("runs", F.coalesce("runs", none))
                  .select("doc_id", "runs", udf(collapsed, "string")(raw, F.col("runs")).alias("collapsed")))
    others = (docs.withColumn("cut", udf(has_tiles, "boolean")(raw)).filter("not cut")
              .select("doc_id", none.alias("runs"),
                      F.trim(F.regexp_replace("text", BLANKS, " ")).alias("collapsed")))
    return repetitive.union(others)
