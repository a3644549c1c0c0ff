"""Mixing sources by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural
mix, 0 makes all sources equal.  Bisection finds the flattest mix that respects a
repetition limit, or the one with a target entropy.  Weights become token budgets, and
budgets become passes over the source: each pass visits its blocks in another order, and
the last one ends where the budget does.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents, written

#: No source is repeated more than this often for each time that the largest is read.
REPEATS = 1.5
#: Blocks of each source.
BLOCKS = 4096
HALVINGS = 50


def placed(docs: DataFrame) -> DataFrame:
    """A row's columns as ``own``, with its mixing key, tokens, place within the source and block."""
    place = F.xxhash64("doc_id", "text")
    return docs.select(F.struct("*").alias("own"), F.coalesce("source", F.lit("")).alias("_source"),
                       F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("n_tokens"),
                       place.alias("place"), F.pmod(F.xxhash64(place, F.lit(1)), F.lit(BLOCKS)).alias("block"))


def turn(epoch: Column) -> Column:
    """When a pass visits a block: the order of these hashes is the pass's permutation."""
    return F.xxhash64("_source", "block", epoch.cast("long"))


def exponent(shares: Column, repeats: float, entropy: float | None) -> Column:
    """The exponent, by bisection between 0 and 1, over an array of all sources' shares."""
    def too_flat(power: Column) -> Column:
        raised = F.transform(shares, lambda p: F.pow(p, power))
        total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
        if entropy is None:
            return F.pow(F.array_min(shares) / F.array_max(shares), power - 1) > repeats
        return F.aggregate(raised, F.lit(0.0), lambda a, x: a - x / total * F.log(x / total)) > entropy

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        flat = too_flat(middle)
        return F.struct(F.when(flat, middle).otherwise(ends["low"]).alias("low"),
                        F.when(flat, ends["high"]).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.when(~too_flat(F.lit(0.0)), F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), whole, halve, lambda ends: ends["high"]))


def source_weights(rows: DataFrame, repeats: float = REPEATS, entropy: float | None = None,
                   budget: float | None = None) -> DataFrame:
    """Per source with tokens: its ``share``, ``weight`` and ``epochs``, the passes it gets.

    ``budget`` is the size of the mix in tokens; by default the smallest one that reads
    every source at least once.  All shares stand together in one row: one number a source.
    """
    totals = (rows.groupBy("_source").agg(F.sum("n_tokens").cast("double").alias("tokens"))
              .filter("tokens > 0"))
    all_rows = totals.agg(F.collect_list("tokens").alias("every"))
    every = F.aggregate("every", F.lit(0.0), lambda a, x: a + x)
    mix = all_rows.select(every.alias("total"), F.transform("every", lambda t: t / every).alias("shares"))
    mix = mix.select("total", "shares", exponent(F.col("shares"), repeats, entropy).alias("exponent"))
    power = F.aggregate(F.transform("shares", lambda p: F.pow(p, F.col("exponent"))), F.lit(0.0),
                        lambda a, x: a + x)
    largest = F.pow(F.array_max("shares"), 1 - F.col("exponent"))
    mix = mix.select("total", "exponent", power.alias("power"), largest.alias("largest"))
    share = F.col("tokens") / F.col("total")
    weight = F.pow(share, "exponent") / F.col("power")
    size = F.lit(float(budget)) if budget else F.col("total") * F.col("power") * F.col("largest")
    return totals.join(F.broadcast(mix)).select(
        "_source", "tokens", share.alias("share"), weight.alias("weight"),
        (weight * size / F.col("tokens")).alias("epochs"))


def passes(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source: whole passes, and where the last, partial one ends.

    It takes the blocks whose turn comes before ``last_turn``, and of the block with that
    turn the rows up to ``last_place``, so that the budget is missed by less than one row.
    """
    plan = weights.select("_source", "tokens", F.floor(F.col("epochs") + 1e-9).alias("whole"),
                          (F.col("tokens") * F.greatest(F.col("epochs") % 1, F.lit(0.0))).alias("rest"))
    plan = written(plan.withColumn("rest", F.when(F.col("rest") < F.col("tokens") * (1 - 1e-9), F.col("rest"))
                                   .otherwise(0.0)), "mix-passes")
    blocks = (rows.groupBy("_source", "block").agg(F.sum("n_tokens").alias("size"))
              .join(plan, "_source").withColumn("turn", turn(F.col("whole"))))
    before = Window.partitionBy("_source").orderBy("turn", "block")
    cut = written(blocks.withColumn("upto", F.sum("size").over(before))
                  .filter("upto > rest and upto - size <= rest")
                  .groupBy("_source").agg(F.min(F.struct("turn", "block", (F.col("rest") - F.col("upto") + F.col("size"))
                                                         .alias("left"))).alias("cut"))
                  .select("_source", F.col("cut.turn").alias("last_turn"), "cut.block", "cut.left"), "mix-cuts")
    along = Window.partitionBy("_source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (rows.join(cut, ["_source", "block"]).withColumn("upto", F.sum("n_tokens").over(along))
            .filter(F.col("upto") <= F.col("left"))
            .groupBy("_source").agg(F.max("place").alias("last_place")))
    return written(plan.select("_source", "whole").join(cut.select("_source", "last_turn"), "_source", "left")
                   .join(ends, "_source", "left"), "mix-plan")


def mixed_rows(docs: DataFrame, repeats: float = REPEATS, entropy: float | None = None,
               budget: float | None = None) -> DataFrame:
    """The mix: every row as often as its source's budget asks for, its columns as ``own``.

    Beside them ``n_tokens`` (words), ``epoch`` (the pass, from 0) and ``turn``; training in
    the order of ``epoch``, ``turn`` reads each pass in blocks of shuffled rows.  Reads
    ``doc_id``, ``text`` and ``source``.  A null source is a source of its own, a null text
    has no tokens.  Rows of sources without any token appear once.  Rows equal in ``doc_id`` and
    ``text`` share one place: a source's last pass takes all of them or none, so many equal rows
    can miss the budget by their tokens.
    """
    rows = placed(docs)
    slim = written(rows.select("_source", "n_tokens", "place", "block"), "mix-rows")
    plan = passes(slim, source_weights(slim, repeats, entropy, budget))
    now = turn(F.col("whole"))
    more = (now < F.col("last_turn")) | ((now == F.col("last_turn")) & (F.col("place") <= F.col("last_place")))
    copies = F.coalesce(F.col("whole") + F.coalesce(more, F.lit(False)).cast("long"), F.lit(1))
    return (rows.join(plan, "_source", "left").withColumn("copies", copies).filter("copies > 0")
            .select("own", "n_tokens", "_source", "block",
                    F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))).alias("epoch"))
            .select("own", "n_tokens", "epoch", turn(F.col("epoch")).alias("turn")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents' sources, by id."""
    return (mixed_rows(documents(spark, data_dir).select("doc_id", "text", "source"))
            .select("own.doc_id", "own.source", "n_tokens", "epoch", "turn"))
