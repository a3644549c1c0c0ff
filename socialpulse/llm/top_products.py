"""Exact search for the largest inner products, pruned by length.

Vectors are grouped by length into blocks, and a block's rows, longest first, into buckets.
For a query with k products of at least ``least`` known, a bucket can only help if its vectors
have a cosine of ``least / (query length * bucket's greatest length)`` or more with it.  Above
one the bucket and all after it are skipped.  A high threshold confines the largest coordinate
of the query to a short interval, which selects candidates; a low one leaves the vectors that
are long enough.  All products of what is left are computed exactly.

Vectors are in fixed point: components times ``SCALE``, rounded down.  Scores are thus whole
numbers, equal on every machine, and ties are real ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.corpus import written
from socialpulse.sources.tables import read_raw

SCALE = 1024
#: Ranges of length; a range with many vectors is cut into several blocks.
RANGES = 256
#: Components that one block holds at most: 64 MB.
BLOCK = 1 << 23
BUCKET = 1024
#: The longest vectors, against which each query first finds how large its products get.
PILOTS = 1024
#: From this cosine on a bucket is searched by coordinate.
NARROW = 0.9
FOUND = "query long, query_id long, vec_id long, score long"


def fixed_point(vector: str, scale: int = SCALE):
    """Whole components, null for a vector that is null or holds a null or non-finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as rows: doubles if their products stay exact, else 64-bit integers."""
    if not len(vectors):
        return np.zeros((0, 0))
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    largest = float(np.abs(rows.astype(float)).max(initial=0))
    return rows.astype(float) if rows.shape[1] * largest**2 < 2**52 else rows


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """All inner products; integers unless both sides are exact as doubles."""
    if one.dtype != other.dtype:
        one, other = one.astype(np.int64), other.astype(np.int64)
    return one @ other.T


class Best:
    """The ``k`` best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.astype(float)
        self.rows: list[list[tuple[int, int]]] = [[] for _ in least]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        held = self.rows[query]
        held += zip((-scores.astype(np.int64)).tolist(), ids.tolist())
        if len(held) >= self.k:
            held.sort()
            del held[self.k:]
            self.least[query] = max(self.least[query], -held[-1][0])


def interval(component: float, cosine: float) -> tuple[float, float]:
    """Where a unit vector's component lies if its cosine with a query of this one is high enough."""
    own, turn = np.arccos(np.clip(component, -1, 1)), np.arccos(cosine)
    return np.cos(min(np.pi, own + turn)) - 1e-9, np.cos(max(0.0, own - turn)) + 1e-9


class Block:
    """Vectors by descending length, in buckets."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        lengths = np.linalg.norm(rows.astype(float), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.rows, self.lengths = ids[order], rows[order], lengths[order]
        self.units = self.rows / np.maximum(self.lengths, 1e-300)[:, None]
        self.sorted: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def near(self, begin: int, axis: int, low: float, high: float) -> np.ndarray:
        """Rows of a bucket whose unit vector has this component between ``low`` and ``high``."""
        if (begin, axis) not in self.sorted:
            column = self.units[begin:begin + BUCKET, axis]
            order = np.argsort(column)
            self.sorted[begin, axis] = order + begin, column[order]
        order, column = self.sorted[begin, axis]
        return order[np.searchsorted(column, low):np.searchsorted(column, high, "right")]

    def search(self, own: np.ndarray, queries: np.ndarray, best: Best) -> None:
        """Adds to ``best`` what this block holds for the queries, never a query's own id."""
        sizes = np.linalg.norm(queries.astype(float), axis=1)
        for begin in range(0, len(self.ids), BUCKET):
            longest = self.lengths[begin]
            # Rounding may not cost a result: a whole unit is left below each threshold.
            wanted = (best.least - 1) / np.maximum(sizes * longest, 1e-300)
            if (wanted > 1).all():
                return
            for query in np.flatnonzero((wanted >= NARROW) & (wanted <= 1)):
                axis = int(np.abs(queries[query].astype(float)).argmax())
                rows = self.near(begin, axis, *interval(queries[query, axis] / sizes[query], wanted[query]))
                self.keep(best, query, own, products(queries[query:query + 1], self.rows[rows])[0], self.ids[rows])
            wide = np.flatnonzero(wanted < NARROW)
            if len(wide):
                enough = ((best.least[wide] - 1) / np.maximum(sizes[wide], 1e-300)).min()
                end = begin + int(np.searchsorted(-self.lengths[begin:begin + BUCKET], -enough, "right"))
                scores = products(queries[wide], self.rows[begin:end])
                for query, row in zip(wide, scores):
                    self.keep(best, query, own, row, self.ids[begin:end])

    @staticmethod
    def keep(best: Best, query: int, own: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = np.flatnonzero((scores >= best.least[query]) & (ids != own[query]))
        if len(good) > 4 * best.k:
            # Ties with the last one stay, their ids decide.
            last = np.partition(scores[good], len(good) - best.k)[len(good) - best.k]
            good = good[scores[good] >= last]
        if len(good):
            best.add(query, scores[good], ids[good])


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by block, each block's vectors before the queries sent to it."""
    at, block, waiting = None, None, []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(blocks)]):
            part = batch.slice(begin, end - begin)
            if blocks[begin] != at:
                at, block, waiting = blocks[begin], None, []
            ids, rows = part.column("vec_id").to_numpy(), matrix(part.column("vector"))
            if not asks[begin]:
                waiting.append((ids, rows))
                continue
            if block is None:
                if not waiting:
                    continue
                block = Block(*(np.concatenate(c) for c in zip(*waiting)))
                waiting = []
            best = Best(k, part.column("least").to_numpy())
            block.search(ids, rows, best)
            keys = part.column("query").to_pylist()
            found = [(keys[i], ids[i], other, -score) for i, held in enumerate(best.rows) for score, other in held]
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)],
                                      names=["query", "query_id", "vec_id", "score"])


def search_size(queries: DataFrame, rows: DataFrame, k: int, size: int) -> DataFrame:
    """Each query's best products with ``rows``, all vectors having ``size`` components.

    The driver gets ``PILOTS`` vectors and one row for each of ``RANGES`` ranges of length.
    """
    cuts = rows.agg(F.percentile_approx("length", [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    bounds = np.unique(np.array(cuts or [], float))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))]) if len(bounds) else F.array(F.lit(0))
    known = F.lit(bounds.tolist() or [float("inf")])
    place = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (step > 0) & (F.try_element_at(known, found + step) <= F.col("length")), found + step).otherwise(found))
    ranged = rows.withColumn("range", place)
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("range").collect()
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    room = max(1, min(BLOCK // max(size, 1), -(-sum(r.n for r in sizes) // parts)))
    # Neighbouring short ranges share a block, long ones are cut by hash.
    first, blocks, longest, filled = {}, {}, [], room
    for r in sizes:
        if filled + r.n <= room:
            first[r.range], blocks[r.range], filled = len(longest) - 1, 1, filled + r.n
            longest[-1] = r.longest
            continue
        first[r.range], blocks[r.range] = len(longest), -(-r.n // room)
        filled = r.n if r.n <= room else room
        longest += [r.longest] * blocks[r.range]
    pick = lambda values: F.get(F.lit([values.get(i, 0) for i in range(len(bounds) + 1)]), F.col("range"))
    homes = ranged.select("vec_id", "vector", F.lit(False).alias("asks"), F.lit(0.0).alias("least"), F.lit(0).cast("long").alias("query"),
                          (pick(first) + F.pmod(F.xxhash64("vec_id", "vector"), pick(blocks))).cast("int").alias("block"))

    pilots = rows.orderBy(F.desc("length"), "vec_id").limit(PILOTS).select("vec_id", "vector").toArrow()
    pilot = Block(pilots.column("vec_id").to_numpy(), matrix(pilots.column("vector").combine_chunks()))
    tops = np.array(longest)

    def asked(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        """The k-th best product with the pilots, and the blocks that may hold a better one."""
        own, queries = ids.to_numpy(), matrix(vectors)
        best = Best(k, np.full(len(own), -np.inf))
        pilot.search(own, queries, best)
        reach = np.linalg.norm(queries.astype(float), axis=1)[:, None] * tops + 1
        return pa.array([{"least": float(least), "blocks": np.flatnonzero(row >= least).tolist()}
                         for least, row in zip(best.least, reach)],
                        pa.struct([("least", pa.float64()), ("blocks", pa.list_(pa.int32()))]))

    ask = F.arrow_udf(asked, "least double, blocks array<int>").asNondeterministic()
    sent = (queries.withColumn("to", ask("vec_id", "vector"))
            .select("vec_id", "vector", F.lit(True).alias("asks"), "to.least", F.xxhash64("vec_id", "vector").alias("query"),
                    F.explode("to.blocks").alias("block")))
    return (homes.unionByName(sent).repartition(max(len(longest), 1), "block").sortWithinPartitions("block", "asks")
            .mapInArrow(lambda batches: search_blocks(batches, k), FOUND))


def largest_products(queries: DataFrame, rows: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows with the largest inner product with it.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the product in fixed point; ties go to the smaller ``vec_id``.
    Rows with the query's own id are never its results.  Fewer than ``k`` other rows are all
    returned.  Vectors that are null or hold a null or non-finite number take no part, nor do
    rows without an id; only vectors of equal size are compared.  Equal rows of ``queries`` are
    answered once, equal ones of ``rows`` are results of their own.  Products must fit 64 bits.
    """
    def prepared(table: DataFrame) -> DataFrame:
        vector = table.select("vec_id", fixed_point("embedding", scale).alias("vector"))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
        return vector.filter("vec_id is not null and vector is not null").withColumn("length", length)

    every = written(prepared(rows), "search-vectors")
    asked = written(prepared(queries).dropDuplicates(["vec_id", "vector"]).select("vec_id", "vector"), "search-queries")
    found = rows.sparkSession.createDataFrame([], FOUND)
    for (size,) in asked.select(F.size("vector")).distinct().collect():
        one = every.filter(F.size("vector") == size)
        if not one.isEmpty():
            found = found.union(search_size(asked.filter(F.size("vector") == size), one, k, size))
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest products of every hundredth embedding with all others."""
    rows = read_raw(spark, data_dir, "embeddings")
    return largest_products(rows.filter("vec_id % 100 = 0"), rows)
