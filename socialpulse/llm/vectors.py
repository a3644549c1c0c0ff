"""Near-duplicate vectors by an exact metric range join.

Vectors of length one lie within ``sqrt(2 - 2 * cosine)`` of each other exactly when
their cosine is that high.  Pivots split them into cells by the nearest pivot.  By the
triangle inequality a vector can only have partners in a cell if it lies within the
cell's radius plus that distance of the pivot, and within that distance of the border
between both cells.  Large cells are split again by pivots of their own, under the same two
conditions.  Cells are cut into blocks, each stored once as one row, and a nested-loop join
brings together the blocks that may have links.  It reads them where they are stored, so the
disk in use grows with the vectors, not with the pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialpulse.llm.corpus import written
from socialpulse.llm.links import join_labels, linked_groups
from socialpulse.sources.tables import read_raw

BLOCK = 2048
PIVOTS = 1024
#: Pivots that a large cell gets of its own, at most.
PARTS = 64
BLOCKS = "block int, part int, reached array<int>, nodes binary, copies binary, vectors binary"
FOUND = "node long, links long, root long"


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    return scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows brought to length one, in double precision."""
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(vector: str):
    """Whether a vector can have links: it has components, all finite, and not all zero."""
    number = F.col(vector)
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return number.isNotNull() & finite & F.exists(number, lambda x: x != 0)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def within_border(away: np.ndarray, gaps: np.ndarray, reach: float) -> np.ndarray:
    """Which pivots' cells lie within ``reach`` of each row, as far as their border tells.

    ``away`` are the rows' distances to the pivots, ``gaps`` those between the pivots.
    """
    nearest = away.argmin(1)
    own = away[np.arange(len(away)), nearest][:, None]
    return ((away**2 - own**2) / np.maximum(2 * gaps[nearest], 1e-12) <= reach) | (gaps[nearest] < 1e-9)


class Cells:
    """Cells around pivots, and the parts of large cells around pivots of their own.

    A cell that isn't split is one part.  Parts are numbered through all cells.
    """

    def __init__(self, pivots: np.ndarray, own: dict[int, np.ndarray]):
        self.pivots, self.own = pivots, own
        self.gaps = distances(pivots, pivots)
        self.own_gaps = {c: distances(p, p) for c, p in own.items()}
        sizes = np.array([len(own.get(c, (0,))) for c in range(len(pivots))])
        self.first, self.count = np.cumsum(sizes) - sizes, int(sizes.sum())
        self.centres = np.concatenate([own.get(c, pivots[c:c + 1]) for c in range(len(pivots))])

    def parts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's part, and its distance to the part's pivot."""
        away = distances(rows, self.pivots)
        cell = away.argmin(1)
        part, near = self.first[cell], away.min(1)
        for c in self.own.keys() & set(cell.tolist()):
            at = np.flatnonzero(cell == c)
            inner = distances(rows[at], self.own[c])
            part[at], near[at] = self.first[c] + inner.argmin(1), inner.min(1)
        return part, near

    def reached(self, rows: np.ndarray, radius: np.ndarray, reach: float) -> np.ndarray:
        """Which parts may hold vectors within ``reach`` of each row, given the parts' radii."""
        away = distances(rows, self.pivots)
        border = within_border(away, self.gaps, reach)
        found = np.zeros((len(rows), self.count), bool)
        for c, first in enumerate(self.first):
            if c not in self.own:
                found[:, first] = border[:, c] & (away[:, c] <= radius[first] + reach)
                continue
            at = np.flatnonzero(border[:, c])
            if len(at):
                inner, parts = distances(rows[at], self.own[c]), slice(first, first + len(self.own[c]))
                found[at, parts] = within_border(inner, self.own_gaps[c], reach) & (inner <= radius[parts] + reach)
        return found


class Block:
    """The rows of one stored block, and the ball around its part's centre that holds them."""

    def __init__(self, row: dict, kind: type, cells: Cells, radius: np.ndarray):
        self.number, self.centre, self.radius = row["block"], cells.centres[row["part"]][None], radius[row["part"]]
        self.nodes, self.copies = np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64)
        self.rows = scaled(np.frombuffer(row["vectors"], kind).reshape(len(self.nodes), -1))

    def near(self, other: Block, reach: float) -> np.ndarray:
        """The rows that lie within ``reach`` of the other block's ball."""
        return np.flatnonzero(distances(self.rows, other.centre)[:, 0] <= other.radius + reach)


def compare_blocks(pairs: Iterator[tuple[Block, Block]], least: float, reach: float) -> Iterator[pa.RecordBatch]:
    """Counts the links within blocks and between two blocks, for each pair of them.

    Pairs that follow each other with the same first block are counted together.
    """
    own, links, labels = None, None, None

    def found(nodes: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(nodes), pa.array(links), pa.array(roots)], names=["node", "links", "root"])

    def finished() -> Iterator[pa.RecordBatch]:
        if own is not None and links.any():
            at = np.flatnonzero(links)
            yield found(own.nodes[at], links[at], own.nodes[labels[at]])

    for first, other in pairs:
        if first is not own:
            yield from finished()
            own, links, labels = first, np.zeros(len(first.nodes), np.int64), np.arange(len(first.nodes))
        if other.number == own.number:
            near = own.rows @ own.rows.T >= least
            np.fill_diagonal(near, False)
            links += near @ own.copies
            for row in np.flatnonzero(near.any(1)):
                join_labels(labels, row, np.flatnonzero(near[row]))
            continue
        mine, theirs = own.near(other, reach), other.near(own, reach)
        near = other.rows[theirs] @ own.rows[mine].T >= least
        at = np.flatnonzero(near.any(1))
        if not len(at):
            continue
        near, theirs = near[at], theirs[at]
        links[mine] += other.copies[theirs] @ near
        for row in near:
            others = mine[row]
            join_labels(labels, others[0], others)
        yield found(other.nodes[theirs], near @ own.copies[mine], own.nodes[mine[near.argmax(1)]])
    yield from finished()


def near_links(classes: DataFrame, cosine: float) -> DataFrame:
    """All links between distinct vectors (node, vector, copies) of one size.

    The driver gets at most ``PIVOTS`` pivots, ``PARTS`` more for each large cell, and one row
    of counts for each part.
    """
    reach = math.sqrt(2 - 2 * cosine) + 1e-7
    wanted = min(PIVOTS, -(-classes.count() // BLOCK))
    drawn = F.xxhash64("node", F.lit(1))
    cells = Cells(unit_rows(classes.orderBy(drawn, "node").limit(wanted).select("vector").toArrow()
                            .column(0).combine_chunks()), {})

    def placing(known: Cells):
        def parts(vectors: pa.Array) -> pa.Array:
            part, away = known.parts(unit_rows(vectors))
            return pa.StructArray.from_arrays([pa.array(part.astype(np.int32)), pa.array(away)], ["part", "away"])
        return F.arrow_udf(parts, "part int, away double").asNondeterministic()

    placed = written(classes.select("node", "vector", "copies", placing(cells)("vector").alias("at"))
                     .select("node", "vector", "copies", F.col("at.part").alias("cell"), "at.away"), "vector-cells")

    def counted(rows: DataFrame, part: str) -> list:
        return rows.groupBy(part).agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()

    sizes = counted(placed, "cell")
    large = {r.cell: min(PARTS, -(-r.n // BLOCK)) for r in sizes if r.n > 4 * BLOCK}
    if large:
        some = F.row_number().over(Window.partitionBy("cell").orderBy(drawn, "node"))
        own = (placed.filter(F.col("cell").isin(list(large))).withColumn("rank", some).filter(F.col("rank") <= PARTS)
               .select("cell", "rank", "vector").toArrow())
        cell, rank = own.column("cell").to_numpy(), own.column("rank").to_numpy()
        vectors = unit_rows(own.column("vector").combine_chunks())
        cells = Cells(cells.pivots, {c: vectors[(cell == c) & (rank <= n)] for c, n in large.items()})
        sizes = counted(placed.select(placing(cells)("vector").alias("at")).select("at.*"), "part")
    radius, blocks = np.full(cells.count, -9.0), np.zeros(cells.count, int)
    for part, n, furthest in sizes:
        radius[part], blocks[part] = furthest, -(-n // BLOCK)
    first = np.cumsum(blocks) - blocks

    part_of = np.repeat(np.arange(cells.count), blocks)
    kind = np.float32 if classes.schema["vector"].dataType.elementType == T.FloatType() else float

    @F.arrow_udf("int")
    def home(vectors: pa.Array, nodes: pa.Array) -> pa.Array:
        part = cells.parts(unit_rows(vectors))[0]
        return pa.array((first[part] + nodes.to_numpy() % blocks[part]).astype(np.int32))

    def packed(rows: pa.Table) -> pa.Table:
        """A block as one row, with the parts in which its vectors may have partners."""
        vectors = rows.column("vector").combine_chunks()
        part = int(part_of[rows.column("block")[0].as_py()])
        reached = cells.reached(unit_rows(vectors), radius, reach).any(0)
        reached[part] = True
        whole = [rows.column(c).to_numpy().astype(np.int64).tobytes() for c in ("node", "copies")]
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes()
        return pa.table([pa.array([rows.column("block")[0].as_py()], pa.int32()), pa.array([part], pa.int32()),
                         pa.array([np.flatnonzero(reached)], pa.list_(pa.int32())),
                         *(pa.array([w], pa.binary()) for w in (*whole, values))],
                        names=["block", "part", "reached", "nodes", "copies", "vectors"])

    # The join has a task for each pair of files, so about one for each block.
    files = math.isqrt(int(blocks.sum())) + 1
    stored = written(placed.select("node", "vector", "copies", home.asNondeterministic()("vector", "node").alias("block"))
                     .repartition(files, "block").groupBy("block")
                     .applyInArrow(packed, BLOCKS), "vector-blocks")
    other = stored.select(*[F.col(c).alias(f"other_{c}") for c in stored.columns])
    # Without the hint small tables would be broadcast, which leaves the comparing to few tasks.
    pairs = (stored.join(other.hint("shuffle_replicate_nl"),
                         (F.col("block") <= F.col("other_block")) & F.array_contains("reached", F.col("other_part"))
                         & F.array_contains("other_reached", F.col("part")))
             .drop("reached", "other_reached"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Block]]:
        own = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at] for c in batch.schema.names}
                row = {c: v.as_buffer() if pa.types.is_binary(v.type) else v.as_py() for c, v in row.items()}
                if own is None or own.number != row["block"]:
                    own = Block(row, kind, cells, radius)
                yield own, Block({c.removeprefix("other_"): v for c, v in row.items() if c.startswith("other_")},
                                 kind, cells, radius)

    return pairs.mapInArrow(lambda batches: compare_blocks(unpacked(batches), cosine, reach), FOUND)


def link_vectors(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and groups of all vectors (``vec_id``, ``embedding``) by cosine.

    One row per input row: ``n_links`` other rows have at least this cosine,
    ``component_id`` is the smallest ``vec_id`` reachable over links, ``kept`` marks the
    row that bears it.  A vector that is null, empty or zero, or holds a null or
    non-finite number links with nothing.  Equal vectors are compared once, by a 64-bit
    hash; vectors of different sizes never link.
    """
    rows = rows.select("vec_id", "embedding").withColumn(
        "node", F.when(comparable("embedding"), F.xxhash64("embedding")))
    classes = written(
        rows.filter("node is not null").groupBy("node")
        .agg(F.first("embedding").alias("vector"), F.count("*").alias("copies"),
             F.min("vec_id").alias("lowest")), "vector-classes")
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = rows.sparkSession.createDataFrame([], FOUND)
    for size in sizes:
        found = found.union(near_links(classes.filter(F.size("vector") == size), cosine))
    groups = linked_groups(classes, written(found, "vector-links"))
    return (rows.select("vec_id", "node").join(groups, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of all embeddings with a cosine of 0.9 or more, whatever their labels."""
    return link_vectors(read_raw(spark, data_dir, "embeddings"))
