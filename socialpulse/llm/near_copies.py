"""Near-duplicate documents: word five-shingles joined by Jaccard similarity.

MinHash signatures find the candidates: each of several tables keys the texts by some minima
over their shingles, and texts under one key are compared.  Keys are as long as they can be
for texts at the threshold to share one with the target probability; where even the shortest
keys miss it, there are more tables.  All shingles of the candidates are then compared, so no
reported link lies below the threshold.

Texts with the same words form one class and are compared once.  Two classes are
compared only under the first prefix they share, and a prefix whose texts all share an
earlier one is skipped.  Large prefixes are cut into parts that are compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents, written
from socialpulse.llm.links import join_labels, linked_groups
from socialpulse.llm.text_codes import BASE, mixed, powers, shingle_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
TREES = 12
DEPTH = 8
RECALL = 0.995
#: Shingles that one part of a prefix holds at most, by expectation.
PART = 4_000_000
CELLS = 1 << 24
FOUND = "node long, links long, root long"


def prefix_depth(similarity: float, trees: int = TREES, depth: int = DEPTH,
                 recall: float = RECALL) -> int:
    """The longest prefix under which a pair of this similarity meets with ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def tables_needed(similarity: float, depth: int, recall: float = RECALL) -> int:
    """How many tables of such keys a pair of this similarity needs; ``TREES`` at least."""
    if not 0 < similarity <= 1:
        raise ValueError(f"a similarity lies above 0 and up to 1, not {similarity}")
    missed = 1 - similarity**depth
    return max(TREES, math.ceil(math.log(1 - recall) / math.log(missed))) if missed else TREES


def prefixes(shingles: np.ndarray, depth: int, trees: int = TREES) -> np.ndarray:
    """One hash per tree of its first ``depth`` minima over the shingles."""
    turns = mixed(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
    lows = np.stack([(shingles[i:i + 2048, None] * turns).min(0)
                     for i in range(0, len(shingles), 2048)]).min(0).reshape(trees, depth)
    total = np.arange(trees, dtype=np.uint64)
    for level in range(depth):
        total = total * np.uint64(BASE) + lows[:, level]
    return mixed(total).view(np.int64)


def word_key(words: np.ndarray) -> int | None:
    """One hash of all words in order."""
    total = (words * powers(BASE, len(words))).sum(keepdims=True)
    return int(mixed(total).view(np.int64)[0]) if len(words) else None


def sketcher(similarity: float):
    """A column function: text to its word key, number of words and prefixes; null without words."""
    depth = prefix_depth(similarity)
    tables = tables_needed(similarity, depth)

    @F.arrow_udf("node long, n_words int, prefixes array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        nodes, counts, trees = [], [], []
        for text in texts.to_pylist():
            words = word_hashes(text or "")
            nodes.append(word_key(words))
            counts.append(len(words))
            trees.append(prefixes(shingle_hashes(words, SHINGLE), depth, tables) if len(words) else None)
        return pa.StructArray.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(counts, pa.int32()),
             pa.array(trees, pa.list_(pa.int64()))], ["node", "n_words", "prefixes"])

    return sketch.asNondeterministic()


def shingle_sets(texts: pa.Array) -> pa.Array:
    """Each text's word key and distinct shingles, as the bytes of 64-bit integers."""
    words = [word_hashes(t or "") for t in texts.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array([word_key(w) for w in words], pa.int64()),
         pa.array([np.unique(shingle_hashes(w, SHINGLE)).tobytes() for w in words], pa.binary())],
        ["node", "shingles"])


def common_columns(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column of every shingle that several sets hold, columns ascending."""
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    fresh = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column = np.cumsum(fresh & shared)[shared] - 1
    return rows[shared], column, int(column[-1]) + 1 if len(column) else 0


def similar_pairs(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows with their mask of sets at least this similar, by matrix products."""
    rows, columns, width = common_columns(sets)
    sizes, count = np.array([len(s) for s in sets], float), len(sets)
    step = max(1, CELLS // count)
    dense = None
    for begin in range(0, count, min(step, 1024)):
        end = min(begin + min(step, 1024), count)
        shared = np.zeros((end - begin, count), np.float32)
        for left in range(0, width, step):
            if dense is None or width > step:
                some = slice(*np.searchsorted(columns, [left, left + step]))
                dense = np.zeros((count, min(step, width - left)), np.float32)
                dense[rows[some], columns[some] - left] = 1
            shared += dense[begin:end] @ dense.T
        union = sizes[begin:end, None] + sizes - shared
        yield begin, shared >= similarity * union - 1e-6


def compare_part(part: dict[str, np.ndarray], similarity: float) -> pa.RecordBatch | None:
    """Links between the texts under one prefix, or between two parts of it."""
    _, once = np.unique(part["node"], return_index=True)
    part = {name: column[once] for name, column in part.items()}
    nodes, copies, side = part["node"], part["copies"], part["side"]
    trees, tree = np.stack(part["prefixes"]), int(part["tree"][0])
    between = part["first"][0] != part["second"][0]
    links, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for begin, near in similar_pairs([np.frombuffer(s, np.uint64) for s in part["shingles"]],
                                     similarity):
        own = np.arange(begin, begin + len(near))
        near[own - begin, own] = False
        if between:
            near &= side[own, None] != side
        for earlier in range(tree):
            near &= trees[own, earlier, None] != trees[:, earlier]
        links[own] = near @ copies
        for row in np.flatnonzero(links[own]):
            join_labels(labels, begin + row, np.flatnonzero(near[row]))
    at = np.flatnonzero(links)
    return pa.record_batch([pa.array(nodes[at]), pa.array(links[at]), pa.array(nodes[labels[at]])],
                           names=["node", "links", "root"]) if len(at) else None


def compare_parts(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by prefix and parts, and compares each run of equal ones."""
    keys, held = ("prefix", "first", "second"), []

    def settled():
        whole = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
        found = compare_part(whole, similarity) if len(whole["node"]) > 1 else None
        held.clear()
        if found:
            yield found

    for batch in batches:
        columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        turn = np.zeros(batch.num_rows, bool)
        for key in keys:
            turn[1:] |= columns[key][1:] != columns[key][:-1]
        cuts = np.flatnonzero(turn)
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = {n: c[begin:end] for n, c in columns.items()}
            if held and any(held[-1][k][0] != part[k][0] for k in keys):
                yield from settled()
            held.append(part)
    if held:
        yield from settled()


def candidates(classes: DataFrame, tables: int) -> DataFrame:
    """Where each class is compared: (node, lowest, places), prefixes shared with others only."""
    trees = range(tables)
    shared = (classes.select(F.explode("prefixes").alias("prefix")).groupBy("prefix")
              .count().filter("count > 1").select("prefix"))
    under = (classes.select("node", "n_words", "prefixes", F.posexplode("prefixes").alias("tree", "prefix"))
             .join(shared, "prefix"))
    met = written(under, "shared-prefixes")
    spread = [(F.min(F.col("prefixes")[t]) == F.max(F.col("prefixes")[t])) for t in trees]
    # The first tree in which all texts under a prefix meet; later ones need no comparison.
    needed = (met.groupBy("prefix", "tree")
              .agg(F.coalesce(*[F.when(s, F.lit(t)) for t, s in enumerate(spread)]).alias("first_tree"),
                   F.ceil(F.sum(F.col("n_words").cast("long")) / PART).cast("int").alias("parts"))
              .filter("first_tree = tree").select("prefix", "parts"))
    own = F.pmod(F.xxhash64("node", "prefix"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (met.join(needed, "prefix").select("node", "prefix", "tree", own.alias("side"), other.alias("other"))
            .groupBy("node").agg(F.collect_list(F.struct(
                "prefix", "tree", "side", F.least("side", "other").alias("first"),
                F.greatest("side", "other").alias("second"))).alias("places")))


def link_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of all documents (``doc_id``, ``text``) by Jaccard similarity.

    One row per input row: ``class_id`` is shared by texts with the same words (null
    without words), ``n_links`` counts the other rows at least this similar, copies
    included, ``component_id`` is the smallest ``doc_id`` reachable over links, ``kept``
    marks one row of each group.  Texts of fewer than five words are one shingle; null
    and wordless texts link with nothing.
    """
    sketches = written(docs.select("doc_id", sketcher(similarity)("text").alias("s"))
                       .select("doc_id", "s.*"), "document-sketches")
    tables = tables_needed(similarity, prefix_depth(similarity))
    classes = written(
        sketches.filter("node is not null").groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"),
             F.first("n_words").alias("n_words"), F.first("prefixes").alias("prefixes")),
        "document-classes")
    chosen = written(classes.join(candidates(classes, tables), "node"), "candidates")
    sets = F.arrow_udf(shingle_sets, "node long, shingles binary").asNondeterministic()
    texts = (docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("lowest")))
             .withColumn("own", sets("text")).filter("own.node = node")
             .select("node", "copies", "prefixes", "places", "own.shingles"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (texts.select("node", "copies", "prefixes", "shingles", F.inline("places"))
             .repartition(parts, "prefix", "first", "second")
             .sortWithinPartitions("prefix", "first", "second")
             .mapInArrow(lambda batches: compare_parts(batches, similarity), FOUND))
    groups = linked_groups(classes.select("node", "copies", "lowest"),
                           written(found, "document-links"))
    return (sketches.select("doc_id", "node").join(groups, "node", "left")
            .select("doc_id", F.col("node").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The same columns with one row of each group of near copies, that of the smallest id.

    Texts without words stay.  Rows with the same id and the same words stay once.
    """
    sets = F.arrow_udf(lambda texts: pa.array([word_key(word_hashes(t or "")) for t in
                                               texts.to_pylist()], pa.int64()), "long")
    kept = written(link_documents(docs, similarity).filter("kept")
                   .select(F.struct("doc_id", "class_id").alias("kept_row")).distinct(), "kept-documents")
    rows = docs.select(F.struct("*").alias("own"), F.struct(
        "doc_id", sets.asNondeterministic()("text").alias("class_id")).alias("kept_row"))
    return rows.join(kept, "kept_row").dropDuplicates(["kept_row"]).select("own.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of all documents with a Jaccard similarity of 0.8 or more."""
    return link_documents(documents(spark, data_dir))
