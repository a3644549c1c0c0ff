"""The prefix trie of conversations: what they share from their first turn on.

Each conversation becomes a path of turn hashes.  Sorted paths are cut into ranges, and in
each range neighbours are joined by union-find, those with the longest common prefix first:
every component is a subtree, and every merge a node where paths part.  Nodes whose prefix
goes on in the next range are only partly known there.  Their counts add up, so each range
hands on just these nodes, at most one path on either side, and they are summed by prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialpulse.llm.corpus import written

#: Characters of one turn's hash in a path.
TURN = 32
#: Conversation ids are gathered in spans of this many, so that no row holds more.
SPAN = 256
WORD = r"[^\x20\x09-\x0D]+"

CLASS = "path string, words array<int>, n long, lowest long, ends string"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends string, prefix string, parent string")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role, text), in order of ``turn``, null first.

    A null role or text becomes empty; equal turns are ordered by role and text.  Rows without
    ``conv_id`` belong to no conversation and are left out.
    """
    place = F.struct(F.col("turn").isNotNull().alias("placed"), "turn",
                     *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(place)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's turn hashes as one string, and the words of its turns."""
    def key(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, TURN)

    return conversations.filter("conv_id is not null").select(
        "conv_id", F.array_join(F.transform("turns", key), "").alias("path"),
        F.transform("turns", lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD))).alias("words"))


def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and span; ``ends`` hashes all ids in order."""
    schema = pa.schema([("path", pa.string()), ("words", pa.list_(pa.int32())), ("n", pa.int64()),
                        ("lowest", pa.int64()), ("ends", pa.string())])
    held = None

    def settled():
        return {k: v.hexdigest() if k == "ends" else v for k, v in held.items()}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and held["path"] == row["path"]:
                held["n"] += row["n"]
                held["ends"].update(f",{row['ids']}".encode())
                continue
            if held:
                done.append(settled())
            held = {k: row[k] for k in ("path", "words", "n", "lowest")} | {"ends": hashlib.sha256(row["ids"].encode())}
        yield pa.RecordBatch.from_pylist(done, schema)
    if held:
        yield pa.RecordBatch.from_pylist([settled()], schema)


def shared_turns(one: str | None, other: str | None) -> int:
    """Length of the common prefix in turns; -1 if there is no such path."""
    if one is None or other is None:
        return -1
    depth = 0
    while len(one) > depth * TURN and one[depth * TURN:(depth + 1) * TURN] == other[depth * TURN:(depth + 1) * TURN]:
        depth += 1
    return depth


def prefix_keys(path: str, depth: int) -> list[str]:
    """Hashes of the path's prefixes of 0 to ``depth`` turns."""
    keys = [""]
    for at in range(0, depth * TURN, TURN):
        keys.append(hashlib.sha256((keys[-1] + path[at:at + TURN]).encode()).hexdigest())
    return keys


class Forest:
    """The nodes of one range of sorted, distinct paths.

    A component covers neighbouring paths and stands at the depth of the node they share.  It
    holds the sums of its subtree; ``waiting`` are nodes whose parent is still to come.
    """

    def __init__(self, rows: list[dict]):
        self.rows, last = rows, len(rows) - 1
        self.near = [shared_turns(rows[0]["before"], rows[0]["path"]),
                     *(shared_turns(a["path"], b["path"]) for a, b in zip(rows, rows[1:])),
                     shared_turns(rows[last]["path"], rows[last]["after"])]
        self.keys = [prefix_keys(rows[0]["path"], self.near[0]), prefix_keys(rows[last]["path"], self.near[-1])]
        self.above = list(range(len(rows)))
        self.nodes: list[dict] = []
        self.parts = [{"first": i, "last": i, "depth": len(r["words"]), "n": r["n"], "lowest": r["lowest"], "saved": 0,
                       "leaves": int(self.near[i + 1] < len(r["words"])), "children": 0, "ends": r["ends"], "waiting": []}
                      for i, r in enumerate(rows)]

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def lift(self, part: dict, depth: int) -> None:
        """Adds the nodes from where the component stands up to just below ``depth``."""
        words = self.rows[part["first"]]["words"]
        while part["depth"] > depth:
            at = part["depth"]
            old = part["first"] == 0 and at <= self.near[0]
            going_on = part["last"] == len(self.rows) - 1 and at <= self.near[-1]
            prefix = self.keys[0][at] if old else self.keys[1][at] if going_on else None
            if at:
                # Summed over ranges, a node's words count for each member but one.
                part["saved"] += words[at - 1] * (part["n"] - (not old))
            node = {"conv_id": part["lowest"], "depth": at, "parent_conv_id": None, "n_convs": part["n"],
                    "n_children": part["children"], "n_leaves": part["leaves"], "saved_tokens": part["saved"],
                    "ends": part["ends"], "prefix": prefix, "parent": None}
            for child in part["waiting"]:
                child["parent_conv_id"], child["parent"] = (part["lowest"], None) if prefix is None else (None, prefix)
            self.nodes.append(node)
            part.update(depth=at - 1, children=int(not old), ends=None, waiting=[node])

    def join(self, one: dict, other: dict) -> dict:
        """The component of two neighbours that stand at the same depth."""
        more, fewer = sorted((one["waiting"], other["waiting"]), key=len, reverse=True)
        more.extend(fewer)
        return {"first": one["first"], "last": other["last"], "depth": one["depth"], "waiting": more,
                "lowest": min(one["lowest"], other["lowest"]), "ends": one["ends"] or other["ends"],
                **{k: one[k] + other[k] for k in ("n", "saved", "leaves", "children")}}

    def grown(self) -> list[dict]:
        """All nodes, after joining neighbours by descending depth."""
        for i in sorted(range(1, len(self.rows)), key=lambda i: -self.near[i]):
            left, right = self.root(i - 1), self.root(i)
            self.lift(self.parts[left], self.near[i])
            self.lift(self.parts[right], self.near[i])
            self.above[right] = left
            self.parts[left] = self.join(self.parts[left], self.parts[right])
        self.lift(self.parts[self.root(0)], -1)
        return self.nodes


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each range, from rows sorted by range and path."""
    held: list[dict] = []
    types = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in NODE.split(", "))])
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["part"] != row["part"]:
                yield pa.RecordBatch.from_pylist(Forest(held).grown(), schema)
                held = []
            held.append(row)
    if held:
        yield pa.RecordBatch.from_pylist(Forest(held).grown(), schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations`` (``conv_id``, ``turns`` of role and text).

    A node is a distinct sequence of first turns, the root that of none; its members are the
    conversations starting with it.  Per node: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (words that need not be
    read again when members share turns, over the subtree) and ``ends_sha256``, the SHA-256
    of the members that end here, by id and joined by commas.

    Conversations without turns are members of the root.  Rows without ``conv_id`` are left
    out, repeated rows count once, and no conversations give no nodes.
    """
    spans = (paths(conversations).groupBy("path", F.floor(F.col("conv_id") / SPAN).alias("span"))
             .agg(F.first("words").alias("words"), F.array_sort(F.collect_set("conv_id")).alias("ids"))
             .select("path", "span", "words", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("lowest"),
                     F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = written(spans.repartitionByRange(parts, "path").sortWithinPartitions("path", "span")
                     .mapInArrow(classes, CLASS).withColumn("part", F.spark_partition_id()), "conversation-paths")
    # One row per range, so this window is as small as the number of ranges.
    order = Window.orderBy("part")
    edges = (placed.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("part", "first", "last", F.lag("last").over(order).alias("before"),
                     F.lead("first").over(order).alias("after")))
    nodes = written(
        placed.join(edges, "part")
        .select("part", "path", "words", "n", "lowest", "ends", F.when(F.col("path") == F.col("first"), F.col("before")).alias("before"),
                F.when(F.col("path") == F.col("last"), F.col("after")).alias("after"))
        .repartition(parts, "part").sortWithinPartitions("part", "path").mapInArrow(forests, NODE), "trie-nodes")
    merged = written(nodes.filter("prefix is not null").groupBy("prefix", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "trie-borders")
    every = nodes.filter("prefix is null").drop("prefix").unionByName(
        merged.drop("prefix"), allowMissingColumns=True)
    known = merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above"))
    return every.join(known, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
