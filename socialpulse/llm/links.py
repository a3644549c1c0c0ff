"""From links between classes of equal items to groups: counts, components, lowest ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.corpus import written

#: A node with more than this share of all links, 1 in ``HUBS``, is a hub.
HUBS = 1000


def join_labels(labels: np.ndarray, row: int, others: np.ndarray) -> None:
    """Gives ``row``, ``others`` and all that share their labels the lowest of these labels."""
    found = np.append(labels[others], labels[row])
    low = found.min()
    if (found != low).any():
        labels[np.isin(labels, found)] = low


def with_lowest(edges: DataFrame, size: int) -> DataFrame:
    """The ``edges`` (a, b), each with the smallest ``b`` of its ``a`` as ``low``.

    A hub may have most of the links.  Its links are not gathered: the lowest neighbour is
    found by partial minima and broadcast to them.  Only nodes with more than one link in
    ``HUBS`` of all ``size`` are hubs, so there are fewer than ``HUBS``.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    hubs = lowest.filter(F.col("n") * HUBS > F.lit(size)).select("a", F.col("low").alias("hub_low"))
    marked = edges.join(F.broadcast(hubs), "a", "left")
    others = marked.filter("hub_low is null").select("a", "b").join(lowest.select("a", "low"), "a")
    return others.union(marked.filter("hub_low is not null").select("a", "b", "hub_low"))


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (a, b) reaches, as (node, root).

    Alternates two steps until nothing changes: link every larger neighbour of a node to
    the node's lowest neighbour, then every lower one.  A path of n nodes takes about
    log n rounds.  Nodes that are lowest themselves are left out.
    """
    now = written(edges.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    mark = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if size == mark or not size[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = size
        both = with_lowest(now.union(now.select("b", "a")), 2 * size[0])
        up = both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        pairs = with_lowest(up, size[0])
        now = written(pairs.select("a", "low").union(pairs.select("b", "low")).toDF("a", "b")
                      .filter("a != b").distinct(), "components")


def linked_groups(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Links and component of every class with a link or with copies.

    ``classes`` has (node, copies, lowest): how many rows share the class and the
    smallest id among them.  ``found`` has (node, links, root), possibly several rows per
    node: rows of other classes it links with, and a node of the same component.
    Returns (node, n_links, component_id), ``n_links`` counting the class's own copies too.
    """
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    joined = (classes.join(links, "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    lowest = (joined.filter("links > 0").groupBy("root").agg(F.min("lowest").alias("first")))
    return (joined.join(lowest, "root", "left")
            .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("first", "lowest").alias("component_id")))
