"""The prefix trie against one built from all prefixes.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from socialpulse.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, part int"


def every_node(turns):
    """All nodes as the operator returns them, from a map of prefixes to members."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        yield prefix
        for child in children[prefix]:
            yield from below(child)

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
             sum(not children[b] for b in below(p)),
             sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below(p) if b),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if turns[c] == p).encode()).hexdigest())
            for p, m in members.items()}


@pytest.mark.parametrize("ranges", ["1", "3", "40"])
def test_trie_equals_all_prefixes(spark, ranges):
    rng = random.Random(8)
    openings = [[("user", f"made up {i}")] * n for i, n in enumerate((1, 2, 5))]
    turns = {i: tuple(rng.choice(openings) + [("assistant", rng.choice(["yes", "no no", ""]))
                                              for _ in range(rng.randrange(5))]) for i in range(600)}
    turns |= {i: turns[1] for i in range(1000, 1700)} | {5000: ()}
    table = spark.createDataFrame([(c, [{"role": r, "text": t} for r, t in own]) for c, own in turns.items()],
                                  "conv_id long, turns array<struct<role: string, text: string>>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = prefix_trie.prefix_trie(table.union(table.limit(5))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == every_node(turns)


def test_turns_of_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 2, "user", "b"), (1, 1, None, "a"), (1, 1, None, "a"), (None, 0, "user", "x"),
            (2, None, None, None), (3, 0, "", ""), (4, 0, "user", "long " * 50_000)]
    table = prefix_trie.conversation_turns(spark.createDataFrame([(*r, "p", 7) for r in rows], TURNS))
    turns = {r.conv_id: tuple(tuple(t) for t in r.turns) for r in table.collect()}
    assert turns[1] == (("user", ""), ("", "a"), ("", "a"), ("user", "b")) and turns[2] == turns[3] == (("", ""),)
    assert {tuple(r) for r in prefix_trie.prefix_trie(table).collect()} == every_node(turns)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
