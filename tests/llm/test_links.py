"""Near-duplicate joins against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from socialpulse.llm import near_copies, vectors
from socialpulse.llm.links import components


def groups(linked: np.ndarray) -> np.ndarray:
    """Number of the first item that each item reaches."""
    first = np.arange(len(linked))
    while True:
        lower = np.array([min(first[i], first[linked[i]].min(initial=len(first))) for i in range(len(first))])
        if (lower == first).all():
            return first
        first = lower


def test_documents_equal_all_pairs(corpus, odd_rows):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = [w if rng.random() > 0.015 else f"n{rng.randrange(400)}" for w in base]
            texts.append(" ".join(copy))
    rows = list(enumerate(texts + texts[:4]))
    found = sorted(near_copies.link_documents(corpus(rows)).collect(), key=lambda r: r.doc_id)

    def shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    sets = [shingles(t) for _, t in rows]
    linked = np.array([[i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)]
                       for i, a in enumerate(sets)])
    assert [r.n_links for r in found] == linked.sum(1).tolist()
    assert [r.component_id for r in found] == groups(linked).tolist()
    kept = near_copies.without_near_copies(corpus(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups(linked).tolist()))


def test_odd_documents(corpus, odd_rows):
    found = near_copies.link_documents(corpus(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    assert sorted(r.n_links for r in found) == [0] * 6 + [2, 2, 2]
    assert near_copies.link_documents(corpus([])).count() == 0
    assert near_copies.without_near_copies(corpus(odd_rows)).columns == corpus([]).columns


def test_prefixes_shorten_until_the_recall_is_met():
    depth = near_copies.prefix_depth(0.8)
    meet = lambda d: 1 - (1 - 0.8**d) ** near_copies.TREES
    assert meet(depth) >= near_copies.RECALL > meet(depth + 1)


@pytest.mark.parametrize("similarity", [0.8, 0.3])
def test_recall_against_all_pairs(corpus, similarity):
    rng = random.Random(11)
    rows = []
    for base in range(60):
        words = [f"w{rng.randrange(5000)}" for _ in range(120)]
        # Changing one word in n touches up to five shingles.
        every = rng.choice([9, 12, 20, 45, 60])
        rows += [(2 * base, " ".join(words)),
                 (2 * base + 1, " ".join(w if i % every else f"x{rng.randrange(5000)}" for i, w in enumerate(words)))]
    shingles = [{tuple(t.split()[i:i + 5]) for i in range(116)} for _, t in rows]
    linked = {i for i, a in enumerate(shingles) if len(a & shingles[i ^ 1]) >= similarity * len(a | shingles[i ^ 1])}
    found = {r.doc_id for r in near_copies.link_documents(corpus(rows), similarity).filter("n_links > 0").collect()}
    assert found <= linked and len(linked) > 15 and len(found) >= 0.97 * len(linked)


def test_low_similarities_get_more_tables():
    depth = near_copies.prefix_depth(0.3)
    assert depth == 1 and 1 - 0.7 ** near_copies.tables_needed(0.3, depth) >= near_copies.RECALL
    with pytest.raises(ValueError):
        near_copies.tables_needed(0, 1)


def test_clusters_in_a_large_cell_get_parts_of_their_own():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = np.repeat(centres, 30, 0) + rng.normal(scale=0.02, size=(600, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    cells = vectors.Cells(rows[:1], {0: rows[::30]})
    part, away = cells.parts(rows)
    radius = np.array([away[part == p].max() for p in range(cells.count)])
    reached = cells.reached(rows, radius, 0.45)
    assert np.bincount(part).max() == 30 and reached[np.arange(600), part].all()
    assert reached.sum(1).mean() < 3


def test_a_hub_and_long_paths_are_one_component_each(spark):
    rng = random.Random(5)
    hub = [(0 if i % 2 else 9_999, i) for i in range(1, 4000)] + [(0, 9_999)]
    path = [(20_000 + i, 20_001 + i) for i in range(300)]
    edges = hub + path + [(50_000, 50_001), (50_001, 50_000), (60_000, 60_000)]
    rng.shuffle(edges)
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 4000)} | {9_999: 0} | {20_001 + i: 20_000 for i in range(300)} | {50_001: 50_000}
    assert found == expected


@pytest.mark.parametrize("block,pivots", [(32, 1024), (8, 3)])
def test_vectors_equal_all_pairs(spark, monkeypatch, block, pivots):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "PIVOTS", pivots)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = np.vstack([c + rng.normal(scale=s, size=(40, 8)) for c in centres for s in (0.05, 0.4)])
    rows = np.vstack([rows, np.repeat(rows[:1], 50, 0), rows[:9] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] * 8, [1.0, 2.0]]
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)]
                                  + [(1000 + i, r, 1) for i, r in enumerate(odd)],
                                  "vec_id long, embedding array<float>, node int")
    found = {r.vec_id: r for r in vectors.link_vectors(table).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(rows))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == groups(linked).tolist()
    assert all(found[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_vectors_are_stored_once_however_many_they_are_compared_with(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    rows = np.random.default_rng(7).normal(size=(200, 24)).tolist()
    classes = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows)], "node long, vector array<double>, copies long")
    plan = vectors.near_links(classes, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
