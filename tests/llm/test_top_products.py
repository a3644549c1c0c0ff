"""The largest products against all of them."""

from __future__ import annotations

import numpy as np
import pytest

from socialpulse.llm import top_products

ROWS = "vec_id long, embedding array<float>, length double, block int"


def table(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 1.0, 2)
                                  for i, v in rows], ROWS)


def all_products(asked, rows, k):
    """Every product of whole numbers, the best k by score and id."""
    whole = [(i, [int(np.floor(float(np.float32(x)) * 1024)) for x in v]) for i, v in rows]
    fixed = dict(whole)
    found = set()
    for query in asked:
        scores = sorted((-sum(a * b for a, b in zip(fixed[query], v)), i) for i, v in whole if i != query)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_results_equal_all_products(spark, monkeypatch, spread):
    for name, value in (("BUCKET", 16), ("PILOTS", 20), ("BLOCK", 400)):
        monkeypatch.setattr(top_products, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    vectors = [c * rng.lognormal(sigma=1.0) + rng.normal(scale=spread, size=6) for c in centres for _ in range(60)]
    rows = list(enumerate(vectors + vectors[:1] * 90 + [np.zeros(6)] * 3))
    asked = [0, 1, 70, 130, 200, 299, 310, 391]
    every = table(spark, rows)
    found = top_products.largest_products(every.filter(every.vec_id.isin(asked)), every, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(all_products(asked, rows, 7))


def test_narrow_thresholds_search_by_coordinate():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 5)).round(2) * 100
    block = top_products.Block(np.arange(400), rows)
    best = top_products.Best(3, np.array([0.97 * np.linalg.norm(rows[7]) * block.lengths[0]]))
    block.search(np.array([-1]), rows[7:8], best)
    assert block.sorted
    reached = {i for i in range(400) if rows[i] @ rows[7] >= best.least[0]}
    assert {i for _, i in best.rows[0]} >= reached


def test_odd_vectors_take_no_part(spark):
    odd = [(1, None), (2, [float("nan"), 1]), (3, [None, 1]), (4, [float("inf"), 1]), (None, [9, 9]), (5, []), (6, [1, 2, 3])]
    rows = table(spark, odd + [(10, [1, 1]), (11, [2, 1]), (12, [2, 1]), (12, [2, 1]), (13, [1e6, 1e6])])
    found = sorted(map(tuple, top_products.largest_products(rows, rows).filter("query_id in (1, 2, 3, 4, 5, 6, 10)").collect()))
    unit = 1024 * 1024
    assert found == [(10, 1, 13, 2_000_000 * unit), (10, 2, 11, 3 * unit), (10, 3, 12, 3 * unit), (10, 4, 12, 3 * unit)]
    assert top_products.largest_products(rows.limit(0), rows).count() == 0
    assert top_products.largest_products(rows, rows.limit(0)).count() == 0
