"""Learned scores and mixing weights against plain versions of their formulas."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from socialpulse.llm import language, mixing, quality, toxicity
from tests.llm.test_models import SENTENCES


def test_line_marginals_equal_those_over_all_labelings():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 0, 1, 5])
    scores, steps = rng.normal(size=lengths.sum()), rng.normal(size=(2, 2))
    found, pairs = quality.marginals(scores, steps, lengths)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for length in lengths[lengths > 0]:
        total, lines, moves = 0.0, np.zeros((length, 2)), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(length)):
            # Label 1 is a bad line, whose log-odds are the score.
            weight = math.exp(sum(s * y for s, y in zip(scores[at:at + length], labels))
                              + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            lines[range(length), labels] += weight
            for pair in zip(labels, labels[1:]):
                moves[pair] += weight
        expected.append(lines / total)
        expected_pairs += moves / total
        at += length
    assert np.allclose(found, np.vstack(expected)) and np.allclose(pairs, expected_pairs)


def plain_ftrl(rows, labels, passes, rate=1.0, smooth=1.0, l1=3.0, l2=0.1):
    """The published update, one coordinate at a time; the intercept has a plain decaying rate."""
    z, n, bias, bias_n = defaultdict(float), defaultdict(float), 0.0, 1.0

    def weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((smooth + math.sqrt(n[i])) / rate + l2)

    for _ in range(passes):
        for row, label in zip(rows, labels):
            weights = {i: weight(i) for i in row}
            error = 1 / (1 + math.exp(-(bias + sum(weights.values())))) - label
            for i in row:
                step = (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / rate
                z[i] += error - step * weights[i]
                n[i] += error**2
            bias_n += error**2
            bias -= rate * error / math.sqrt(bias_n)
    return {i: weight(i) for i in z if weight(i)}, bias


def test_toxicity_weights_equal_the_plain_update():
    rng = random.Random(1)
    rows = [sorted(rng.sample(range(60), 8)) for _ in range(300)]
    labels = [float(sum(i < 15 for i in row) > 2) for row in rows]
    model = toxicity.ftrl([np.array(r) for r in rows], np.array(labels), passes=3)
    weights, bias = plain_ftrl(rows, labels, 3)
    assert dict(zip(model.places.tolist(), model.weights)) == pytest.approx(weights)
    assert model.intercept == pytest.approx(bias) and 0 < len(weights) < 60


def test_toxicity_of_texts_kept_out_of_learning(corpus, spark):
    # "florb", "grizzent" and "snuvvel" stand in for insults.
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=30)
        if i % 3 == 0:
            text.insert(rng.randrange(30), rng.choice(["florb", "grizzent", "snuvvel"]))
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows[:600]], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(corpus(rows), labels)
    found = {r.doc_id: r.s >= 0.7 for r in corpus(rows[600:]).select("doc_id", toxicity.toxicity_of(model)("text").alias("s")).collect()}
    toxic = [found[i] for i in found if i % 3 == 0]
    assert sum(toxic) >= 0.9 * len(toxic) and not any(found[i] for i in found if i % 3)


def test_language_is_that_of_the_nearest_centroid(corpus):
    model = language.fit_languages(corpus([(i, t, lang, "a") for i, (lang, t) in enumerate(SENTENCES.items())]))
    texts = [" ".join(random.Random(i).sample(" ".join(SENTENCES.values()).split(), 6)) for i in range(40)]
    found = {r.doc_id: r.f for r in corpus(list(enumerate(texts))).select("doc_id", language.language_of(model)("text").alias("f")).collect()}
    for i, text in enumerate(texts):
        places, counts = language.trigram_counts(text)
        values = {int(p): (1 + math.log(c)) * model.idf[p] for p, c in zip(places, counts)}
        norm = math.sqrt(sum(v * v for v in values.values()))
        cosines = [sum(v * c[p] for p, v in values.items()) / norm for c in model.centroids]
        assert found[i].score == pytest.approx(max(cosines))
        assert cosines[model.languages.index(found[i].lang_pred)] == pytest.approx(max(cosines))


def entropy(weights):
    return -sum(w * math.log(w) for w in weights)


@pytest.mark.parametrize("repeats,target", [(2.0, None), (1.5, None), (1e9, None), (1.5, 1.0), (1.5, 1.3)])
def test_mixing_weights_equal_a_search_over_exponents(corpus, repeats, target):
    sizes = {"a": 400, "b": 150, "c": 40, "d": 10}
    rows = [(i * 10 + n, "three words each", "en", s) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    found = {r._source: r for r in mixing.source_weights(mixing.placed(corpus(rows)), repeats, target).collect()}
    shares = {s: size / 600 for s, size in sizes.items()}

    def weights(power):
        total = sum(p**power for p in shares.values())
        return {s: p**power / total for s, p in shares.items()}

    def holds(power):
        now = weights(power)
        if target is not None:
            return entropy(now.values()) <= target
        # How often the smallest source is read for each time that the largest is.
        return now["d"] / shares["d"] <= repeats * now["a"] / shares["a"] * (1 + 1e-9)

    flattest = next(power for power in np.linspace(0, 1, 20_001) if holds(power))
    assert {s: r.weight for s, r in found.items()} == pytest.approx(weights(flattest), abs=1e-3)
    assert sum(r.weight for r in found.values()) == pytest.approx(1)
