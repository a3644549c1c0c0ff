"""Toxicity scores by logistic regression on hashed word n-grams, learned by FTRL-proximal.

Features are the words, their first letters (so inflected forms meet), pairs of
neighbours and pairs with one word between.  FTRL-proximal gives each weight its own
learning rate and keeps most of them at exactly zero, so the model is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import bounded_sample, documents, fold, sampled_texts, written
from socialpulse.llm.text_codes import (BASE, codes, mixed, running_hash, span_hashes, word_spans)
from socialpulse.sources.tables import read_raw

BITS = 20
STEM = 4


@dataclass
class SparseModel:
    """Places and values of the weights that are not zero, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        full = np.zeros(1 << BITS)
        full[self.places] = self.weights
        return full


def features(text: str) -> np.ndarray:
    """Distinct places of a text's words, stems, neighbouring pairs and skip pairs."""
    points = codes(text.lower())
    starts, ends = word_spans(points)
    if len(starts) == 0:
        return np.zeros(0, np.int64)
    total = running_hash(points)
    words = span_hashes(total, starts, ends)
    stems = span_hashes(total, starts, np.minimum(ends, starts + STEM))
    pairs = [words[:-gap] * np.uint64(BASE) + words[gap:] + np.uint64(gap)
             for gap in (1, 2) if len(words) > gap]
    hashes = np.concatenate([words, mixed(stems + np.uint64(3)), *map(mixed, pairs)])
    seen = np.zeros(1 << BITS, bool) if len(hashes) > 1 << 17 else None
    places = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    if seen is None:
        return np.unique(places)
    seen[places] = True
    return np.flatnonzero(seen)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 5, rate: float = 1.0,
         smooth: float = 1.0, l1: float = 3.0, l2: float = 0.1) -> SparseModel:
    """Weights after ``passes`` over the rows, one step per row and coordinate."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 1.0

    def weights(at) -> np.ndarray:
        pull = z[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((smooth + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += error * error
            z[at] += error - (np.sqrt(n[at]) - root) / rate * w
            bias_n += error * error
            bias -= rate * error / np.sqrt(bias_n)
    every = weights(slice(None))
    places = np.flatnonzero(every)
    return SparseModel(places, every[places], bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> SparseModel | None:
    """Learns from at most ``per_label`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; a key labelled twice counts with its larger
    label.  Training is one task over the bounded sample; only the weights that are not
    zero come to the driver.  Without labels of both classes: None.
    """
    sample = written(sampled_texts(docs, bounded_sample(labels, "doc_id", "toxic", per_label)),
                     "toxicity-sample")

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"]).sample(frac=1, random_state=7)
        if rows["toxic"].nunique() < 2:
            return pd.DataFrame({"places": [], "weights": [], "intercept": []})
        model = ftrl([features(t) for t in rows["text"]], rows["toxic"].to_numpy(float))
        return pd.DataFrame([(model.places, model.weights, model.intercept)],
                            columns=["places", "weights", "intercept"])

    found = (sample.groupBy()
             .applyInPandas(trained, "places array<long>, weights array<double>, intercept double")
             .first())
    return SparseModel(np.array(found.places, np.int64), np.array(found.weights),
                       found.intercept) if found else None


def toxicity_of(model: SparseModel | None):
    """A column function: text to its probability of being toxic.

    A null or empty text has the probability of the intercept alone; without a model, 0.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        weights = known.dense() if known else None
        for texts in batches:
            if known is None:
                yield pa.array(np.zeros(len(texts)))
                continue
            sums = [weights[features(t or "")].sum() for t in texts.to_pylist()]
            logits = np.array(sums, float) + known.intercept
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    shared = SparkSession.active().sparkContext.broadcast(model)
    return score.asNondeterministic()


def score_toxicity(spark: SparkSession, data_dir: str, folds: int = 3, held_out: int = 1,
                   threshold: float = 0.7) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_raw(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.filter(fold(F.col("doc_id"), folds) != held_out))
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        toxicity_of(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
