"""Document quality from a linear-chain conditional random field over its lines.

Every line that is not blank is labelled good or bad from its own features, those of
the lines around it and the labels beside it.  Forward-backward passes give each
line's probability of being good; their mean, weighted by line length, is the share of
the text that reads well, from which the document's score follows.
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
from socialpulse.llm.text_codes import (LETTER_CODES, WORD_CODES, codes, flagged, running_hash,
                                        span_hashes)
from socialpulse.sources.tables import read_raw

#: Upper-case letters and blanks of the basic plane.
UPPER_CODES = np.fromiter((chr(i).isupper() for i in range(1 << 16)), bool, 1 << 16)
BLANK_CODES = np.fromiter((chr(i).isspace() for i in range(1 << 16)), bool, 1 << 16)

OWN_FEATURES = 8


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that ``inside`` marks."""
    turns = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines of ``text`` that hold more than blanks.

    Shares of letters, capitals, digits and other signs; how many words there are, how
    long they are, how many differ, and how many repeat the word before.
    """
    points = codes(text)
    blank = BLANK_CODES[np.minimum(points, 0xFFFF)] & (points <= 0xFFFF)
    starts, ends = spans(~blank)
    if len(starts) == 0:
        return np.zeros((0, OWN_FEATURES)), np.zeros(0)
    breaks = np.flatnonzero(points == 10)
    line = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], ends[last]

    def count(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return total[end] - total[begin]

    letters = flagged(points, LETTER_CODES)
    upper = UPPER_CODES[np.minimum(points, 0xFFFF)]
    known = flagged(points, WORD_CODES)
    words = span_hashes(running_hash(points), starts, ends)
    number = last - first + 1.0
    line = np.repeat(np.arange(len(first)), last - first + 1)
    order = np.lexsort((words, line))
    same = (words[order][1:] == words[order][:-1]) & (line[order][1:] == line[order][:-1])
    repeats = np.bincount(line[order][1:][same], minlength=len(first))
    again = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    doubled = np.bincount(line[1:][again], minlength=len(first))
    size, n_letters, n_known, n_blank = end - begin, count(letters), count(known), count(blank)
    inked = np.maximum(size - n_blank, 1)
    return np.column_stack([
        n_letters / inked, count(upper) / np.maximum(n_letters, 1), (n_known - n_letters) / inked,
        (inked - n_known) / inked, np.log1p(number), np.log1p(inked / number),
        repeats / number, doubled / number]), size.astype(float)


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the lines before and after it."""
    if len(rows) == 0:
        return np.zeros((0, 3 * OWN_FEATURES))
    return np.hstack([rows, np.vstack([rows[:1], rows[:-1]]), np.vstack([rows[1:], rows[-1:]])])


@dataclass
class LineModel:
    """Weights of the (scaled) features for a bad line, label transitions and the final scale."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return np.hstack([(rows - self.middle) / self.spread, np.ones((len(rows), 1))])


def marginals(scores: np.ndarray, steps: np.ndarray, lengths: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of both labels for each line, and expected counts of label pairs.

    ``scores`` are the log-odds of a bad line for documents one after another,
    ``lengths`` their numbers of lines.  All documents advance together, line by line.
    """
    order = np.argsort(-lengths, kind="stable")
    begin = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    moves = np.exp(steps)
    emit = 1 / (1 + np.exp(np.column_stack([scores, -scores]).clip(-30, 30)))
    ahead, back, pairs = emit.copy(), np.ones_like(emit), np.zeros((2, 2))
    for t, n in enumerate(running):
        at = begin[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begin[:running[t]] + t
        coming = emit[at] * back[at]
        joint = ahead[at - 1][:, :, None] * moves * coming[:, None, :]
        total = joint.sum((1, 2), keepdims=True)
        pairs += (joint / total).sum(0)
        back[at - 1] = coming @ moves.T
        back[at - 1] /= back[at - 1].sum(1, keepdims=True)
    found = ahead * back
    return found / found.sum(1, keepdims=True), pairs


def good_shares(good: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of a good line per document; a half without lines."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    total = np.bincount(owner, sizes, len(lengths))
    return np.where(total > 0, np.bincount(owner, sizes * good, len(lengths))
                    / np.maximum(total, 1), 0.5)


def climb(gradient, start: np.ndarray, rounds: int, rate: float = 0.1) -> np.ndarray:
    """Follows ``gradient`` uphill with steps scaled by its recent size (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        slope = gradient(x)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x += rate * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return x


def train(texts: list[str], labels: np.ndarray, rounds: int = 120, shrink: float = 1e-3
          ) -> LineModel:
    """Fits line labels, starting from those of the documents.

    A low-quality document may hold good lines, so after a first fit its lines keep the
    bad label only where the model agrees, or where no line of the document would.
    """
    read = [line_features(t) for t in texts]
    lengths = np.array([len(s) for _, s in read])
    rows, sizes = np.vstack([with_neighbours(f) for f, _ in read]), np.concatenate([s for _, s in read])
    model = LineModel(rows.mean(0), rows.std(0) + 1e-3, np.zeros(rows.shape[1] + 1), np.zeros((2, 2)))
    x, owner = model.scaled(rows), np.repeat(np.arange(len(texts)), lengths)
    inner = owner[1:] == owner[:-1]
    bad_document = (labels == 0)[owner]
    bad = bad_document.copy()
    state = np.zeros(x.shape[1] + 4)
    for _ in range(2):
        seen = np.zeros((2, 2))
        np.add.at(seen, (bad[:-1][inner].astype(int), bad[1:][inner].astype(int)), 1)

        def gradient(state: np.ndarray) -> np.ndarray:
            found, pairs = marginals(x @ state[:-4], state[-4:].reshape(2, 2), lengths)
            return (np.append(x.T @ (bad - found[:, 1]), (seen - pairs).ravel()) / len(x)
                    - shrink * state)

        state = climb(gradient, state, rounds)
        found = marginals(x @ state[:-4], state[-4:].reshape(2, 2), lengths)[0]
        agreed = bad_document & (found[:, 1] > 0.5)
        bad = agreed | (bad_document & (np.bincount(owner, agreed, len(texts)) == 0)[owner])
    shares = good_shares(found[:, 0], sizes, lengths)

    def fit(line: np.ndarray) -> np.ndarray:
        error = labels - 1 / (1 + np.exp(-(line[0] * shares + line[1]).clip(-30, 30)))
        return np.array([(error * shares).mean(), error.mean()]) - 1e-4 * line

    model.weights, model.steps = state[:-4], state[-4:].reshape(2, 2)
    model.slope, model.offset = map(float, climb(fit, np.array([4.0, -2.0]), 500))
    return model


def scored(model: LineModel, texts: list[str | None]) -> np.ndarray:
    """The probability of good quality for each text."""
    read = [line_features(t or "") for t in texts]
    lengths = np.array([len(s) for _, s in read], int)
    shares = np.full(len(texts), 0.5)
    if lengths.sum():
        x = model.scaled(np.vstack([with_neighbours(f) for f, _ in read]))
        good = marginals(x @ model.weights, model.steps, lengths)[0][:, 0]
        shares = good_shares(good, np.concatenate([s for _, s in read]), lengths)
    return 1 / (1 + np.exp(-(model.slope * shares + model.offset).clip(-30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> LineModel | None:
    """Learns from at most ``per_label`` labelled documents of each class, in one task.

    ``labels`` has ``doc_id`` and ``quality``.  Without labels of both classes: None.
    """
    sample = written(sampled_texts(docs, bounded_sample(labels, "doc_id", "quality", per_label)),
                     "quality-sample")
    shape = "middle array<double>, spread array<double>, weights array<double>, " \
            "steps array<double>, slope double, offset double"

    def trained(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["text"].str.strip() != ""].sort_values(["doc_id", "text"])
        if rows["quality"].nunique() < 2:
            return pd.DataFrame({c.split()[0]: [] for c in shape.split(", ")})
        m = train(list(rows["text"]), rows["quality"].to_numpy())
        return pd.DataFrame([(m.middle, m.spread, m.weights, m.steps.ravel(), m.slope, m.offset)],
                            columns=[c.split()[0] for c in shape.split(", ")])

    found = sample.groupBy().applyInPandas(trained, shape).first()
    return found and LineModel(np.array(found.middle), np.array(found.spread),
                               np.array(found.weights), np.array(found.steps).reshape(2, 2),
                               found.slope, found.offset)


def quality_of(model: LineModel | None):
    """A column function: text to its probability of good quality.

    Texts without a line to judge (null, empty, blank) score as half good and half bad;
    without a model every text scores 0.5.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            known = shared.value
            yield pa.array(scored(known, texts.to_pylist()) if known else np.full(len(texts), 0.5))

    shared = SparkSession.active().sparkContext.broadcast(model)
    return score.asNondeterministic()


def score_quality(spark: SparkSession, data_dir: str, folds: int = 4, held_out: int = 2,
                  threshold: float = 0.7) -> DataFrame:
    """The quality of every document, learned from labels outside the held-out fold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = read_raw(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality(docs, labels.filter(fold(F.col("doc_id"), folds) != held_out))
    return (docs.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        quality_of(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
