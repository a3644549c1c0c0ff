"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed into
``FEATURES`` places.  Each language has several centroids, found by clustering its
sample, so that one label may cover different kinds of text.  The nearest centroid by
cosine gives the language; a text too far from all of them is rejected.  How far is too
far follows from labelled texts that were kept out of the clustering.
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
from socialpulse.llm.text_codes import LETTER_CODES, codes, flagged, mixed

FEATURES = 1 << 13
#: Distinct trigrams at which a text reaches about 70 % of the cosine of a very long one.
HALF_WAY = 250
#: A text is rejected below this share of the cosine that all but ``LOWEST`` of its language reach.
SHARE = 0.4
LOWEST = 0.05
#: The limit of a language with too few texts to keep any out.
LEAST = 0.3
PREDICTION = "lang_pred string, score double, rejected boolean"


@dataclass
class LanguageModel:
    """Weights of the features, and a unit vector, language and limit of ``closeness`` per centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: list[float]


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and counts of the letter trigrams of a text; other characters act as one space."""
    points = codes(text.lower())
    letters = flagged(points, LETTER_CODES)
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0)
    kept = letters | np.append(True, letters[:-1])
    points = np.concatenate(([0], np.where(letters, points, 0)[kept], [0])).astype(np.uint64)
    grams = points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:]
    counts = np.bincount((mixed(grams) >> np.uint64(51)).astype(np.int64), minlength=FEATURES)
    places = np.flatnonzero(counts)
    return places, counts[places]


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the normalised TF-IDF vector."""
    places, counts = trigram_counts(text)
    values = (1 + np.log(counts)) * idf[places]
    return places, values / max(np.linalg.norm(values), 1e-12)


def closeness(cosine: float | np.ndarray, trigrams: int | np.ndarray) -> float | np.ndarray:
    """The cosine as a share of what a text with so many distinct trigrams can reach.

    Short texts hold few of their language's trigrams, so their cosines are low in any case.
    """
    return cosine / np.sqrt(trigrams / (trigrams + HALF_WAY))


def clustered(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, started from vectors far from those before."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1)
        centres = sums[norms > 0] / norms[norms > 0, None]
    return centres


def closeness_limit(vectors: np.ndarray, clusters: int, folds: int = 4) -> float:
    """The closeness below which a text is unlike these, from those kept out of a clustering."""
    out = np.arange(len(vectors)) % folds == folds - 1
    if not out.any():
        return LEAST
    cosines = (vectors[out] @ clustered(vectors[~out], clusters).T).max(1)
    return SHARE * float(np.quantile(closeness(cosines, (vectors[out] > 0).sum(1)), LOWEST))


def fit_languages(docs: DataFrame, per_language: int = 400, clusters: int = 4
                  ) -> LanguageModel | None:
    """Learns from at most ``per_language`` documents of each ``lang``.

    The sample is the rows with the smallest key hashes.  Clustering runs as one task
    per language; only centroids, limits and feature counts come to the driver.  Without
    labelled texts: None.
    """
    sample = written(sampled_texts(docs, bounded_sample(docs, "doc_id", "lang", per_language)),
                     "language-sample")

    def features_of(rows: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(FEATURES)
        for text in rows["text"]:
            seen[trigram_counts(text)[0]] += 1
        return pd.DataFrame({"n": [len(rows)], "seen": [seen]})

    counts = sample.groupBy("lang").applyInPandas(features_of, "n long, seen array<double>").collect()
    if not counts:
        return None
    total = sum(r.n for r in counts)
    idf = np.log((1 + total) / (1 + np.sum([r.seen for r in counts], axis=0))) + 0.1

    def centroids_of(rows: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros((len(rows), FEATURES))
        for i, text in enumerate(rows["text"]):
            places, values = vector(text, idf)
            dense[i, places] = values
        dense = dense[dense.any(axis=1)]
        if len(dense) == 0:
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        least = closeness_limit(dense, clusters)
        return pd.DataFrame([(rows["lang"].iloc[0], c, least) for c in clustered(dense, clusters)],
                            columns=["lang", "centroid", "least"])

    found = (sample.groupBy("lang")
             .applyInPandas(centroids_of, "lang string, centroid array<double>, least double").collect())
    if not found:
        return None
    found.sort(key=lambda r: r.lang)
    return LanguageModel(idf, np.array([r.centroid for r in found]), [r.lang for r in found],
                         [r.least for r in found])


def language_of(model: LanguageModel | None):
    """A column function: text to ``lang_pred``, ``score`` (cosine) and ``rejected``.

    A null text, one without letters and any text without a model is ``und``, scored 0
    and rejected.
    """
    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                places, values = vector(text or "", known.idf) if known else ((), ())
                if len(places) == 0:
                    rows.append(("und", 0.0, True))
                    continue
                cosines = known.centroids[:, places] @ values
                best = int(cosines.argmax())
                score = float(min(max(cosines[best], 0.0), 1.0))
                rows.append((known.languages[best], score,
                             bool(closeness(score, len(places)) < known.least[best])))
            lang, score, rejected = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["lang_pred", "score", "rejected"])

    shared = SparkSession.active().sparkContext.broadcast(model)
    return predict.asNondeterministic()


def identify_languages(spark: SparkSession, data_dir: str, folds: int = 4, held_out: int = 2
                       ) -> DataFrame:
    """The language of every document, learned from the folds that are not held out.

    ``rejected`` marks texts unlike every learned language.  Rows with a null
    ``doc_id`` belong to the fold of an empty key and are never learned from.
    """
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    out = fold(F.col("doc_id"), folds) == held_out
    model = fit_languages(docs.filter(~out))
    return (docs.select("doc_id", out.alias("held_out"), language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.*"))
