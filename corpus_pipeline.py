"""From raw documents to a training mix of token ids, in five stages.

Each stage reads what the one before kept.  ``run`` writes every stage's result to the
cluster's shared folder, so a failure later costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm import language, mixing, near_copies, personal_data, pieces
from socialpulse.llm.corpus import documents, written


def recounted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, as the length of the text now."""
    return docs.withColumns({c: F.length("text").cast("long") for c in docs.columns if c == "n_chars"})


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents unlike every language that the corpus labels; without labels, none.

    Texts without letters, such as tables of numbers, null and empty ones have no language to
    be judged by and stay.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs
    found = language.language_of(model)
    return (docs.select(F.struct("*").alias("own"), found("text").alias("found"))
            .filter("not found.rejected or found.lang_pred = 'und'").select("own.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts its kind in place of each piece of personal data."""
    return recounted(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources; every document stays at least once."""
    return mixing.mixed_rows(docs).select("own.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into token ids."""
    return pieces.encode_documents(docs, pieces.read_vocabulary())


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
