"""Learned scores: accuracy on held-out rows, and results for odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from socialpulse.llm import language, quality, toxicity
from socialpulse.sources.tables import read_raw

SENTENCES = {
    "en": "the weather is nice today and we are going to the market with our friends",
    "de": "das wetter ist heute schön und wir gehen mit unseren freunden auf den markt",
    "fr": "il fait beau aujourd'hui et nous allons au marché avec nos amis",
}


def test_language_of_held_out_documents(spark, sf001):
    found = language.identify_languages(spark, sf001).filter("held_out")
    right = found.join(read_raw(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(corpus, odd_rows):
    model = language.fit_languages(corpus([(i, t, lang, "a") for i, (lang, t) in enumerate(SENTENCES.items())]))
    rows = odd_rows + [(10, "WE GO TO THE MARKET"), (11, "это совсем другой язык, которого нет")]
    find = lambda m: {(r.doc_id, r.text): r.f for r in corpus(rows).select(
        "doc_id", "text", language.language_of(m)("text").alias("f")).collect()}
    found = find(model)
    assert found[10, "WE GO TO THE MARKET"].lang_pred == "en"
    assert found[11, rows[-1][1]].rejected
    assert found[1, None] == found[6, "12 #!"] == ("und", 0.0, True)
    assert language.fit_languages(corpus([])) is None
    assert all(f.lang_pred == "und" for f in find(None).values())


def test_a_language_without_labels_is_rejected_and_known_ones_stay(spark, sf001):
    docs = read_raw(spark, sf001, "documents").filter("length(text) > 200")
    found = docs.select("lang", language.language_of(language.fit_languages(
        docs.filter("lang != 'es'")))("text").alias("f"))
    rejected = {r.lang: r.share for r in found.groupBy("lang").agg(
        F.avg(F.col("f.rejected").cast("int")).alias("share")).collect()}
    assert rejected.pop("es") > 0.95
    assert max(rejected.values()) < 0.005


def test_a_corpus_without_language_labels_stays_whole(corpus, spark):
    docs = corpus([(i, text, None, "a") for i, text in enumerate(SENTENCES.values())])
    assert corpus_pipeline.identify_language(spark, docs, "").count() == len(SENTENCES)


def test_emoji_are_no_letters():
    assert len(language.trigram_counts("\U0001F600\U0001F680 12 \U0001F600")[0]) == 0
    assert len(language.trigram_counts("\U00020000\U00020001")[0]) > 0


def test_quality_of_held_out_documents(spark, sf001):
    found = quality.score_quality(spark, sf001).filter("held_out")
    right = found.join(read_raw(spark, sf001, "labels").select("doc_id", "quality"), "doc_id")
    assert right.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_toxicity_finds_words_that_mark_toxic_texts(corpus, spark):
    # "florb" and "grizzent" stand in for insults.
    words = "one two three four five six seven eight nine ten".split()
    rows = [(i, " ".join([*words[i % 7:], ("florb grizzent", "kind")[i % 2], *words[:i % 5]])) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(corpus(rows), labels)
    scores = {r.doc_id: r.s for r in corpus([(1, "you florb grizzent"), (2, "you kind one")]).select(
        "doc_id", toxicity.toxicity_of(model)("text").alias("s")).collect()}
    assert scores[1] > 0.7 > 0.5 > scores[2]
    assert len(model.places) < 200


def test_scores_of_odd_texts_lie_between_0_and_1(corpus, odd_rows, spark):
    labels = spark.createDataFrame([(5, 1, 1), (6, 0, 0)], "doc_id long, quality int, toxic int")
    docs = corpus(odd_rows)
    for model, score in ((toxicity.fit_toxicity(docs, labels), toxicity.toxicity_of),
                         (quality.fit_quality(docs, labels), quality.quality_of),
                         (None, toxicity.toxicity_of), (None, quality.quality_of)):
        found = [r.s for r in docs.select(score(model)("text").alias("s")).collect()]
        assert len(found) == len(odd_rows) and all(0 <= s <= 1 for s in found)
    assert toxicity.fit_toxicity(corpus([]), labels) is None
    assert quality.fit_quality(corpus([]), labels) is None
