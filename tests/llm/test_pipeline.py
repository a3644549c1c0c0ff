"""The corpus pipeline from end to end over small corpora.  All texts and numbers are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from socialpulse.llm.corpus import written
from tests.llm.test_models import SENTENCES

WORDS = {lang: text.split() for lang, text in SENTENCES.items()}


@pytest.fixture
def stages(spark, tmp_path):
    """Runs all stages over a documents table and returns each one's rows by name."""
    def run(docs):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        found, now = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
        for name, stage in corpus_pipeline.STAGES:
            now = written(stage(spark, now, str(tmp_path)), "pipeline-test")
            found[name] = now
        whole = corpus_pipeline.run(spark, str(tmp_path))
        assert whole.count() == found["pieces"].count() and whole.columns == found["pieces"].columns
        return found
    return run


def test_each_stage_drops_only_what_it_is_for(corpus, stages):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=40)), lang, "web")
            for i, lang in enumerate([*WORDS] * 12)]
    copies = [(100 + i, rows[i][1], rows[i][2], "web") for i in range(5)]
    unjudged = [(200, None), (201, ""), (202, "12345 67890"), (203, "--- 1 2 3 ---")]
    foreign = [(300, " ".join(["это", "совсем", "другой", "язык"] * 10), None, "web")]
    personal = [(400, " ".join(rng.choices(WORDS["en"], k=40)) + " write to someone@example.org", "en", "web")]
    found = stages(corpus(rows + copies + unjudged + foreign + personal))
    ids = {name: {r.doc_id for r in table.select("doc_id").distinct().collect()} for name, table in found.items()}
    everything = {r[0] for r in rows + copies + unjudged + personal}
    assert ids["language"] == everything
    assert all(ids[name] == everything - {r[0] for r in copies} for name in ("near copies", "personal data", "mix", "pieces"))
    texts = {r.doc_id: r.text for r in found["personal data"].collect()}
    assert texts[400].endswith("write to [EMAIL]") and texts[202] == "12345 67890"
    assert all(found[name].columns == found["language"].columns for name in list(found)[:-1])


def test_odd_rows_pass_and_an_empty_table_stays_empty(corpus, odd_rows, stages):
    found = stages(corpus(odd_rows))
    assert found["language"].count() == len(odd_rows)
    # One of three rows of the same text stays.
    assert {str(r.doc_id) for r in found["mix"].collect()} >= {"1", "2", "3", "4", "6"}


def test_no_documents_give_no_ids(corpus, stages):
    assert all(table.count() == 0 for table in stages(corpus([])).values())
