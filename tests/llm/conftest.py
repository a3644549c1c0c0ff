"""Small corpora that the tests build.  All texts, names and credentials are made up."""

from __future__ import annotations

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "score double, node string, place int, key int, own int, found int")


@pytest.fixture
def corpus(spark):
    """Builds documents from (doc_id, text[, lang, source]) rows, with extra columns whose
    names the operators also use."""
    def build(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or ""), 0.5, "x", 1, 2, 3, 4)
                for r in rows]
        return spark.createDataFrame(full, COLUMNS)
    return build


@pytest.fixture
def odd_rows():
    """Null, empty and long texts, repeated rows, repeated and null ids."""
    return [(1, None), (2, ""), (3, "  \n \n"), (4, "word " * 40_000), (5, "same text here for all"),
            (5, "same text here for all"), (None, "same text here for all"), (6, "12 #!"), (None, None)]
