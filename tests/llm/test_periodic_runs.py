"""Periodic runs against every stretch of every period."""

from __future__ import annotations

import random

from socialpulse.llm import periodic_runs


def every_run(words):
    """All (start, period, length) by comparing words one period apart, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def without_repeats(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rng = random.Random(4)
    for size in (5, 6, 7, 40, 300, 900):
        yield [rng.choice("ab") for _ in range(size)]
        yield ["a"] * size
        block = [f"w{i}" for i in range(size // 5)]
        yield [f"x{i}" for i in range(size % 13)] + block * 5 + ["end", "a a a a a a"]
        nested = (["a", "b"] * 5 + ["c"]) * 6
        yield nested[size % 7:] + [rng.choice("abc") for _ in range(size)]


def test_runs_equal_those_of_every_period(corpus):
    texts = [" ".join(words).replace(" w1 ", "\t\n w1 \x0b") for words in made_up_texts()]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in periodic_runs.find_runs(corpus(rows)).collect()}
    for doc_id, text in rows:
        runs = every_run(text.split())
        assert [tuple(r) for r in found[doc_id].runs] == runs
        assert found[doc_id].collapsed == without_repeats(text.split(), runs)
    assert sum(len(r.runs) for r in found.values()) > 50


def test_runs_of_odd_rows(corpus, odd_rows):
    found = periodic_runs.find_runs(corpus(odd_rows)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in odd_rows)
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in found}
    assert runs[4] == [(0, 1, 40_000)] and not any(v for k, v in runs.items() if k != 4)
    assert {r.doc_id: r.collapsed for r in found}[4] == "word"
    assert periodic_runs.find_runs(corpus([])).count() == 0


def test_only_blanks_and_tabs_separate_words(corpus):
    text = "a b " * 8 + "café"
    (row,) = periodic_runs.find_runs(corpus([(1, text)])).collect()
    assert [tuple(r) for r in row.runs] == [(0, 1, 8)] and row.collapsed == "a b café"
