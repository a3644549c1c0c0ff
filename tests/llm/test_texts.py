"""Pieces, fingerprints and mixing: round trips, brute force and budgets."""

from __future__ import annotations

import hashlib
import os
import random
from array import array
from collections import Counter

import sentencepiece

from socialpulse.llm import fingerprints, mixing, pieces

TEXTS = ["Hello world", " a  b \n c   ", "\n\n", "ab" * 3000, "naïve café 你好 \U0001F600\x00", "x." * 50,
         "The thorough theatre, therefore; aaaaaaa bbbb!!!", "   ", "1234567890 00000"]


def test_pieces_equal_the_library_and_decode_back(corpus, odd_rows):
    vocabulary = pieces.read_vocabulary()
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    words = ["".join(rng.choice("etaoinshr ") for _ in range(30)) for _ in range(300)]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(TEXTS + words)]
    found = pieces.encode_documents(corpus(rows), vocabulary).collect()
    assert len(found) == len(rows) and all(r.restored is not False for r in found)
    ids = {r.doc_id: r.token_ids for r in found}
    for doc_id, text in rows[len(odd_rows):]:
        assert ids[doc_id] == model.encode(text), text


def test_highest_score_wins_in_a_unigram_vocabulary():
    names = ["▁", "a", "b", "ab", "▁a", "bab", "<0x63>"]
    scores = [-2.0, -3.0, -3.0, -2.5, -2.2, -9.0, 0.0]
    encoder = pieces.Encoder(pieces.Vocabulary(names, scores, [6] * 256, [True] * 6 + [False], "unigram"))

    def best(text):
        ways = [(0.0, [])] if not text else [
            (scores[i] + rest[0], [i, *rest[1]]) for i, p in enumerate(names[:6]) if text.startswith(p)
            for rest in [best(text[len(p):])] if rest]
        return max(ways) if ways else None

    for text in ("abab", "babb", "aab", "bbabab"):
        assert list(array("i", encoder.encode(text))) == best("▁" + text)[1]


def test_winnowing_keeps_the_rightmost_smallest_hash_of_each_window():
    text = "".join(random.Random(2).choice("ab") for _ in range(300))
    hashes, positions = fingerprints.winnow(text, gram=3, window=5)
    every = {i: int(fingerprints.winnow(text[i:i + 3], 3, 5)[0][0]) for i in range(298)}
    kept = {min(range(i, i + 5), key=lambda at: (every[at], -at)) for i in range(294)}
    assert positions.tolist() == sorted(kept) and hashes.tolist() == [every[i] for i in sorted(kept)]


def test_edited_texts_follow_the_order_of_ids(corpus):
    rows = [(7, "seven seven"), (2, "two"), (9, None), (4, "fourth text"), (5, ""), (30, "é" * 5)]
    found = {r.doc_id: r for r in fingerprints.edit_fingerprints(corpus(rows)).collect()}
    texts = dict(rows)
    order = sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, following = texts[doc_id] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_short_texts_are_like_their_edited_texts(corpus):
    rows = [(1, "A short note on the tides of the northern sea."), (2, "Bread needs flour, water, salt and time.")]
    found = fingerprints.edit_fingerprints(corpus(rows)).collect()
    assert all(r.near_edited > 0.2 and r.near_next == 0 for r in found)


def test_fingerprints_of_odd_rows(corpus, odd_rows):
    found = fingerprints.edit_fingerprints(corpus(odd_rows)).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in odd_rows)
    assert len({r.fingerprint for r in found if r.doc_id == 5}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.edit_fingerprints(corpus([])).count() == 0


def test_a_mix_meets_its_repetition_limit_and_loses_nothing(corpus):
    sizes = {"a": 900, "b": 300, "c": 100, None: 20}
    rows = [(i * 10 + n, "four words a row", "en", s) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    mixed = mixing.mixed_rows(corpus(rows), repeats=2.0).collect()
    count = Counter(r.own.source for r in mixed)
    assert {r.own.doc_id for r in mixed} == {r[0] for r in rows}
    assert count["a"] == 900 and abs(count[None] - 40) <= 1
    assert max(Counter((r.own.doc_id, r.epoch) for r in mixed).values()) == 1
    even = Counter(r.own.source for r in mixing.mixed_rows(corpus(rows), repeats=1e9, budget=1600).collect())
    assert all(abs(n - 100) <= 1 for n in even.values())


def test_a_mix_of_odd_rows(corpus, odd_rows):
    mixed = mixing.mixed_rows(corpus(odd_rows)).select("own.*")
    assert mixed.columns == corpus([]).columns and mixed.count() == len(odd_rows)
    assert mixing.mixed_rows(corpus([])).count() == 0
