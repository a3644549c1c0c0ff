"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reads a word once.  At each position it
gives every piece that ends there, and the best way to reach the position is kept:

- *unigram* models: the piece with the highest total score;
- *bpe* models: the one piece that merging would leave after the piece before it.
  Two pieces may stand side by side if merging their joined text gives them back;
  exactly one piece per position fits, so the result equals merging by rank.

No piece runs over a space or a line break, so words are encoded alone and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialpulse.llm.corpus import documents

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Words that one worker remembers, and texts that it turns into ids at a time.
REMEMBERED = 500_000
AT_ONCE = 256


@dataclass(eq=False)
class Vocabulary:
    """Pieces with their scores by id, and the ids of the 256 single-byte pieces."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    usable: list[bool]
    kind: str


def read_vocabulary(path: str | None = None, kind: str = "bpe") -> Vocabulary:
    """The vocabulary of a model file; by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    usable = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                   or model.is_unused(i)) for i in ids]
    if any("\n" in p or SPACE in p.lstrip(SPACE) for p, use in zip(pieces, usable) if use):
        raise ValueError("pieces that run over spaces or line breaks are not supported")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary(pieces, [model.get_score(i) for i in ids], byte_ids, usable, kind)


class Remembered(dict):
    """Maps a word to the bytes of its ids (32-bit integers), encoding it when first asked."""

    def __init__(self, encode_word, before: str = ""):
        super().__init__()
        self.encode_word, self.before = encode_word, before

    def __missing__(self, word: str) -> bytes:
        found = self[word] = array("i", self.encode_word(self.before + word)).tobytes()
        return found


class Encoder:
    """Encodes texts; ``words`` remembers words after one space, ``runs`` those after any."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}
        self.characters = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.ranks = {p: -vocabulary.scores[i] for p, i in self.ids.items() if len(p) > 1}
        self.known_edges: dict[int, tuple[list, list] | None] = {}
        self.words, self.runs = Remembered(self.encode_word, SPACE), Remembered(self.encode_word)
        self.cut = self.cut_merged if vocabulary.kind == "bpe" else self.cut_scored

    def encode_word(self, word: str) -> list[int]:
        """Ids of the best pieces; a character without a piece becomes its UTF-8 bytes."""
        if self.characters.issuperset(word):
            return self.cut(word)
        found, start = [], 0
        for at, character in enumerate(word):
            if character not in self.characters:
                found += self.cut(word[start:at])
                found += [self.vocabulary.byte_ids[b] for b in character.encode()]
                start = at + 1
        return found + self.cut(word[start:])

    def cut_scored(self, word: str) -> list[int]:
        """The pieces of ``word`` with the highest total score."""
        score, last = [0.0] + [-np.inf] * len(word), [-1] * (len(word) + 1)
        for end, (piece, length) in self.automaton.iter(word):
            total = score[end + 1 - length] + self.vocabulary.scores[piece]
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, piece
        return self.followed_back(last)

    def cut_merged(self, word: str) -> list[int]:
        """The pieces that merging leaves of ``word``: at each position the one that fits."""
        last, fits = [None] * (len(word) + 1), self.neighbours
        last[0] = -1
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] is None:
                pair = last[end + 1 - length], piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.side_by_side(*pair)
                if fit:
                    last[end + 1] = piece
        return self.followed_back(last)

    def followed_back(self, last: list[int]) -> list[int]:
        """The pieces from the first to the last position, given the last one at each."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(self.vocabulary.pieces[last[end]])
        return found[::-1]

    def side_by_side(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole right after ``before`` (-1: at a start).

        It does unless, at some time, the parts that then touch the boundary merge with
        each other before they merge into their own pieces; of equal ranks the left goes first.
        """
        if before < 0:
            return self.edges(piece) is not None
        left, right = self.edges(before), self.edges(piece)
        if left is None or right is None:
            return False
        for x, x_born, x_ends in left[1]:
            for y, y_born, y_ends in right[0]:
                rank = self.ranks.get(x + y)
                if (rank is not None and rank < x_ends and rank <= y_ends
                        and x_born < y_ends and y_born < x_ends):
                    return False
        return True

    def edges(self, piece: int) -> tuple[list, list] | None:
        """Parts at the left and at the right edge of a piece while it is merged.

        Each with the ranks at which it appears and merges on; None if merging does not
        give the piece.
        """
        if piece not in self.known_edges:
            parts = list(self.vocabulary.pieces[piece])
            now, sides = -np.inf, ([[parts[0], -np.inf, np.inf]], [[parts[-1], -np.inf, np.inf]])
            while (at := self.next_merge(parts)) is not None:
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                now = max(now, self.ranks[parts[at]])
                for side, edge in zip(sides, (parts[0], parts[-1])):
                    if len(edge) > len(side[-1][0]):
                        side[-1][2] = now
                        side.append([edge, now, np.inf])
            self.known_edges[piece] = sides if len(parts) == 1 else None
        return self.known_edges[piece]

    def next_merge(self, parts: list[str]) -> int | None:
        """Where the best neighbours to merge stand: the lowest rank, leftmost of equals."""
        ranks = [(self.ranks[both], at) for at, both in
                 enumerate(map(str.__add__, parts, parts[1:])) if both in self.ranks]
        return min(ranks)[1] if ranks else None

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as the bytes of 32-bit integers."""
        if not text:
            return b""
        if len(self.words) + len(self.runs) > REMEMBERED:
            self.words.clear()
            self.runs.clear()
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            words = WORDS.findall(SPACE + text.replace(" ", SPACE))
            return b"".join(map(self.runs.__getitem__, words))
        return b"".join(map(self.words.__getitem__, text.split(" ")))


class Decoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        self.parts = [p.encode() if use else b"" for p, use in
                      zip(vocabulary.pieces, vocabulary.usable)]
        for byte, i in enumerate(vocabulary.byte_ids):
            self.parts[i] = bytes([byte])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before a text."""
        text = b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def remembered_encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder per Python worker, so that tasks share the words encoded before."""
    return Encoder(vocabulary)


def slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in short arrays, so that few texts and ids are held at a time."""
    for batch in batches:
        for at in range(0, max(len(batch), 1), AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def id_lists(ids: list[bytes | None]) -> pa.Array:
    """Encoded texts as one array of lists."""
    ends = np.cumsum([0, *(len(i) // 4 if i else 0 for i in ids)], dtype=np.int32)
    flat = pa.array(np.frombuffer(b"".join(i for i in ids if i), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array([i is None for i in ids], pa.bool_()))


def encoder(vocabulary: Vocabulary):
    """A column function: text to ``token_ids`` and ``restored``, whether they decode to the text.

    For a null text both are null.
    """
    @F.arrow_udf("token_ids array<int>, restored boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, pieces = remembered_encoder(shared.value), Decoder(shared.value)
        for texts in slices(batches):
            texts = texts.to_pylist()
            ids = [None if t is None else words.encode(t) for t in texts]
            restored = [None if i is None else pieces.decode(array("i", i)) == t
                        for i, t in zip(ids, texts)]
            yield pa.StructArray.from_arrays([id_lists(ids), pa.array(restored, pa.bool_())],
                                             ["token_ids", "restored"])

    shared = SparkSession.active().sparkContext.broadcast(vocabulary)
    return encode.asNondeterministic()


def decoder(vocabulary: Vocabulary):
    """A column function: token ids to their text; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Decoder(shared.value)
        for ids in slices(batches):
            yield pa.array([None if i is None else pieces.decode(i) for i in ids.to_pylist()],
                           pa.string())

    shared = SparkSession.active().sparkContext.broadcast(vocabulary)
    return decode


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Token ids of every whole text, and whether decoding them gives the text back.

    A null text has null ids, an empty one no ids.  A text holding the piece alphabet's
    own space sign decodes to a plain space there, and ``restored`` is false.  Reads
    ``doc_id`` and ``text`` only; repeated rows are encoded alike.
    """
    return (docs.select("doc_id", encoder(vocabulary)("text").alias("found"))
            .select("doc_id", F.coalesce(F.size("found.token_ids"), F.lit(0)).alias("n_tokens"),
                    "found.*"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids of the default vocabulary."""
    return encode_documents(documents(spark, data_dir), read_vocabulary())
