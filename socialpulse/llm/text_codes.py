"""Texts as arrays of code points, and hashes of their words and passages.

All hashes are polynomials modulo 2**64: the sum of ``code * BASE**position`` over
a span, divided by ``BASE**start`` so that equal spans hash alike wherever they stand.
Sums of any span come from one running total, so a text costs a few array passes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Letter or digit, for the code points of the basic plane, and letter, for all of them.
WORD_CODES = np.fromiter((chr(i).isalnum() for i in range(1 << 16)), bool, 1 << 16)
LETTER_CODES = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept and extended between calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def codes(text: str) -> np.ndarray:
    """The code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def flagged(points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which code points ``table`` marks; those beyond its end count as marked."""
    return table[np.minimum(points, len(table) - 1)] | (points >= len(table))


def running_hash(points: np.ndarray) -> np.ndarray:
    """Running totals, one longer than ``points``, from which ``span_hashes`` reads spans."""
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * powers(BASE, len(points)), dtype=np.uint64, out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``."""
    return mixed((total[ends] - total[starts]) * powers(INVERSE, len(total))[starts])


def word_spans(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of letters and digits."""
    inside = np.zeros(len(points) + 2, np.int8)
    inside[1:-1] = flagged(points, WORD_CODES)
    turns = np.diff(inside)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of ``text`` in order, in lower case."""
    points = codes(text.lower())
    return span_hashes(running_hash(points), *word_spans(points))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i:i + count]
    return mixed(total)
