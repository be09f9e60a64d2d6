"""Hashing of words and word runs, vectorised over the bytes of one text.

A word's hash is the Karp-Rabin polynomial of its UTF-8 bytes modulo 2**64, mixed so that
its bits are usable as a random order. All hashes of a text come from one running sum over
its bytes, so the cost does not depend on the number of words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x100000001B3
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def lower_table() -> np.ndarray:
    """Byte table that maps A-Z to a-z and leaves every other byte alone."""
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    return table


def non_space_table() -> np.ndarray:
    """Byte table: true outside space and the controls from tab to carriage return."""
    table = np.ones(256, dtype=bool)
    table[9:14] = False
    table[32] = False
    return table


def letter_table() -> np.ndarray:
    """Byte table: true for digits, ASCII letters and every byte of a non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits texts into words and hashes them; keeps the powers of the base between texts.

    ``inside`` says which bytes belong to a word. A-Z count as a-z.
    """

    def __init__(self, inside: np.ndarray):
        self.inside = inside
        self.lower = lower_table()
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """The hashes of the words of ``text`` in text order; none for null."""
        return self.spans(text)[0]

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, start and end of each word in the UTF-8 bytes, and these bytes."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        n = len(data)
        if n >= len(self.up):
            size = max(n + 1, 2 * len(self.up))
            self.up = np.full(size, BASE, dtype=np.uint64)
            self.down = np.full(size, BASE_INVERSE, dtype=np.uint64)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        edge = np.zeros(n + 2, dtype=bool)
        edge[1:-1] = self.inside[data]
        edges = np.flatnonzero(edge[1:] != edge[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.lower[data] + np.uint64(1)) * self.up[:n], out=total[1:])
        return mix((total[end] - total[start]) * self.down[start]), start, end, data


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words; a shorter text is one run."""
    k = min(k, len(words))
    if k == 0:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - k + 1
    run = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        run = run * np.uint64(BASE) + words[j:n + j]
    return mix(run)


def labelled(values: np.ndarray) -> np.ndarray:
    """Tell repeats apart: hash each value together with how often it occurred before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(values))
    nth = np.empty(len(values), dtype=np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return mix(values + nth * np.uint64(0x9E3779B97F4A7C15))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, at a cost that ignores ``length``."""
    if length > len(words):
        return np.zeros(0, dtype=np.uint64)
    up = np.full(len(words), BASE, dtype=np.uint64)
    down = np.full(len(words), BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * np.multiply.accumulate(up), out=total[1:])
    n = len(words) - length + 1
    return (total[length:] - total[:n]) * np.multiply.accumulate(down)[:n]
