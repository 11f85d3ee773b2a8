"""A compressed full-text index over numbered words, searched for many patterns at once.

The index is the Burrows-Wheeler transform of a text of numbers, kept as a wavelet matrix:
one row of bits for each binary digit of the numbers, with running counts of ones.  Backward
search narrows a pattern's interval of suffixes by one word at a time, from its last word on.
"""

from __future__ import annotations

import numpy as np

#: Ends a passage; no pattern holds it and no match goes past it.
END = 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; every END differs from the others."""
    ends = np.cumsum(text == END)
    rank = np.where(text == END, ends - 1, text + (ends[-1] if len(ends) else 0)).astype(np.int64)
    width = 1
    while True:
        behind = np.zeros_like(rank)
        behind[:-width] = rank[width:] + 1
        key = rank * (len(text) + int(text.max(initial=0)) + 2) + behind
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        if len(text) < 2 or rank[order[-1]] == len(text) - 1:
            return order
        width *= 2


class _Bits:
    """A row of bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view(np.uint64)
        self.before = np.cumsum(np.r_[0, np.bitwise_count(self.words[:-1])], dtype=np.int64)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones_before(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of `text`, an array of word numbers from 1 on in which END closes every passage."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.suffixes = suffix_array(text)
        symbols = text[self.suffixes - 1]
        top = int(text.max(initial=0))
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=top + 1))]
        self.rows: list[tuple[int, _Bits]] = []
        for digit in reversed(range(max(1, top.bit_length()))):
            bits = (symbols >> digit) & 1 == 1
            self.rows.append((digit, _Bits(bits)))
            symbols = np.r_[symbols[~bits], symbols[bits]]
        everything = np.arange(top + 1)
        self.origin = self._down(everything, np.zeros(top + 1, np.int64))

    def _down(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where `place` comes to lie after all rows when it follows the word's digits."""
        for digit, row in self.rows:
            ones = row.ones_before(place)
            place = np.where((word >> digit) & 1 == 1, row.zeros + ones, place - ones)
        return place

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns after each is lengthened by a word in front."""
        base = self.smaller[word] - self.origin[word]
        return base + self._down(word, low), base + self._down(word, high)

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether the `length` words of the indexed text from each start on also begin at an earlier position.

        A pattern is dropped as soon as it stands in one place only.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text), np.int64)
        open_ = np.arange(len(starts))
        for k in reversed(range(length)):
            low, high = self.extend(self.text[starts[open_] + k], low, high)
            several = high - low > 1
            open_, low, high = open_[several], low[several], high[several]
        out = np.zeros(len(starts), bool)
        if len(open_):
            lows, which = np.unique(low, return_inverse=True)
            highs = np.empty_like(lows)
            highs[which] = high
            # intervals of patterns of one length don't overlap, so each suffix is looked at once at most
            bounds = np.c_[lows, highs].ravel()
            earliest = np.minimum.reduceat(np.r_[self.suffixes, len(self.text)], bounds)[::2]
            out[open_] = starts[open_] > earliest[which]
        return out
