"""Word hashes of whole texts and runs of word windows cut where their content says.

Every window of `WINDOW` words has an anchor: among the short word sequences inside it,
the one with the smallest hash, the first of them on a tie.  A run holds consecutive
windows of one text that share an anchor.  Equal windows have equal anchors wherever they
stand, so runs dealt by anchor bring them together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 20
ANCHOR_WORDS = 5
#: Bytes hashed at a time; one longer word is hashed alone.
CHUNK_BYTES = 1 << 18
#: Bytes of texts worked on at once; a longer text is alone.
SLICE_BYTES = 1 << 22
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_BASE = 0xD1342543DE82EF95
_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_UP, _DOWN = _powers(_BASE, CHUNK_BYTES), _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES)


def _hash_words(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's hash is the sum of its letters' numbers times rising powers, from its first letter on."""
    space = np.r_[True, _IS_SPACE[data], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    first, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[end] - sums[first]) * down[first]), first


def word_hashes(texts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the first byte of each word between runs of ASCII white space."""
    hashes, firsts, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(texts):
        end = min(start + CHUNK_BYTES, len(texts))
        if end < len(texts):  # end between words
            tail = np.flatnonzero(_IS_SPACE[np.frombuffer(texts, np.uint8, end - start, start)])
            word = None if len(tail) else WORD.match(texts, start)
            end = word.end() if word else start + int(tail[-1]) + 1
        data = np.frombuffer(texts, np.uint8, end - start, start)
        long = len(data) > CHUNK_BYTES
        found, at = _hash_words(data, _powers(_BASE, len(data)) if long else _UP, _DOWN)
        hashes.append(found)
        firsts.append(at + start)
        start = end
    return np.concatenate(hashes), np.concatenate(firsts)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the `n` words from each position on, for all positions that have so many."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        out = out * _MIX + words[k:k + len(out)]
    return mixed(out)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the `n` values from each position on."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def anchored_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows over texts whose hashed words stand one after another, up to 16 million at once.

    Returns each run's text, the position of its first window in `words`, its number of
    windows and its anchor.
    """
    n = max(0, len(words) - WINDOW + 1)
    text = np.repeat(np.arange(len(lengths)), lengths)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    if not len(whole):
        return whole, whole, whole, np.empty(0, np.uint64)
    hashes = sequence_hashes(words, ANCHOR_WORDS)
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_smallest(keys, WINDOW - ANCHOR_WORDS + 1)[whole] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(whole) > 1)])
    return text[whole[first]], whole[first], np.diff(np.r_[first, len(whole)]), hashes[anchor[first]]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice have a bounded size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)].tolist() if len(part) else []
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def hashed_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, one after another, and each text's number of words."""
    own = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    hashes, firsts = word_hashes(b"\n".join(own))
    ends = np.cumsum([len(t) + 1 for t in own])
    return hashes, np.diff(np.searchsorted(firsts, ends), prepend=0)
