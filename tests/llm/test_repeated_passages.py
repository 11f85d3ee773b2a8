"""Removal of repeated passages and its index against brute force, on small invented rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhire.llm import repeated_passages
from tallyhire.llm.fm_index import FMIndex
from tallyhire.llm.word_runs import CHUNK_BYTES, WINDOW, word_hashes
from tests.llm.rows import ODD_TEXTS, documents, prose, write_tables

WORD = r"[^\x20\x09-\x0D]+"


def without_repeats(texts):
    """The words kept of each text, in order, by remembering every window."""
    seen, out = set(), []
    for text in texts:
        words = re.findall(WORD, text or "")
        keep = [True] * len(words)
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                keep[i:i + WINDOW] = [False] * WINDOW
            seen.add(window)
        out.append([w for w, k in zip(words, keep) if k])
    return out


def passages():
    rnd, shared = random.Random(3), [prose(900 + i, 60) for i in range(4)]
    texts = [prose(i, rnd.randint(1, 90)) + rnd.choice([*shared, ""]) + prose(100 + i, rnd.randint(0, 50)) for i in range(80)]
    common = " ".join(prose(950, 25).split()[:WINDOW])
    texts += [f"{prose(200 + i, 9)} {common} {prose(300 + i, 9)}" for i in range(12)]
    return texts + ODD_TEXTS + texts[:5] + ["a b " * 60, " ".join(texts[3].split()[5:]), "é" * (CHUNK_BYTES + 5) + " end " + shared[0]]


@pytest.mark.parametrize("crowd", [1, 3, 10_000])
def test_words_kept_are_those_of_brute_force(spark, crowd):
    texts = passages()
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts).repartition(5), runs_of_anchor=crowd).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    for i, kept in enumerate(without_repeats(texts)):
        n = len(re.findall(WORD, texts[i] or ""))
        assert (got[i].kept_text, got[i].n_words, got[i].n_removed) == (" ".join(kept), n, n - len(kept))


def test_digests_of_a_folder(spark, tmp_path):
    texts = passages()[60:90]
    rows = repeated_passages.deduplicate_passages(spark, write_tables(tmp_path, documents=documents(spark, texts))).collect()
    assert {r.doc_id: r.kept_sha256 for r in rows} == {
        i: hashlib.sha256(" ".join(k).encode()).hexdigest() for i, k in enumerate(without_repeats(texts))}


def test_null_and_repeated_ids_and_an_empty_table(spark):
    text, other = prose(1, 40), prose(2, 40)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, other), (2, other + " more")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got[:4] == [(0, 0), (1, 40), (1, 40), (2, 0)] and got[4][1] in (40, 41)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).collect() == []


def test_index_finds_earlier_copies():
    rnd = np.random.default_rng(1)
    for _ in range(200):
        text = np.r_[rnd.integers(0, rnd.integers(2, 6), rnd.integers(1, 60)), 0]
        n = int(rnd.integers(1, 5))
        starts = np.array([i for i in range(len(text) - n + 1) if 0 not in text[i:i + n]], np.int64)
        expected = [any((text[j:j + n] == text[i:i + n]).all() for j in range(i)) for i in starts]
        assert FMIndex(text).repeated(starts, n).tolist() == expected


def test_equal_words_have_equal_hashes_in_any_place():
    text = " ".join(ODD_TEXTS[3:] + [prose(5, 9000)]).encode()
    hashes, firsts = word_hashes(text * 4)
    words = (text * 4).split()
    assert len(hashes) == len(words) and all((text * 4)[f:].startswith(w) for f, w in list(zip(firsts, words))[:500])
    assert len(set(zip(hashes.tolist(), words))) == len(set(hashes.tolist())) == len(set(words))
