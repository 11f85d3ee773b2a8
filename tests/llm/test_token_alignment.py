"""Token alignment against both tokenizers run on whole texts, and links found pair by pair."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhire.llm import token_alignment
from tests.llm.rows import ODD_TEXTS, documents, prose, write_tables

ODD = ODD_TEXTS + ["a\r\n b\r\rc;\r", " lead", "  two  spaces ", "x▁y", "  b\n\n\t c　d", "\x1c!\x1c \x1f", "</s> <s> <0x41>", "﻿​z \x00"]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plainly(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._letter_bytes()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], []))
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        both = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [tuple(",".join(str(i) for i, (_, e) in zip(ids, own) if low < e <= high) for ids, own in ((a, a_spans), (b, b_spans)))
                  for low, high in zip([0, *both], both)]
        found.append((links, groups, len(a), len(b)))
    count, best = Counter(x for f in found for x in f[0]), Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if not f[0] else (
        f[2], f[3], len(f[1]), len(f[0]), sum(count[x] == best[x[1]] for x in f[0]), sum(count[x] for x in f[0]),
        hashlib.sha256(";".join("|".join(g) for g in f[1]).encode()).hexdigest()) for f in found]


def test_alignment_is_that_of_whole_texts(spark, tmp_path):
    texts = [t if t is None else t[:600] for t in ODD] + [prose(i, 60) for i in range(30)] + ["x" * 9000 + "\n" + prose(77, 20)]
    folder = write_tables(tmp_path, documents=documents(spark, texts).repartition(3))
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_documents(spark, folder).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts)


def test_empty_table(spark, tmp_path):
    folder = write_tables(tmp_path, documents=documents(spark, ["a"]).limit(0))
    assert token_alignment.align_documents(spark, folder).collect() == []


def test_pointers_lead_to_the_last_token_of_a_group():
    rnd = np.random.default_rng(2)
    for _ in range(200):
        n = int(rnd.integers(1, 40))
        a, b = (np.unique(np.r_[rnd.integers(1, n + 1, rnd.integers(0, 12)), n]) for _ in range(2))
        both = np.intersect1d(a, b)
        for ends, last in zip((a, b), token_alignment.last_of_group(a, b)):
            assert (a[last] == both[np.searchsorted(both, ends)]).all()
