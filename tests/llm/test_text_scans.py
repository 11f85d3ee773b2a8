"""Quality metrics, benchmark hits and token files against plain Python on whole texts."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhire.llm import decontamination, quality_rules, token_files
from tests.llm.rows import ODD_TEXTS, PHRASE, documents, prose, write_tables

TEXTS = ODD_TEXTS + [prose(i, n) for i, n in enumerate([5, 60, 300, 2000])] + [
    f"{prose(1, 80)} {PHRASE} {prose(2, 30)} {PHRASE} {PHRASE}", "lorem ipsum " * 40 + prose(3, 200), prose(2, 60)]


def plain_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_metrics_equal_plain_python(spark, tmp_path):
    folder = write_tables(tmp_path, documents=documents(spark, TEXTS))
    rows = {r.doc_id: r for r in quality_rules.judge_documents(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, (n, chars, symbols, lines, repeated) = rows[i], plain_metrics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated), text
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.kept and r.base_failed)
    assert rows[TEXTS.index(prose(2, 300))].kept


def test_rule_order_does_not_change_the_verdict(spark):
    docs = documents(spark, TEXTS + ["LOUD!! " * 100, "bad### word%%% " * 60])
    ahead = quality_rules.apply_cascade(docs).select("doc_id", "kept")
    back = quality_rules.apply_cascade(docs, rules=dict(reversed(quality_rules.RULES.items()))).select("doc_id", "kept")
    assert sorted(ahead.collect()) == sorted(back.collect())


def test_cascade_of_an_empty_table(spark):
    assert quality_rules.apply_cascade(documents(spark, TEXTS).limit(0)).count() == 0


def plain_hits(text, items):
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = norm(text), set(), set()
    for item, item_text in items:
        own = norm(item_text)
        for k in range(max(1, len(own) - 9) if own else 0):
            window = own[k:k + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


ITEMS = [(1, PHRASE), (2, "Gamma, delta!"), (10, f"{PHRASE} nu xi"), (3, None), (4, "..."), (5, "Ünï cödé")]


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 40])
def test_benchmark_hits_equal_plain_search(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    texts = TEXTS + ["say Ünï-cödé; gamma\n\ndelta gamma delta", f"x{PHRASE}"]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    folder = write_tables(tmp_path, documents=documents(spark, texts), benchmark=benchmark)
    rows = {r.doc_id: r for r in decontamination.benchmark_hits(spark, folder).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == plain_hits(text, ITEMS), text
        assert r.contaminated == (r.n_hit > 0)


def test_runs_map_back_to_the_original_text():
    windows = decontamination.item_windows([("a", PHRASE)])
    text = f"Before: {PHRASE.title().replace(' ', ' -- ')}!"
    _, runs, _ = decontamination.scan(text, decontamination._automaton("one", windows))
    (start, end), = decontamination.character_spans(text, runs)
    assert text[start:end] == PHRASE.title().replace(" ", " -- ")


def test_token_files_hold_every_text(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, folder = documents(spark, TEXTS), f"file://{tmp_path}/tokens"
    index = token_files.write_token_files(docs, folder, path, end_id=2, length=64)
    rows = sorted(token_files.read_token_checksums(index, folder).collect(), key=lambda r: r.doc_id)
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(path), 0
    for r, text in zip(rows, TEXTS, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    by_shard = defaultdict(int)
    for r in rows:
        by_shard[r.shard] += r.n_tokens
    for shard, n in by_shard.items():
        ids, mask = token_files.read_sequences(f"{tmp_path}/tokens/tokens-{shard:06d}.arrow")
        assert ids.shape == mask.shape and ids.shape[1] == 64 and mask.sum() == n and mask.reshape(-1)[:n].all()


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"file://{tmp_path}/none"
    index = token_files.write_token_files(documents(spark, TEXTS).limit(0), folder, path, end_id=2)
    assert token_files.read_token_checksums(index, folder).count() == 0


def test_a_benchmark_item_without_an_id_still_marks_words(spark):
    passage = prose(5, 12)
    benchmark = spark.createDataFrame([(None, passage), ("q1", None)], "item_id string, text string")
    found = decontamination.find_benchmark_passages(documents(spark, [f"before {passage} behind", "clean"]), benchmark)
    assert {r.doc_id: (len(r.runs), r["items"]) for r in found.collect()} == {0: (1, []), 1: (0, [])}
