"""Benchmark decontamination: one Aho-Corasick automaton finds test passages in texts.

Texts and benchmark items are normalised alike: A-Z in lower case, words of digits,
a-z and all non-ASCII characters, one space between words.  Every window of ten item
words is a pattern; an item of fewer words is one pattern.  A text is scanned once,
and hits are mapped back to word numbers and, where spans are asked for, to the
original characters.

The automaton is built from the benchmark, whose size is checked: a larger one is
worked off in blocks of items, each against all texts, and the blocks' hits are put
together.  Null and empty texts have no words and no hits; null items have no windows.
Rows are never merged: a repeated text gives a row each time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table

WINDOW = 10
#: Characters of benchmark text that one automaton is built from.
BLOCK_CHARS = 4_000_000

_SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
_NORMAL = bytes(32 if b in _SEPARATORS and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_AUTOMATA: dict[str, object] = {}


def normal_words(text: str | None) -> list[bytes]:
    """The text's normalised words, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split(b" ") if text else []


def _padded(words: list[bytes]) -> str:
    """One character per byte, a space around each word: a pattern then matches whole words only."""
    return f" {b' '.join(words).decode('latin-1')} "


def item_windows(items: list[tuple[str, str | None]], width: int = WINDOW) -> dict[str, list[str]]:
    """Every window of every item, with the ids of the items that have it; an item without an id still has its windows."""
    found: dict[str, set[str]] = {}
    for item, text in items:
        words = [w for w in normal_words(text) if w]
        for k in range(max(1, len(words) - width + 1) if words else 0):
            found.setdefault(_padded(words[k:k + width]), set()).update([] if item is None else [item])
    return {w: sorted(ids) for w, ids in found.items()}


def _automaton(key: str, windows: dict[str, list[str]]):
    """The automaton of `windows`, built once per worker process."""
    import ahocorasick

    if key not in _AUTOMATA:
        automaton = ahocorasick.Automaton()
        for window, ids in windows.items():
            automaton.add_word(window, (len(window), window.count(" ") - 1, ids))
        automaton.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = automaton
    return _AUTOMATA[key]


def scan(text: str | None, automaton) -> tuple[int, list[tuple[int, int]], list[str]]:
    """Number of words, hit runs of words as (first, end), and ids of the items found."""
    words = [w for w in normal_words(text) if w]
    runs: list[list[int]] = []
    items: set[str] = set()
    if words and len(automaton):
        line, at, spaces = _padded(words), 0, 0
        for end, (_, n, ids) in automaton.iter(line):
            spaces += line.count(" ", at, end)  # words that end before the window's last space
            at = end
            first = spaces - n
            if runs and first <= runs[-1][1]:
                runs[-1][0] = min(first, runs[-1][0])
                runs[-1][1] = max(spaces, runs[-1][1])
                while len(runs) > 1 and runs[-2][1] >= runs[-1][0]:
                    last = runs.pop()
                    runs[-1] = [min(last[0], runs[-1][0]), max(last[1], runs[-1][1])]
            else:
                runs.append([first, spaces])
            items.update(ids)
    return len(words), [(a, b) for a, b in runs], sorted(items)


def character_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as character spans of the original text."""
    places = [m.span() for m in WORD.finditer(text)] if runs else []
    return [(places[a][0], places[b - 1][1]) for a, b in runs]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """Add `n_words`, `runs` (hit words as first and end) and `items` (ids found, as strings) to `docs`."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    schema = "n_words bigint, runs array<struct<first:int,end:int>>, items array<string>"

    def scanner(windows: dict[str, list[str]]):
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        key = hashlib.sha256("".join(sorted(windows)).encode("utf-8")).hexdigest()

        @F.pandas_udf(schema)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = _automaton(key, shared.value)
            for texts in batches:
                yield pd.DataFrame([scan(t, automaton) for t in texts], columns=["n_words", "runs", "items"])

        return found

    out = docs
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        out = out.withColumn(f"_hits_{k}", scanner(item_windows([(r.item, r.text) for r in own], width))(F.col(text_col)))
    hits = [F.col(f"_hits_{k}") for k in range(blocks)]
    runs, found = F.concat(*(h["runs"] for h in hits)), F.concat(*(h["items"] for h in hits))
    if blocks > 1:
        runs, found = _merged(runs), F.array_sort(F.array_distinct(found))
    return (out.withColumns({"n_words": hits[0]["n_words"], "runs": runs, "items": found})
            .drop(*(f"_hits_{k}" for k in range(blocks))))


def _merged(runs):
    """Runs in order, with those that touch or overlap made one."""
    start = F.array().cast("array<struct<first:int,end:int>>")
    last = lambda done: F.get(done, F.size(done) - 1)
    return F.aggregate(F.array_sort(runs), start, lambda done, r: F.when(
        last(done)["end"] >= r["first"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["first"].alias("first"), F.greatest(last(done)["end"], r["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(r))))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
