"""Toxicity by compression distance: which of two dictionaries packs a word better?

Two zstandard dictionaries are trained on labelled texts, one on the passages that
set toxic texts apart and one on ordinary text.  A window is a word and its first
letters.  Each character is spelled with three fixed bytes, so that a compressed
length tells how much of a window a dictionary knows even for short words.  The pair
of lengths is calibrated: how much more often it occurs in toxic texts.  A logistic
curve over a text's three strongest windows gives the score.

All windows of a text count.  Null and empty texts, which have none, get the score of
a text without evidence.  Labels of repeated documents count once per row.  Without
toxic or without ordinary labels, every text gets the share of toxic ones.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import LONGEST_KNOWN_WORD, read_table, worker_memory

#: Labelled texts that a model is fitted on, at most; a hash of the id picks them.
LABELLED_DOCUMENTS = 5_000
THRESHOLD = 0.3

BYTES_PER_CHARACTER = 3
BEGINNING = 5
ORDINARY_WINDOWS = 8_000
#: How far a window's share of toxic texts must lie above chance to enter the toxic dictionary.
DISTINCTIVE = 4.0
KNOWN_WORDS = 1_000_000


def _words(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def _windows(word: str) -> tuple[str, ...]:
    """The word between spaces and, for longer ones, its beginning."""
    return (f" {word} ", f" {word[:BEGINNING]}") if len(word) > BEGINNING else (f" {word} ",)


def _spell(window: str) -> bytes:
    return b"".join(hashlib.blake2b(c.encode("utf-8", "surrogatepass"), digest_size=BYTES_PER_CHARACTER).digest() for c in window)


@dataclass
class ToxicityModel:
    """Two dictionaries, the calibrated weight of each pair of lengths, and the curve over them."""
    ordinary: bytes
    toxic: bytes
    weights: dict[tuple[int, int, int], float] = field(default_factory=dict)
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def lengths(self, window: str) -> tuple[int, int, int]:
        """Characters, and bytes compressed with the ordinary and with the toxic dictionary."""
        if not hasattr(self, "_packers"):
            import zstandard as zstd

            settings = zstd.ZstdCompressionParameters.from_level(
                3, min_match=3, strategy=zstd.STRATEGY_BTOPT, format=zstd.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            self._packers = [zstd.ZstdCompressor(
                dict_data=zstd.ZstdCompressionDict(d, dict_type=zstd.DICT_TYPE_RAWCONTENT), compression_params=settings)
                for d in (self.ordinary, self.toxic)]
        spelled = _spell(window)
        return (len(window), *(len(p.compress(spelled)) for p in self._packers))

    def word_weight(self, word: str) -> float:
        return max(self.weights.get(self.lengths(w), 0.0) for w in _windows(word))

    def evidence(self, text: str | None) -> list[float]:
        """The weights of the text's three strongest words."""
        known = worker_memory(self)
        words = _words(text)
        weights = list(map(known.get, words))
        if None in weights:
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = {w: self.word_weight(w) for w in {w for w, x in zip(words, weights) if x is None}}
            known.update((w, x) for w, x in new.items() if len(w) <= LONGEST_KNOWN_WORD)
            weights = [new[w] if x is None else x for w, x in zip(words, weights)]
        return (heapq.nlargest(3, weights) + [0.0] * 3)[:3]

    def scores(self, texts) -> np.ndarray:
        """The share of toxic texts to expect among texts with such evidence."""
        evidence = np.array([self.evidence(t) for t in texts], float).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + evidence @ self.curve[1:], -30, 30)))


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train both dictionaries, the window weights and the curve on labelled texts."""
    y = np.array(toxic, float)
    n_toxic, n_ordinary = y.sum(), len(y) - y.sum()
    if not n_toxic or not n_ordinary:
        share = (n_toxic + 0.5) / (len(y) + 1) if len(y) else 0.0
        return ToxicityModel(b" " * 8, b" " * 8, curve=np.array([np.log(share / (1 - share)) if share else -30.0, 0, 0, 0]))
    # windows are made anew for each pass: kept for all texts, they would take far more memory than the texts
    own = lambda: ({w for word in set(_words(t)) for w in _windows(word)} for t in texts)
    in_toxic, in_ordinary = Counter(), Counter()
    for windows, label in zip(own(), y):
        (in_toxic if label else in_ordinary).update(windows)

    def distance(w: str) -> float:
        a, b = in_toxic[w], in_ordinary[w]
        if a < 2 or a / n_toxic <= 3 * (b + 1) / n_ordinary:
            return 0.0
        return (a / n_toxic - b / n_ordinary) / np.sqrt((a + b + 1) / len(y) * (1 / n_toxic + 1 / n_ordinary))

    distances = {w: distance(w) for w in in_toxic}
    # what matters most comes last, where matches are cheapest
    marked = sorted((w for w, d in distances.items() if d > DISTINCTIVE), key=lambda w: (distances[w], w))
    usual = sorted(in_ordinary, key=lambda w: (-in_ordinary[w], w))[:ORDINARY_WINDOWS][::-1]
    del distances, in_toxic, in_ordinary
    model = ToxicityModel(*(b"".join(map(_spell, ws)).rjust(8) for ws in (usual, marked)))

    seen: dict[str, tuple[int, int, int]] = {}
    pairs_toxic, pairs_ordinary = Counter(), Counter()
    for windows, label in zip(own(), y):
        for w in windows:
            if w not in seen:
                seen[w] = model.lengths(w)
        (pairs_toxic if label else pairs_ordinary).update({seen[w] for w in windows})
    share = n_ordinary / n_toxic
    model.weights = {k: float(np.log((pairs_toxic[k] + 0.3) / (n_toxic + 1) * (n_ordinary + 1) / (pairs_ordinary[k] + 0.3 * share)))
                     for k in pairs_toxic | pairs_ordinary}
    model.curve = _logistic(np.array([model.evidence(t) for t in texts], float), y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a logistic regression, slightly shrunk, by Newton's method."""
    x, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Fit a model on at most about `most` labelled documents that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    share = most / max(most, known.count())
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["toxic", "text"], kind="stable")
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity_score(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """The model's score of a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts))

    return score(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    score = toxicity_score(model, F.col("text"), spark)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
