"""Removal of passages that stand in the corpus before: matching statistics over FM-indexes.

A window is 20 consecutive words of one text.  A word goes if a window that covers it has
the same words as one that starts earlier, in a document with a smaller id or further up in
the same text.  The first copy of every passage stays.

Windows are dealt to shards by their anchors (see `word_runs`), so that equal windows meet
in one shard:

1. Runs of windows with the same words are one run from then on, the earliest.  A run whose
   anchor no different run has needs no search.
2. The words of the others are gathered per shard and put into a compressed FM-index.
   Backward search streams every window past it and tells which stand there earlier, partly
   overlapping runs included.
3. Windows that are the first of their kind are sent to their documents, and words that only
   lie in other windows are removed.

An anchor with very many different runs would fill a shard.  Its windows are compared one
by one by their hashes instead, with copies merged before they are shuffled.

Null texts have no words, and shorter texts than a window stay as they are.  Null ids come
first.  Texts with one id are ordered by a hash, and rows equal in id and text count as one
document.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table
from tallyhire.llm.fm_index import END, FMIndex
from tallyhire.llm.word_runs import WINDOW, anchored_runs, hashed_texts, mixed, sequence_hashes, text_slices
from tallyhire.sources.workspace import materialize, new_run_dir

#: Words indexed at once, about.
SHARD_WORDS = 400_000
#: Different runs that one anchor may bring into a shard.
RUNS_OF_ANCHOR = 10_000


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _window_starts(lengths: np.ndarray, texts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions in texts as positions among the words of all texts."""
    return (np.cumsum(lengths) - lengths)[texts] + at


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, lengths = hashed_texts(part.column("text"))
            text, start, windows, anchor = anchored_runs(words, lengths)
            sequences = sequence_hashes(words, WINDOW)
            # the first and the last window hold all words of a run
            content = mixed(sequences[start] * np.uint64(3) + mixed(sequences[start + windows - 1])) if len(start) else anchor
            yield pa.record_batch({
                "doc": part.column("doc").take(pa.array(text)), "at": pa.array(start - _window_starts(lengths, text, 0), pa.int32()),
                "windows": pa.array(windows, pa.int32()), "anchor": pa.array(anchor.view(np.int64)),
                "content": pa.array(content.view(np.int64))})


def _flat(part: pa.RecordBatch, column: str) -> tuple[np.ndarray, pa.Array]:
    """The structs in a column of arrays, and the row each is from."""
    lists = part.column(column)
    return np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), lists.flatten()


def _gather_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, lengths = hashed_texts(part.column("text"))
            text, runs = _flat(part, "runs")
            at, windows = (runs.field(k).to_numpy() for k in ("at", "windows"))
            starts = _window_starts(lengths, text, at)
            own = [words[s:s + n + WINDOW - 1].tobytes() for s, n in zip(starts.tolist(), windows.tolist())]
            doc = part.column("doc").take(pa.array(text))
            yield pa.record_batch({"shard": runs.field("shard"), "id": doc.field("id"), "twin": doc.field("twin"),
                                   "at": runs.field("at"), "words": pa.array(own, pa.binary())})


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, lengths = hashed_texts(part.column("text"))
            text, runs = _flat(part, "runs")
            at, windows = (runs.field(k).to_numpy() for k in ("at", "windows"))
            text, at = np.repeat(text, windows), np.repeat(at, windows) + _offsets(windows)
            starts = _window_starts(lengths, text, at)
            one, two = (sequence_hashes(w, WINDOW)[starts] if len(starts) else np.empty(0, np.uint64) for w in (words, mixed(words)))
            yield pa.record_batch({"doc": part.column("doc").take(pa.array(text)), "at": pa.array(at, pa.int32()),
                                   "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64))})


def _search_shard(shard: pa.Table) -> pa.Table:
    """The windows of a shard's runs that stand nowhere earlier, as runs."""
    shard = shard.take(pc.sort_indices(shard, [(k, "ascending") for k in ("id", "twin", "at")], null_placement="at_start"))
    runs = [np.frombuffer(w, np.uint64) for w in shard.column("words").to_pylist()]
    lengths = np.array([len(r) for r in runs])
    ends = np.cumsum(lengths + 1) - 1
    text = np.full(ends[-1] + 1, END, np.int64)
    text[np.delete(np.arange(len(text)), ends)] = np.unique(np.concatenate(runs), return_inverse=True)[1] + 1
    windows = lengths - WINDOW + 1
    run, offset = np.repeat(np.arange(len(runs)), windows), _offsets(windows)
    new = np.flatnonzero(~FMIndex(text).repeated((ends - lengths)[run] + offset, WINDOW))
    first = np.flatnonzero(np.r_[True, (np.diff(new) > 1) | (np.diff(run[new]) > 0)][:len(new)])
    picked = new[first]
    at = shard.column("at").to_numpy()[run[picked]] + offset[picked]
    found = shard.select(["id", "twin"]).take(pa.array(run[picked]))
    return found.append_column("at", pa.array(at, pa.int32())).append_column(
        "windows", pa.array(np.diff(np.r_[first, len(new)]), pa.int32()))


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words without those that only lie in windows which are not new."""
    for batch in batches:
        for part in text_slices(batch):
            totals, kept = [], []
            texts = part.column("text").cast(pa.binary()).to_pylist()
            row, new = _flat(part, "new")
            at, windows = (new.field(k).to_numpy() for k in ("at", "windows"))
            cuts = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
            n_new = np.diff(np.r_[0, np.cumsum(windows)][cuts]).tolist()
            for i, text in enumerate(texts):
                words = (text or b"").split()
                totals.append(len(words))
                if n_new[i] < len(words) - WINDOW + 1:
                    own = slice(cuts[i], cuts[i + 1])
                    words = list(compress(words, ~_covered(len(words), at[own], windows[own])))
                kept.append(words)
            yield pa.record_batch({
                "id": part.column("doc").field("id"), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array([n - len(k) for n, k in zip(totals, kept)], pa.int64()),
                "kept_text": pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string())})


def _covered(n: int, at: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of `n` words lie in a window outside the given runs of new ones."""
    steps = np.zeros(n - WINDOW + 2, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + windows, -1)
    old = np.r_[0, np.cumsum(np.cumsum(steps[:-1]) == 0)]
    word = np.arange(n)
    return old[np.minimum(word + 1, len(old) - 1)] > old[np.maximum(word - WINDOW + 1, 0)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             runs_of_anchor: int = RUNS_OF_ANCHOR) -> DataFrame:
    """Per document its id, `n_words`, `n_removed` and `kept_text`, the words left, joined by spaces."""
    id_type = docs.schema[id_col].dataType.simpleString()
    doc = f"doc struct<id: {id_type}, twin: int>"
    text = F.col(text_col)
    # both uses of the texts share this exchange
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.hash(text).alias("twin")).alias("doc"), text.alias("text"))
    by_doc = texts.repartition("doc")

    firsts = (texts.mapInArrow(_find_runs, f"{doc}, at int, windows int, anchor long, content long")
              .groupBy("anchor", "content").agg(F.min(F.struct("doc", "at", "windows")).alias("first")).select("anchor", "first.*"))
    different = firsts.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1")
    firsts = materialize(firsts.join(different, "anchor", "left").select(
        "doc", "at", "windows", "runs", F.when(F.col("runs") > 1, F.col("anchor")).alias("anchor")),
        new_run_dir(docs.sparkSession, "passages"))

    alone, crowded = F.col("runs").isNull(), F.col("runs") > runs_of_anchor
    searched = firsts.where(~alone & ~crowded)
    words = searched.agg(F.sum(F.col("windows") + WINDOW - 1)).first()[0] or 0
    shard = F.pmod("anchor", F.lit(words // SHARD_WORDS + 1)).cast("int").alias("shard")

    def asked(runs: DataFrame) -> DataFrame:
        return by_doc.join(runs.groupBy("doc").agg(F.collect_list(F.struct("at", "windows", shard)).alias("runs")), "doc")

    found = (asked(searched).mapInArrow(_gather_words, f"shard int, id {id_type}, twin int, at int, words binary")
             .groupBy("shard").applyInArrow(_search_shard, f"id {id_type}, twin int, at int, windows int")
             .select(F.struct("id", "twin").alias("doc"), "at", "windows"))
    single = (asked(firsts.where(crowded)).mapInArrow(_hash_windows, f"{doc}, at int, one long, two long")
              .groupBy("one", "two").agg(F.min(F.struct("doc", "at")).alias("first")).select("first.*", F.lit(1).alias("windows")))
    new = (firsts.where(alone).select("doc", "at", "windows").union(found).union(single)
           .groupBy("doc").agg(F.collect_list(F.struct("at", "windows")).alias("new")))
    return (by_doc.join(new, "doc", "left")
            .mapInArrow(_keep_words, f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept of every document once passages that stand earlier are removed."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
