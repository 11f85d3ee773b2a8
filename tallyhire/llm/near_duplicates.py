"""Near duplicates by ProbMinHash over weighted word shingles.

A shingle is five words; its weight is how often the text has it.  Every shingle sends
out the arrivals of a Poisson process whose rate is its weight; each arrival falls on a
slot of the signature, and a slot keeps the shingle that arrives first.  Shingles stop
once their next arrival is later than every slot's.  Two signatures agree in a slot with
the texts' probability Jaccard similarity.  Slots are cut into bands; texts that agree in
a band are candidates, and candidates are verified by the Jaccard similarity of their
shingle sets.

Equal texts are one node from the start.  Within a band's bucket, texts are first paired
with a few leaders: those that share the most buckets with others, and so lie in the middle
of their group.  That joins most of a group with few comparisons.  Then all texts of a bucket
that are still in different components are compared with each other, so a link is lost only
if its texts share no bucket.  Classes are the connected components of the verified links.

Texts without words are never duplicates.  Ids may be null or repeat: classes are made of
texts, and each row gets its text's class.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import LONGEST_KNOWN_WORD, read_table, worker_memory
from tallyhire.sources.workspace import materialize, new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
LEADERS = 2
KNOWN_WORDS = 500_000
#: Keys of 16 bytes that may be sent to all executors.
SENT_KEYS = 2_000_000
#: Shingles on each side of a comparison of many texts with many; larger buckets are compared in parts.
PART_SHINGLES = 500_000
SKETCH_BITS = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) > KNOWN_WORDS:
            self.clear()
        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(word) <= LONGEST_KNOWN_WORD:
            self[word] = value
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' word windows, sorted within each text, and where each text's begin.

    A text of fewer words is one window; one without words has none.
    """
    words = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    # a window belongs to its first word; a short text's window ends in blanks
    words = [w + [""] * (width - len(w)) if w else w for w in words]
    sizes = np.array([len(w) for w in words], np.int64)
    known = worker_memory(_WordHashes, _WordHashes)
    hashes = np.fromiter((known[w] for ws in words for w in ws), np.uint64, int(sizes.sum()))
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _MIX + hashes[k:k + n]
    counts = np.maximum(sizes - width + 1, 0)
    begins, starts = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
    own = np.empty(int(counts.sum()), np.uint64)
    for a, b, m in zip(begins, starts, counts):
        own[b:b + m] = total[a:a + m]
    own = _mixed(own)
    for b, m in zip(starts, counts):
        own[b:b + m].sort()
    return own, np.append(starts, len(own))


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, slots: int) -> np.ndarray:
    """For each of `sets` weighted sets, the element that arrives first in each slot; `owner` is an element's set."""
    first, winner = np.full(sets * slots, np.inf), np.zeros(sets * slots, np.uint64)
    time, state = np.zeros(len(elements)), elements
    while len(elements):
        state = _mixed(state + _MIX)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        slot = owner * slots + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        winner[slot[won]] = elements[won]
        # an element whose arrival is later than all slots' has no better one to come
        going = np.flatnonzero(time < first.reshape(sets, slots).max(1)[owner])
        elements, weights, owner, time, state = (x[going] for x in (elements, weights, owner, time, state))
    return winner.reshape(sets, slots)


def bands_of(texts: list[str | None], bands: int = BANDS, rows: int = ROWS) -> list[np.ndarray | None]:
    """One hash per band of each text's signature; null for a text without words.

    A text that repeats shingles has a second signature, in which all weigh the same, so it
    also meets texts that say the same less often.
    """
    found, starts = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weights = np.diff(np.append(at, len(found))).astype(float)
    elements, owner = found[at], owner[at]

    def banded(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
        signature = prob_min_hash(elements, weights, owner, sets, bands * rows).reshape(-1, bands, rows)
        total = np.tile(np.arange(bands, dtype=np.uint64), (sets, 1))
        for k in range(rows):
            total = _mixed(total + signature[:, :, k] + _MIX)
        return total.view(np.int64)

    own = [row if n else None for row, n in zip(banded(elements, weights, owner, len(texts)), np.diff(starts))]
    repeating = np.unique(owner[weights > 1])
    if len(repeating):
        part = np.flatnonzero(np.isin(owner, repeating))
        level = banded(elements[part], np.ones(len(part)), np.searchsorted(repeating, owner[part]), len(repeating))
        for i, row in zip(repeating, level):
            own[i] = np.union1d(own[i], row)
    return own


def _in_groups(texts: pd.Series, most: int = 400_000) -> Iterator[list[str | None]]:
    """The texts in lists of about `most` characters, which keep arrays small."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > most:
            yield group
            group, size = [], 0
    yield group


def text_key(text: Column) -> Column:
    """What identifies a text: its MD5, as 16 bytes."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))


def _bands_column(text: Column) -> Column:
    @F.pandas_udf("array<bigint>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([b for group in _in_groups(texts) for b in bands_of(group)], dtype=object)

    return bands(text)


def leader_pairs(members: DataFrame, leaders: int = LEADERS) -> DataFrame:
    """Pairs `a`, `b` of `node`s to verify, from rows of `bucket` and `node`: every member with its bucket's leaders."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(sizes, "bucket")
    central = shared.groupBy("node").agg(F.sum("n").alias("central"))
    chosen = (shared.select("bucket", "node").join(central, "node")
              .groupBy("bucket", F.pmod(F.hash("node"), F.lit(leaders)).alias("part"))
              .agg(F.max(F.struct("central", "node"))["node"].alias("leader")))
    return (shared.select("bucket", "node").join(chosen.select("bucket", "leader"), "bucket").where("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def shingle_sets(texts: DataFrame) -> DataFrame:
    """`node` and `set`, the text's shingles as sorted 32-bit numbers, from rows of `node` and `text`."""
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.unique(shingles([t])[0].astype(np.uint32)).tobytes() for t in batch], dtype=object)

    return texts.select("node", packed("text").alias("set"))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those `pairs` whose texts' shingle sets have at least this Jaccard similarity.

    `sets` has `node` and `set`, a row for each node of `pairs`.
    """
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([_jaccard(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= similarity
                             for x, y in zip(left, right)], dtype=bool)

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
            .where(similar("x", "y")).select("a", "b"))


def remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links `a`, `b` between components: of each two that have similar texts in one bucket, directly or over others.

    In a bucket, the texts outside its largest component are compared with all texts of other
    components.  Both sides are dealt into parts, and each two parts are one group of rows.
    """
    sized = sets.select("node", (F.octet_length("set") / 4).cast("long").alias("size"))
    known = sized.join(labels, "node", "left").select("node", "size", F.coalesce("label", "node").alias("label"))
    placed = members.join(known, "node")
    split = (placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("components"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                    F.max(F.struct("size", "label")).alias("largest"))
             .where("components > 1 and n > 2")  # two texts have been compared
             .select("bucket", F.col("largest.label").alias("largest"), F.ceil(F.col("size") / PART_SHINGLES).alias("parts"),
                     F.ceil((F.col("size") - F.col("largest.size")) / PART_SHINGLES).alias("outer_parts")))
    as_other = F.expr("transform(sequence(0, outer_parts - 1), p -> struct(p AS outer_part, pmod(xxhash64(node), parts) AS part, false AS outer))")
    as_outer = F.expr("transform(sequence(0, parts - 1), p -> struct(pmod(xxhash64(node), outer_parts) AS outer_part, p AS part, true AS outer))")
    dealt = (placed.join(split, "bucket").withColumn("in_largest", F.col("label") == F.col("largest")).join(sets, "node")
             .select("bucket", "node", "label", "in_largest", "set",
                     F.inline(F.when(F.col("in_largest"), as_other).otherwise(F.concat(as_other, as_outer)))))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = _links_between([np.frombuffer(x, np.uint32) for x in group["set"]], pd.factorize(group["label"])[0],
                               pd.factorize(group["node"], sort=True)[0], group["outer"].to_numpy(bool),
                               group["in_largest"].to_numpy(bool), similarity)
        ends = group["label"].to_numpy()
        return pd.DataFrame({"a": [ends[i] for i, _ in found], "b": [ends[j] for _, j in found]}, dtype=object)

    return dealt.groupBy("bucket", "outer_part", "part").applyInPandas(link, "a binary, b binary").distinct()


def _links_between(sets: list[np.ndarray], labels: np.ndarray, order: np.ndarray, outer: np.ndarray, in_largest: np.ndarray,
                   similarity: float) -> list[tuple[int, int]]:
    """Similar pairs of an `outer` set and another one that join components; `labels` is changed to the joined ones.

    Sets differ in at least as many elements as their sketches, the parities of the elements'
    counts per bit, differ in bits; most pairs are ruled out by that.
    """
    size = np.array([len(x) for x in sets])
    sketch = np.stack([np.packbits((np.bincount(x % SKETCH_BITS, minlength=SKETCH_BITS) & 1).astype(bool)) for x in sets]).view(np.uint64)
    others = np.flatnonzero(~outer)
    other_sketch, other_size = sketch[others], size[others]
    apart_share = (1 - similarity) / (1 + similarity) + 1e-9
    links = []
    for i in np.flatnonzero(outer):
        # two texts outside the largest component meet twice
        open_ = np.flatnonzero((labels[others] != labels[i]) & (in_largest[others] | (order[others] > order[i]))
                               & (np.abs(other_size - size[i]) <= apart_share * (other_size + size[i])))
        apart = np.bitwise_count(other_sketch[open_] ^ sketch[i]).sum(1, dtype=np.int64)
        for j in others[open_[apart <= apart_share * (other_size[open_] + size[i])]]:
            if labels[i] != labels[j] and _jaccard(sets[i], sets[j]) >= similarity:
                labels[labels == labels[j]] = labels[i]
                links.append((i, j))
    return links


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Of two sorted sets."""
    both = np.concatenate([x, y])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common / max(1, len(both) - common)


def connected(links: DataFrame) -> DataFrame:
    """`node` and `label`, the smallest node of its component, for every node of `links`."""
    spark = links.sparkSession
    both = links.union(links.select("b", "a")).toDF("node", "other")
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label"))
    labels = materialize(labels, new_run_dir(spark, "components"))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label")
                .union(labels.select("node", "label")).groupBy("node").agg(F.min("label").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("far"))
        joined = near.join(jump, "label").select("node", F.least("label", "far").alias("label"))
        following = materialize(joined, new_run_dir(spark, "components"))
        changed = following.join(labels.withColumnRenamed("label", "old"), "node").where("label != old").limit(1).count()
        labels = following
        if not changed:
            return labels


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text of `docs`.

    `node` is the text's key, `first` its smallest id, `class_id` the smallest id of its
    class, `class_rows` the rows of the class, `kept` whether the text stands for the
    class, and `wordless` whether it has no words; such rows are classes of their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = materialize(rows.select("id", text_key(F.col("text")).alias("node"), _bands_column(F.col("text")).alias("bands")),
                         new_run_dir(spark, "signatures"))
    nodes = signed.groupBy("node").agg(F.min("bands").alias("bands"), F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    pairs = materialize(leader_pairs(members), new_run_dir(spark, "pairs"))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    if involved.count() <= SENT_KEYS:  # else the join shuffles all texts to find those of the pairs
        involved = F.broadcast(involved)
    texts = (rows.select("id", text_key(F.col("text")).alias("node"), "text").join(involved, "node", "left_semi")
             .dropDuplicates(["node"]).select("node", "text"))
    sets = materialize(shingle_sets(texts), new_run_dir(spark, "shingles"))
    labels = connected(materialize(verified(pairs, sets), new_run_dir(spark, "links")))
    joined = connected(materialize(remaining_links(members, labels, sets), new_run_dir(spark, "links")))
    labelled = (nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
                .join(joined.select(F.col("node").alias("label"), F.col("label").alias("joined")), "label", "left")
                .select("node", "first", "rows", F.col("bands").isNull().alias("wordless"), F.coalesce("joined", "label").alias("label")))
    # classes of one text need no join
    own = labelled.groupBy("label").agg(F.min(F.struct("first", "node")).alias("head"), F.sum("rows").alias("class_rows"))
    return materialize(labelled.join(own, "label").select(
        "node", "first", F.col("head.first").alias("class_id"), F.when(F.col("wordless"), F.lit(1)).otherwise(F.col("class_rows")).cast("long").alias("class_rows"),
        (F.col("head.node") == F.col("node")).alias("kept"), "wordless"), new_run_dir(spark, "classes"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each class, that of its smallest id; rows without words all stay."""
    classes = text_classes(docs, id_col, text_col).where("kept or wordless").select(
        F.col("node").alias("_node"), F.col("first").alias("_first"), F.col("wordless").alias("_wordless"))
    keyed = docs.withColumn("_key", text_key(F.coalesce(text_col, F.lit(""))))
    stay = keyed.join(classes, (F.col("_key") == F.col("_node")) & (F.col("_wordless") | F.col(id_col).eqNullSafe(F.col("_first"))))
    # repeated rows of one id are one document; rows without words are told apart
    return (stay.withColumn("_own", F.when(F.col("_wordless"), F.uuid())).dropDuplicates(["_key", "_own"])
            .select(*docs.columns))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the smallest id of its class, the class's number of documents, and whether it is the one to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classes = text_classes(docs)
    keyed = docs.select("doc_id", text_key(F.coalesce("text", F.lit(""))).alias("node"))
    kept = F.col("wordless") | (F.col("kept") & F.col("doc_id").eqNullSafe(F.col("first")))
    return keyed.join(classes, "node").select(
        "doc_id", F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "class_rows", kept.alias("kept"))
