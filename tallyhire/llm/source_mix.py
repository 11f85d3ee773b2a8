"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as the corpus.  Blocks of equal length are seats: each goes
to the source with the highest quotient target / (2 * blocks so far + 1), and a
source's blocks go to its shards by the same rule.  Within a shard documents stand in
a seeded order and the quota takes blocks from its start; a quota beyond the shard's
length goes round again, three times at most.  Only the document at the cut is taken
in part.

Sizes are words between ASCII white space.  Null and empty texts have size 0 and are
never taken.  A null source is a source of its own, the last one.  Repeated rows count
and are taken as rows.  Reruns agree, as the order follows from a document's id and text.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table

BLOCK_WORDS = 16
#: A source is split into shards of about this many words, and more once there are MOST_SHARDS.
SHARD_WORDS = 100_000
MOST_SHARDS = 20_000
REPEATS = 3


def sainte_lague(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per party by highest quotients votes / (2s + 1), none above its `most`; earlier parties win ties."""
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    given = lambda d: np.minimum(np.floor(votes / d + 0.5).astype(np.int64), most)
    low, high = 1e-12, 2 * votes.max(initial=0) + 1  # with the divisor `high` nobody has a seat
    for _ in range(200):
        middle = (low + high) / 2
        if given(middle).sum() > seats:
            low = middle
        else:
            high = middle
    quota = given(high)
    queue = [(-v / (2 * s + 1), i) for i, (v, s, m) in enumerate(zip(votes, quota, most)) if s < m and v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(quota.sum())):
        _, i = heapq.heappop(queue)
        quota[i] += 1
        if quota[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * quota[i] + 1), i))
    return quota


def share_targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share out the sum of sizes by weight; what a source cannot take at three times its size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        left = sizes.sum() - target[full].sum()
        share = left * weights / weights[~full].sum()
        over = ~full & (share > REPEATS * sizes)
        if not over.any():
            target[~full] = share[~full]
            break
        target[over] = REPEATS * sizes[over]
        full |= over
    return target


def _plan(shards: list, block: int) -> list[tuple]:
    """Per shard: source, shard, source size, target, whole rounds and words of the last round."""
    names = sorted({r.source for r in shards if r.source is not None}) + [None] * any(r.source is None for r in shards)
    own = {name: [] for name in names}
    for r in sorted(shards, key=lambda r: r.shard):
        own[r.source].append(r)
    sizes = np.array([sum(r.words for r in own[name]) for name in names], np.int64)
    targets = share_targets(sizes, np.arange(len(names)) % 3 + 1)
    seats = lambda words: -(-REPEATS * words // block)
    quotas = sainte_lague(targets, round(targets.sum() / block), seats(sizes))
    plan = []
    for name, size, target, quota in zip(names, sizes, targets, quotas):
        words = np.array([r.words for r in own[name]], np.int64)
        for r, n in zip(own[name], sainte_lague(words, int(quota), seats(words))):
            rounds, rest = divmod(min(int(n) * block, REPEATS * r.words), max(1, r.words))
            plan.append((name, r.shard, int(size), float(target), int(rounds), int(rest)))
    return plan


def mix_sources(docs: DataFrame, into: str = "mix", source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", block: int = BLOCK_WORDS, seed: int = 11) -> DataFrame:
    """Add the struct `into`: `size`, `source_size`, `target` and `taken`, the words of the document in the mix."""
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = docs.withColumns({"_size": size, "_place": place})
    # a fine split by hash first: how many of its parts make up a shard depends on the source's size
    fine = F.pmod(F.shiftright("_place", 20), F.lit(MOST_SHARDS))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("_size").alias("words")).collect()
    shard_words = max(SHARD_WORDS, sum(r.words for r in sizes) // MOST_SHARDS)
    counts = spark.createDataFrame([(r.source, max(1, -(-r.words // shard_words))) for r in sizes], "source string, _shards int")
    return _taken(sized, counts, fine, into, source_col, block)


def _taken(sized: DataFrame, counts: DataFrame, fine: Column, into: str, source_col: str, block: int) -> DataFrame:
    spark = sized.sparkSession
    # one row per source and one per shard: both lists are bounded by MOST_SHARDS and the number of sources
    sharded = (sized.join(F.broadcast(counts.withColumnRenamed("source", "_source")), F.col(source_col).eqNullSafe(F.col("_source")))
               .withColumn("_shard", F.pmod(fine, F.col("_shards"))))
    shards = sharded.groupBy(F.col(source_col).alias("source"), F.col("_shard").alias("shard")).agg(F.sum("_size").alias("words")).collect()
    plan = spark.createDataFrame(_plan(shards, block), "_of string, _part int, _source_size long, _target double, _rounds long, _rest long")
    ahead = Window.partitionBy(source_col, "_shard").orderBy("_place", "_size").rowsBetween(Window.unboundedPreceding, -1)
    mixed = (sharded.withColumn("_ahead", F.coalesce(F.sum("_size").over(ahead), F.lit(0)))
             .join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_part"))))
    last = F.least(F.col("_size"), F.greatest(F.lit(0), F.col("_rest") - F.col("_ahead")))
    taken = (F.col("_rounds") * F.col("_size") + last).cast("long")
    added = F.struct(F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                     F.col("_target").alias("target"), taken.alias("taken"))
    return mixed.withColumn(into, added).drop(
        "_size", "_place", "_source", "_shards", "_shard", "_ahead", "_of", "_part", "_source_size", "_target", "_rounds", "_rest")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its `n`-th word."""
    ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(ends, 1, n.cast("int")), "")


def repeat_taken(docs: DataFrame, mix: Column, text_col: str = "text") -> DataFrame:
    """One row per time a document is in the mix; the last may hold its first words only."""
    size, taken = mix["size"], mix["taken"]
    turns = F.when(taken > 0, F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))).otherwise(F.array().cast("array<int>"))
    rest = taken - (F.col("_turn") - 1) * size
    return (docs.withColumn("_turn", F.explode(turns))
            .withColumn(text_col, F.when(rest >= size, F.col(text_col)).otherwise(first_words(F.col(text_col), rest)))
            .drop("_turn"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
