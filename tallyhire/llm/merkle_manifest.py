"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs.

Rows are the leaves of one tree per group, in id order; runs of three nodes are hashed to
their parent until one is left, and the groups' roots are joined to one root alike.

Digests move by time-forward processing.  Nodes are labelled by the time at which their last
leaf has passed.  A priority queue ordered by label delivers the digests of children to their
parent as soon as its turn comes, so few wait at any time.  A sweep in the reverse order then
delivers to every node the rest of its proof, which is its parent's plus its own siblings.
Trees are cut into blocks of `FAN_OUT ** BLOCK_LEVELS` leaves: inside a block the queue is a
heap, and between blocks it is Spark's sorted shuffle.  The largest group is spread over as
many tasks as it has blocks.

Null ids come first; rows with one id are ordered by their digest, and each of them is a leaf.
A null group is a tree of its own and the first.  Other columns pass through unchanged.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhire.llm.common import read_table
from tallyhire.sources.workspace import materialize, new_run_dir

FAN_OUT = 3
BLOCK_LEVELS = 8

_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_NODE = "tree string, position long, size long, digest string"


def joined_digest(digests: list[str]) -> str:
    """SHA-256 over hexadecimal digests one after another, in hexadecimal."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _height(size: int) -> int:
    """Levels between `size` nodes and their root."""
    height = 0
    while size > 1:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def sweep_up(leaves: list[str], height: int) -> list[tuple[int, int, list[str]]]:
    """Every inner node as its level, place in the level and children's digests, by label; the root comes last."""
    queue: list[tuple[int, int, int, int, str]] = []
    swept = []

    def send(level: int, place: int, digest: str) -> None:
        if level < height:
            parent = place // FAN_OUT
            last_leaf = min((parent + 1) * FAN_OUT ** (level + 1), len(leaves))
            heapq.heappush(queue, (last_leaf, level + 1, parent, place, digest))

    for now, leaf in enumerate(leaves, 1):
        send(0, now - 1, leaf)
        while queue and queue[0][0] <= now:
            label, children = queue[0][:3], []
            while queue and queue[0][:3] == label:
                children.append(heapq.heappop(queue)[4])
            swept.append((*label[1:], children))
            send(*label[1:], joined_digest(children))
    return swept


def sweep_down(swept: list[tuple[int, int, list[str]]], above: list[str], n_leaves: int) -> list[list[str]]:
    """Each leaf's proof, as the digests before and after its own at each level up to the root."""
    proofs = {(swept[-1][0], swept[-1][1]) if swept else (0, 0): above}
    for level, place, children in reversed(swept):
        rest = proofs.pop((level, place))
        for i in range(len(children)):
            proofs[level - 1, place * FAN_OUT + i] = ["".join(children[:i]), "".join(children[i + 1:]), *rest]
    return [proofs[0, i] for i in range(n_leaves)]


def _block_root(nodes: pa.Table, levels: int) -> pa.Table:
    """The one node that a block comes to after `levels` levels."""
    nodes = nodes.sort_by("position")
    digests, size = nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py()
    swept, block = sweep_up(digests, min(_height(size), levels)), FAN_OUT ** levels
    return pa.table({"tree": nodes.column("tree")[:1], "position": pa.array([nodes.column("position")[0].as_py() // block], pa.int64()),
                     "size": pa.array([-(-size // block)], pa.int64()),
                     "digest": [joined_digest(swept[-1][2]) if swept else digests[0]]})


def _hand_down(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Give the nodes of a block their proofs, which end in that of the block's root."""
    nodes = nodes.sort_by("position")
    digests, size = nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py()
    rest = [d for step in above.column("proof")[0].as_py() for d in (step["before"], step["after"])]
    proofs = sweep_down(sweep_up(digests, min(_height(size), levels)), rest, len(digests))
    flat = pa.array([d for p in proofs for d in p], pa.string())
    steps = pa.StructArray.from_arrays([flat[::2], flat[1::2]], ["before", "after"])
    ends = pa.array([0] + [len(proofs[0]) // 2 * (i + 1) for i in range(len(proofs))], pa.int32())
    same = lambda name: pa.array([above.column(name)[0].as_py()] * len(proofs), pa.string())
    return nodes.select(["tree", "position", "digest", "row"]).append_column("subroot", same("subroot")).append_column(
        "root", same("root")).append_column("proof", pa.ListArray.from_arrays(ends, steps))


def _placed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Number each tree's nodes in order and add its size, without a task that sees a whole tree; and the largest size."""
    spark = nodes.sparkSession
    ordered = materialize(nodes.repartitionByRange("tree", "order").sortWithinPartitions("tree", "order")
                          .withColumn("serial", F.monotonically_increasing_id()), new_run_dir(spark, "manifest"))
    part = F.shiftright("serial", 33).alias("part")
    # one row per tree and partition
    tree = Window.partitionBy("tree")
    spans = ordered.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("serial").alias("first")).select(
        "tree", "part", "first", F.sum("n").over(tree).alias("size"),
        F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    placed = ordered.withColumn("part", part).join(spans, ["tree", "part"]).select(
        "tree", (F.col("serial") - F.col("first") + F.col("before")).alias("position"), "size", "digest", "row")
    return placed, spans.agg(F.max("size")).first()[0] or 0


def _proved(nodes: DataFrame, largest: int, levels: int, joined: bool = False) -> DataFrame:
    """The nodes with their tree's root as `subroot`, the `root` over all trees and the proof up to there."""
    spark = nodes.sparkSession
    block = F.floor(F.col("position") / FAN_OUT ** levels).cast("long").alias("block")
    if largest > 1:
        tops = materialize(nodes.select("tree", "position", "size", "digest").groupBy("tree", block)
                           .applyInArrow(lambda t: _block_root(t, levels), _NODE), new_run_dir(spark, "manifest"))
        above = _proved(tops.withColumn("row", F.lit(None).cast("int")), -(-largest // FAN_OUT ** levels), levels, joined)
        schema = T.StructType([*(nodes.schema[c] for c in ("tree", "position", "digest", "row")), T.StructField("subroot", T.StringType()),
                               T.StructField("root", T.StringType()), T.StructField("proof", _PROOF)])
        return nodes.groupBy("tree", block).cogroup(above.drop("row").groupBy("tree", "position")).applyInArrow(
            lambda left, right: _hand_down(left, right, levels), schema)
    if joined or not largest:
        return nodes.select("tree", "position", "digest", "row", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                            F.array().cast(_PROOF).alias("proof"))
    # each tree is one node now, and these are the leaves of the last tree
    roots, trees = _placed(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                        F.struct("tree", "position", "row").alias("row")))
    return _proved(roots, trees, levels, True).select("row.*", "digest", F.col("digest").alias("subroot"), "root", "proof").select(
        "tree", "position", "digest", "row", "subroot", "root", "proof")


def prove_rows(leaves: DataFrame, digest: str, group: str, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The columns of `leaves` with `subroot`, `root` and `proof`.

    `proof` has one entry per level, from the leaf up: the digests `before` and `after` the
    node in its run, one after another.  A task handles blocks of `levels` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null first
    nodes, largest = _placed(leaves.select(tree.alias("tree"), F.struct(F.col(order), F.col(digest)).alias("order"),
                                           F.col(digest).alias("digest"), F.struct("*").alias("row")))
    return _proved(nodes, largest, levels).select("row.*", "subroot", "root", "proof")


def row_digest(*columns: Column) -> Column:
    """SHA-256 over values, each with its length in bytes in front, or `-` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all sibling digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which half of the texts have lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         digest(F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))).alias("found"))
    return (prove_rows(leaves, "leaf", "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                    folded(F.col("found"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
