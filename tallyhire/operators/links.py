"""Following parent links (merge chains, management lines) by pointer doubling.

Every node points at its parent.  In each round a node takes over the pointer of
the node it points at, so pointers span twice as many links: a chain of any length
is resolved in as many rounds as its length has binary digits.  When a round
finishes no further node, those still open run into a loop.  Each round is written
to the workspace and read back, which keeps plans flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhire.sources.workspace import materialize, new_run_dir


def _double(open_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Let each open node's pointer span the links of the node it points at as well."""
    ahead = nodes.select(F.col("node").alias("at"), F.col("pointer").alias("pointer_2"), F.col("hops").alias("hops_2"),
                         F.col("done").alias("done_2"), F.col("lowest").alias("lowest_2"))
    return open_nodes.join(ahead, F.col("pointer") == F.col("at")).select(
        "node", F.col("pointer_2").alias("pointer"), (F.col("hops") + F.col("hops_2")).alias("hops"),
        F.col("done_2").alias("done"), F.least("lowest", "lowest_2").alias("lowest"))


def _loop_lengths(looping: DataFrame, count: int) -> DataFrame:
    """`node` and `links`, the length of the loop that each node runs into; pointers of `looping` span one link."""
    spark, span = looping.sparkSession, 1
    while span < count:
        looping = materialize(_double(looping, looping), new_run_dir(spark, "links"))
        span *= 2
    # every pointer now lies on a loop, every node of a loop is pointed at, and `lowest` names the loop
    on_loop = looping.join(looping.select(F.col("pointer").alias("node")).distinct(), "node", "left_semi")
    lengths = on_loop.groupBy("lowest").agg(F.count(F.lit(1)).alias("links"))
    names = on_loop.select(F.col("node").alias("pointer"), F.col("lowest").alias("loop"))
    return (looping.select("node", "pointer").join(names, "pointer")
            .join(lengths.withColumnRenamed("lowest", "loop"), "loop").select("node", "links"))


def follow_links(starts: DataFrame, links: DataFrame, stop_at_missing_parent: bool) -> DataFrame:
    """Walk child -> parent links from each start id to the end.

    starts: (start_id).  links: (node_id, parent_id) for every node that exists;
    a null parent ends a walk at that node.
    stop_at_missing_parent: when a parent id has no row in `links`, end at the
    current node (True) or at the parent id, counting that link (False).
    Returns (start_id, end_id, hops); a walk that runs into a loop gives end_id
    null and hops = the number of links of that loop.
    """
    spark = starts.sparkSession
    existing = links.select(F.col("node_id").alias("existing"))
    found = F.col("existing").isNotNull()
    moves = F.col("parent_id").isNotNull() & (found | F.lit(not stop_at_missing_parent))
    one_link = materialize(links.join(existing, F.col("parent_id") == F.col("existing"), "left").select(
        F.col("node_id").alias("node"), F.when(moves, F.col("parent_id")).otherwise(F.col("node_id")).alias("pointer"),
        moves.cast("long").alias("hops"), (~found).alias("done"), F.col("node_id").alias("lowest"),
    ), new_run_dir(spark, "links"))
    nodes, still_open, before = one_link, one_link.where("not done").count(), None
    while still_open and still_open != before:
        nodes = materialize(nodes.where("done").unionByName(_double(nodes.where("not done"), nodes)), new_run_dir(spark, "links"))
        still_open, before = nodes.where("not done").count(), still_open
    walked = starts.join(nodes, F.col("start_id") == F.col("node"), "left")
    if not still_open:
        return walked.select("start_id", F.coalesce("pointer", "start_id").alias("end_id"),
                             F.coalesce("hops", F.lit(0)).cast("int").alias("hops"))
    looping = one_link.join(nodes.where("not done").select("node"), "node", "left_semi")
    loops = _loop_lengths(looping, still_open).withColumnRenamed("node", "looping")
    return walked.join(loops, F.col("start_id") == F.col("looping"), "left").select(
        "start_id", F.when(F.col("links").isNull(), F.coalesce("pointer", "start_id")).alias("end_id"),
        F.coalesce("links", "hops", F.lit(0)).cast("int").alias("hops"))
