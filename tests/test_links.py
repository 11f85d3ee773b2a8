"""Following merge and management links on made-up chains, loops and dangling targets."""

from pyspark.sql import functions as F

from tallyhire.operators.links import follow_links


def _walk(spark, edges, stop_at_missing_parent):
    links = spark.createDataFrame(edges, "node_id bigint, parent_id bigint")
    starts = links.filter(F.col("parent_id").isNotNull()).select(F.col("node_id").alias("start_id"))
    out = follow_links(starts, links, stop_at_missing_parent)
    return {r.start_id: (r.end_id, r.hops) for r in out.collect()}


def test_merge_chains(spark):
    # 1 -> 2 -> 3 (3 is a survivor); 4 <-> 5 loop; 6 -> 7 -> 8 -> 7 enters a loop; 9 -> 100 (no row)
    edges = [(1, 2), (2, 3), (3, None), (4, 5), (5, 4), (6, 7), (7, 8), (8, 7), (9, 100)]
    got = _walk(spark, edges, stop_at_missing_parent=False)
    assert got[1] == (3, 2) and got[2] == (3, 1)
    assert got[4] == (None, 2) and got[5] == (None, 2)
    assert got[6] == (None, 2) and got[7] == (None, 2)
    assert got[9] == (100, 1)


def test_management_lines_stop_at_the_last_existing_user(spark):
    # 1 is the top; 2 reports to 1; 3 to 2; 4 to a manager id with no row; 5 manages itself
    links = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 5)], "node_id bigint, parent_id bigint")
    out = follow_links(links.select(F.col("node_id").alias("start_id")), links, stop_at_missing_parent=True)
    got = {r.start_id: (r.end_id, r.hops) for r in out.collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[3] == (1, 2)
    assert got[4] == (4, 0)
    assert got[5][0] is None


def test_long_chains_and_loops_need_few_rounds(spark):
    # 0 -> 1 -> ... -> 300 ends; 1000 -> 1001 -> ... -> 1020 -> 1010 runs into a loop of 11
    edges = [(i, i + 1) for i in range(300)] + [(300, None)] + [(i, i + 1) for i in range(1000, 1020)] + [(1020, 1010)]
    got = _walk(spark, edges, stop_at_missing_parent=False)
    assert all(got[i] == (300, 300 - i) for i in range(300))
    assert all(got[i] == (None, 11) for i in range(1000, 1021))
