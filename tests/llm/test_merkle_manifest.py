"""Manifest digests, proofs and their check against a plain tree, on small invented rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tallyhire.llm import merkle_manifest
from tests.llm.rows import ODD_TEXTS, documents, prose, write_tables


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each node's siblings and steps up to it."""
    paths, spread = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in spread[k]:
                    paths[leaf].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        nodes, spread = [digest(*(nodes[j] for j in r)) for r in runs], [[x for j in r for x in spread[j]] for r in runs]
    return nodes[0], paths


def expected(rows):
    def leaf(r, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    groups = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(r.source, []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r, r.text) for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = {}
    for s, rest in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            found = r.text.replace("\n", "") if r.text and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 else r.text
            fold = leaf(r, found)
            for before, after in path + rest:
                fold = digest(*before, fold, *after)
            proof = digest(*(d for before, after in path + rest for d in before + after))
            out[r.doc_id] = (leaf(r, r.text), trees[s][0], root, proof, fold, fold == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_is_that_of_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    prove = merkle_manifest.prove_rows
    monkeypatch.setattr(merkle_manifest, "prove_rows", lambda *a: prove(*a, levels=levels))
    docs = documents(spark, ODD_TEXTS + [prose(i, 12) for i in range(40)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 7, "ä alone").otherwise(F.col("source"))).repartition(3)
    got = merkle_manifest.verify_documents(spark, write_tables(tmp_path, documents=docs)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(docs.collect()) and len(got) == docs.count()


def test_one_row_null_and_repeated_rows_and_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([(None, "a", None), (1, "a", "x"), (1, "a", "x"), (1, "b", "y")], "id long, tree string, row string")
    leaves = rows.withColumn("digest", merkle_manifest.row_digest(F.col("id"), F.col("row")))
    got = merkle_manifest.prove_rows(leaves, "digest", "tree", "id")
    assert got.columns == ["id", "tree", "row", "digest", "subroot", "root", "proof"]
    whole = got.select(merkle_manifest.folded(F.col("digest"), F.col("proof")).alias("fold"), "root").collect()
    assert len(whole) == 4 and len({x for r in whole for x in r}) == 1
    one = merkle_manifest.prove_rows(leaves.limit(1), "digest", "tree", "id").first()
    assert one.root == one.subroot == one.digest and one.proof == []
    assert merkle_manifest.prove_rows(leaves.limit(0), "digest", "tree", "id").collect() == []
