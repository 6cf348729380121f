"""Roots and proofs against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the leaf up."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for k, place in enumerate(at):
            siblings[k] += [n for i, n in enumerate(runs[place // 8]) if i != place % 8]
        nodes, at = [digest("".join(run)) for run in runs], [place // 8 for place in at]
    return nodes[0], siblings


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_equals_whole_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "": 8, "a": 9, "b": 73, "c": 700, "é": 64}
    rows = [(g, i, digest(f"{g} {i}")) for g, n in sizes.items() for i in range(n)] + [("a", 3, digest("a 3"))]
    table = spark.createDataFrame(rows, "name string, id int, leaf string").repartition(7).withColumns({c: F.lit(1) for c in ("block", "row", "group", "place", "upper")})
    found = merkle.prove_rows(table, "leaf", "name", ["id"]).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    found = found.withColumn("siblings", merkle.proof_digest(F.col("proof"))).collect()

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [leaf for name, _, leaf in sorted((r for r in rows if r[0] == g), key=lambda r: r[1:])] for g in groups}
    trees = {g: tree(leaves[g]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    want = sorted((str(g), leaf, trees[g][0], root, digest("".join(trees[g][1][i] + above[k]))) for k, g in enumerate(groups) for i, leaf in enumerate(leaves[g]))
    assert sorted((str(r["name"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == want
    assert all(r["folded"] == root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.range(100).select("id", F.lit("a").alias("name"), merkle.leaf_digest(F.col("id"), F.lit(None)).alias("leaf"))
    assert table.first()["leaf"] == digest("1:0-")
    found = merkle.prove_rows(table, "leaf", "name", ["id"]).withColumn("folded", merkle.fold(F.sha2(F.col("leaf"), 256), F.col("proof")))
    assert found.where("folded = root").isEmpty()


def test_empty_table(spark):
    table = spark.createDataFrame([], "id int, name string, leaf string")
    assert merkle.prove_rows(table, "leaf", "name", ["id"]).columns == ["id", "name", "leaf", "subroot", "root", "proof"]
    assert merkle.prove_rows(table, "leaf", "name", ["id"]).isEmpty()


def test_each_leaf_is_stored_as_a_row_of_its_own(spark):
    """A block's proofs together take megabytes, which readers and writers would hold many times."""
    table = spark.range(5000).select(F.lit("a").alias("group"), F.struct("id").alias("order"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.struct("id").alias("row"))
    leaves, upper = merkle.trees(table)
    assert (leaves.count(), upper.count()) == (5000, 2)
