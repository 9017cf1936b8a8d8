"""Manifests against trees that plain Python hashes. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm.manifest import build_manifest, fold, prove_rows, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def leaves_of(spark, rows):
    table = spark.createDataFrame(rows, "key long, group string, text string").repartition(5)
    leaf = row_digest(F.col("key"), F.col("text"))
    return table.select("group", "key", leaf.alias("leaf"), F.struct("key", "text").alias("item"))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 17], [2, 256, 257], [4100, 1, 33]])
def test_roots_and_proofs(spark, sizes):
    groups = [None, "", *(f"g{i}" for i in range(len(sizes)))][-len(sizes) :] if len(sizes) < 3 else [None, "Zoë", "a"]
    rows = [(7 * k, group, None if k % 5 == 3 else f"é{k}") for group, size in zip(groups, sizes) for k in range(size)]
    manifest = build_manifest(leaves_of(spark, rows))

    def leaf(key: int, text: str | None) -> str:
        return sha(f"{len(str(key))}:{key}", "-" if text is None else f"{len(text.encode())}:{text}")

    subroots = {group: root_of([leaf(k, t) for k, g, t in rows if g == group]) for group in groups}
    assert manifest.root == root_of([subroots[g] for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    wrong = F.sha2(F.lit("another row"), 256)
    proved = prove_rows(manifest).select("item.*", "leaf", "subroot", fold(F.col("leaf"), F.col("proof")).alias("told"), fold(wrong, F.col("proof")).alias("wrong")).collect()
    assert sorted(r.leaf for r in proved) == sorted(leaf(k, t) for k, _, t in rows)
    assert {r.subroot for r in proved} == set(subroots.values())
    assert all(r.told == manifest.root != r.wrong for r in proved)


def test_repeated_and_missing_keys_and_no_rows(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "a", "y"), (1, "a", "z"), (1, "a", "y")]
    manifest = build_manifest(leaves_of(spark, rows))
    proved = prove_rows(manifest).select("item.*", fold(F.col("leaf"), F.col("proof")).alias("told")).collect()
    assert len(proved) == 5 and {r.told for r in proved} == {manifest.root}
    empty = build_manifest(leaves_of(spark, []))
    assert empty.root is None and prove_rows(empty).count() == 0
