"""A Merkle manifest of a dataset: proof that single rows belong to an unchanged whole.

Each group's rows, in order of their keys, are the leaves of a tree with sixteen children
to a node, and the groups' roots are the leaves of one more tree. Only every second level
is stored, as the subtrees that hang below it. A proof needs the levels between as well;
they are hashed anew from the stored subtree, used for its rows, and forgotten.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHILDREN = 16
#: Nodes of a stored subtree: two levels of children.
SUBTREE = CHILDREN**2
#: The siblings of a node and of all nodes above it, in order of the tree.
PROOF = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    values = [c.cast("string") for c in columns]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)))


def parents(digests: Column) -> Column:
    """Digests of the nodes above ``digests``."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(digests, i * CHILDREN + 1, CHILDREN), "")))


def siblings(digests: Column, at: Column) -> Column:
    """What stands before and after the node ``at`` (from 0) among those of one parent."""
    before, after = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, CHILDREN)
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` (from 0) in its group by key, and the group's ``count``.

    ``leaves`` has columns ``group``, ``key``, ``leaf`` and ``item``. Ranges of keys are sorted
    apart, so that a group may span many tasks; what each range holds of a group is then added up.
    """
    ranges = leaves.repartitionByRange("group", "key", "leaf").sortWithinPartitions("group", "key", "leaf")
    ordered = ranges.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id()).checkpoint()
    parts = ordered.groupBy(F.col("group").alias("of"), F.col("range").alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("of")
    earlier = F.coalesce(F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = parts.withColumns({"earlier": earlier, "count": F.sum("n").over(group)})
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part"))
    return ordered.join(placed, same).select("group", (F.col("row") - F.col("first") + F.col("earlier")).alias("place"), "count", "leaf", "item")


class Tree(NamedTuple):
    """The stored subtrees of each group, from the leaves up, and the groups' roots (group, root)."""

    levels: list[DataFrame]
    roots: DataFrame


def build_trees(leaves: DataFrame) -> Tree:
    """Trees over the leaves (group, key, leaf, item) of each group, in order of their keys.

    A group's only leaf is its root. ``item`` is returned with the leaf's proof.
    """
    levels, nodes = [], number_leaves(leaves)
    while True:
        subtree = F.floor(F.col("place") / SUBTREE).alias("subtree")
        members = F.array_sort(F.collect_list(F.struct(*(c for c in ("place", "leaf", "item") if c in nodes.columns)))).alias("nodes")
        levels.append(nodes.groupBy("group", subtree).agg(F.first("count").alias("count"), members).checkpoint())
        own = F.col("nodes.leaf")
        first = F.when(F.col("count") > 1, parents(own)).otherwise(own)
        stored = levels[-1].select("group", "count", F.col("subtree").alias("place"), first.alias("first"))
        second = F.when(F.col("count") > CHILDREN, parents(F.col("first"))).otherwise(F.col("first"))
        nodes = stored.select("group", "place", F.ceil(F.col("count") / SUBTREE).alias("count"), second[0].alias("leaf"))
        if (levels[-1].agg(F.max("count")).first()[0] or 0) <= SUBTREE:
            return Tree(levels, nodes.select("group", F.col("leaf").alias("root")))


def prove(tree: Tree, above: DataFrame) -> DataFrame:
    """Every leaf's ``item``, ``leaf``, ``root`` and ``proof``.

    ``above`` has each group's ``root`` and the ``proof`` of that root in a larger tree, which may be empty.
    """
    above = above.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(tree.levels):
        upper = above.select(F.col("group").alias("of"), F.col("place").alias("at"), "root", "proof")
        known = level.join(upper, F.col("group").eqNullSafe(F.col("of")) & (F.col("subtree") == F.col("at")))
        between = known.select("group", "count", "root", "proof", "nodes", parents(F.col("nodes.leaf")).alias("between"))
        runs = F.transform(
            F.sequence(F.lit(0), F.size("between") - 1),
            lambda i: F.struct(
                F.slice("nodes", i * CHILDREN + 1, CHILDREN).alias("run"),
                F.when(F.col("count") > CHILDREN, F.concat(F.array(siblings(F.col("between"), i)), F.col("proof"))).otherwise(F.col("proof")).alias("proof"),
            ),
        )
        apart = between.select("group", "count", "root", F.explode(runs).alias("x")).select("group", "count", "root", "x.*")
        nodes = apart.select("group", "count", "root", "proof", F.col("run.leaf").alias("run"), F.posexplode("run").alias("at", "node"))
        proof = F.when(F.col("count") > 1, F.concat(F.array(siblings(F.col("run"), F.col("at"))), F.col("proof"))).otherwise(F.col("proof"))
        above = nodes.select("group", "root", "node.*", proof.alias("proof"))
    return above.select("item", "leaf", "root", "proof")


class Manifest(NamedTuple):
    """The root of the whole dataset (None if it is empty), the trees of its groups, and the tree of their roots."""

    root: str | None
    groups: Tree
    top: Tree


def build_manifest(leaves: DataFrame) -> Manifest:
    """A manifest of ``leaves``: columns ``group`` and ``key`` give their order, ``leaf`` is a row's digest.

    ``item`` is whatever should be returned with a leaf's proof. Groups and keys may be null and
    come first then; rows that share a key are ordered by digest.
    """
    groups = build_trees(leaves.select("group", "key", "leaf", "item").checkpoint())
    top = build_trees(groups.roots.select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("root").alias("leaf"), F.col("group").alias("item")).checkpoint())
    root = top.roots.first()
    return Manifest(root and root["root"], groups, top)


def prove_rows(manifest: Manifest) -> DataFrame:
    """For each row its ``item`` and ``leaf``, the ``subroot`` of its group, and the ``proof`` that leads to the manifest's root."""
    subroots = prove(manifest.top, manifest.top.roots.withColumn("proof", F.array().cast(PROOF)))
    above = subroots.select(F.col("item").alias("group"), F.col("leaf").alias("root"), "proof")
    return prove(manifest.groups, above).withColumnRenamed("root", "subroot")
