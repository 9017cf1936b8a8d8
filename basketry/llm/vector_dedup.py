"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours, at first those that fall on the same
side of random planes. In each round the neighbours of a vector are compared with each
other, as neighbours of neighbours tend to be neighbours, and better ones replace worse.
Lists steer the search only: whatever similar vectors meet on the way are joined, also if
their lists are full of others. What is joined is then compared in blocks to count all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import whole_groups
from basketry.operators.components import connected_components

COSINE = 0.95
#: Neighbours in a list, and rounds of comparing lists before recall is first measured.
NEIGHBOURS, ROUNDS = 8, 2
#: Ways to cut the space by random planes, and vectors that a cell should hold.
CELLINGS, CELL_SIZE = 6, 128
#: Vectors that are compared with each other at once; larger groups are dealt into parts.
MOST_TOGETHER = 512
BLOCK = 1024
#: Vectors whose links are looked up among all vectors at once to measure recall, how many must have links
#: before no more are looked up, and how often that is done at most. Links so rare that 16 samples
#: hold too few are judged by those few.
AUDITED, LEAST_LINKED, MOST_AUDITS = 4096, 100, 16
#: If recall is less after the last round, all vectors are compared with each other.
LEAST_RECALL, MOST_ROUNDS = 0.99, 8
FOUND = "a long, b long, cosine double"


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def first_reached(near: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix of links leads to."""
    first = np.arange(len(near))
    linked = np.flatnonzero(near.any(1))
    near = near[np.ix_(linked, linked)]
    own = np.arange(len(linked))
    while len(linked):
        least = np.minimum(own, np.where(near, own, len(own)).min(1))
        np.minimum.at(least, own, least.copy())  # so that whole groups move at once
        least = least[least]
        if (least == own).all():
            break
        own = least
    first[linked] = linked[own]
    return first


def compare_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Better neighbours within each group of (group, id, vector, worst), sorted by group.

    ``worst`` is the least cosine in the vector's list. Each vector also meets the one with
    the smallest id among those similar to it. Rows without a cosine join each vector to one
    that all links within the group lead to, so that no link is lost with a full list.
    """
    for table, groups in whole_groups(batches):
        ids, worst = table["id"].to_numpy(), table["worst"].to_numpy()
        vectors, found = table["vector"].combine_chunks(), []
        for i, j in groups:
            own, rows = ids[i:j], unit_rows(vectors[i:j])
            cosines = rows @ rows.T
            cosines[own[:, None] == own] = -2
            kept = min(NEIGHBOURS, j - i)
            best = np.argpartition(-cosines, kept - 1, axis=1)[:, :kept]
            hub = np.where(cosines >= COSINE, own, np.iinfo(np.int64).max).argmin(1)[:, None]
            picked = np.hstack([best, hub])
            values = np.take_along_axis(cosines, picked, axis=1)
            good = values > worst[i:j, None]
            good[:, -1] = values[:, -1] >= COSINE
            a, b = np.nonzero(good)
            found.append((own[a], own[picked[a, b]], values[a, b]))
            reached = first_reached(cosines >= COSINE)
            joined = np.flatnonzero(reached != np.arange(j - i))
            found.append((own[joined], own[reached[joined]], np.full(len(joined), np.nan)))
        a, b, cosine = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine, from_pandas=True)], ["a", "b", "cosine"])


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One edge for each vector to what links within its group (group, id, vector, is_left) lead to, sorted by group."""
    for table, groups in whole_groups(batches):
        ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
        for i, j in groups:
            rows, own = unit_rows(vectors[i:j]), ids[i:j]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(own[first_reached(rows @ rows.T >= COSINE)])], ["a", "b"])


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the two blocks of each group of (group, id, vector, is_left), sorted by group."""
    for table, groups in whole_groups(batches):
        ids, left, vectors = table["id"].to_numpy(), table["is_left"].to_numpy(zero_copy_only=False), table["vector"].combine_chunks()
        counted = []
        for i, j in groups:
            rows, own, first = unit_rows(vectors[i:j]), ids[i:j], left[i:j]
            within = first.all()
            near = rows[first] @ (rows if within else rows[~first]).T >= COSINE
            if within:
                np.fill_diagonal(near, False)
                counted.append((own, near.sum(1)))
            else:
                counted += [(own[first], near.sum(1)), (own[~first], near.sum(0))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*counted, strict=True)], ["id", "n"])


class NeighbourGraph(NamedTuple):
    """The vectors (id, vector) and what was found so far (a, b, cosine, joined).

    Rows with a cosine are the lists of neighbours. Those that are ``joined`` belong to one component.
    """

    vectors: DataFrame
    lists: DataFrame

    def improve(self, groups: DataFrame, turn: int = 0) -> NeighbourGraph:
        """Compare the members of each group of (group, id), in parts if it is large; each turn has its own parts."""
        worst = self.lists.groupBy(F.col("a").alias("id")).agg(F.count("cosine").alias("n"), F.min("cosine").alias("worst"))
        worst = worst.select("id", F.when(F.col("n") >= NEIGHBOURS, F.col("worst")).alias("worst"))
        sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / MOST_TOGETHER).alias("parts"))
        large = sizes.where("parts > 1")
        part = F.pmod(F.xxhash64("id", "group", F.lit(turn)), F.coalesce("parts", F.lit(1)))
        dealt = groups.join(large, "group", "left").select(F.xxhash64("group", part).alias("group"), "id")
        known = self.vectors.join(worst, "id", "left").withColumn("worst", F.coalesce("worst", F.lit(-1.0)))
        rows = dealt.join(known, "id").select("group", "id", "vector", "worst").repartition("group").sortWithinPartitions("group")
        found = rows.mapInArrow(compare_lists, FOUND).withColumn("joined", F.col("cosine").isNull())
        every = self.lists.unionByName(found).groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joined").alias("joined"))
        mine = Window.partitionBy("a")
        ranked = every.withColumns(
            {"place": F.row_number().over(mine.orderBy(F.col("cosine").desc_nulls_last(), "b")), "hub": F.min(F.when(F.col("cosine") >= COSINE, F.col("b"))).over(mine)}
        )
        listed = F.when((F.col("place") <= NEIGHBOURS) | (F.col("b") == F.col("hub")), F.col("cosine")).alias("cosine")
        return self._replace(lists=ranked.select("a", "b", listed, "joined").where("joined or cosine is not null").checkpoint())

    def neighbourhoods(self) -> DataFrame:
        """Groups (group, id) of every vector, its neighbours and those it is a neighbour of."""
        ends = F.array(F.struct(F.col("a").alias("group"), F.col("b").alias("id")), F.struct(F.col("b").alias("group"), F.col("a").alias("id")), F.struct(F.col("a").alias("group"), F.col("a").alias("id")))
        return self.lists.where("cosine is not null").select(F.explode(ends).alias("x")).select("x.*").distinct()


def planes_apart(vectors: DataFrame, count: int, turn: int = 0) -> DataFrame:
    """Groups of vectors on the same sides of random planes: (group, id), several for each vector. Each turn has its own planes."""
    bits = max(1, round(np.log2(max(1, count) / CELL_SIZE)))

    @F.arrow_udf(returnType="array<long>")
    def cells(column: pa.Array) -> pa.Array:
        lengths = np.diff(column.offsets.to_numpy())
        found = np.zeros((len(column), CELLINGS), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            planes = np.random.default_rng([length, turn]).standard_normal((length, CELLINGS * bits))
            sides = unit_rows(column.take(pa.array(own))) @ planes > 0
            found[own] = sides.reshape(len(own), CELLINGS, bits) @ (1 << np.arange(bits))
        return pa.array(found.tolist(), pa.list_(pa.int64()))

    placed = vectors.select("id", F.size("vector").alias("length"), F.posexplode(cells("vector")).alias("celling", "cell"))
    return placed.select(F.xxhash64("length", "celling", "cell", F.lit(turn)).alias("group"), "id")


def in_blocks(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """All pairs of blocks of each component's members (node, component): (group, id, vector, is_left), sorted by group."""
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = placed.select("component", F.col("node").alias("id"), "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    group = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    dealt = pairs.select(group, "id", (F.col("block") <= F.col("other")).alias("is_left")).join(vectors, "id")
    return dealt.select("group", "id", "vector", "is_left").repartition("group").sortWithinPartitions("group")


def compare_all(vectors: DataFrame) -> DataFrame:
    """The components of all links, by comparing all vectors of one length with each other."""
    members = vectors.select(F.col("id").alias("node"), F.size("vector").alias("component"))
    return connected_components(in_blocks(members, vectors).mapInArrow(join_blocks, "a long, b long"))


def measure_recall(vectors: DataFrame, components: DataFrame, count: int) -> float:
    """Share of a vector's links that lie within its component, on average over samples of those with links.

    A sample is compared with all of the ``count`` vectors. Each vector weighs the same, so
    that large groups don't hide small ones. Where few vectors have links, further samples
    are drawn, up to all vectors if there aren't many. 1 if no sampled vector has links.
    """
    placed = vectors.join(components.withColumnRenamed("node", "id"), "id", "left").select("id", "vector", F.coalesce("component", "id").alias("component"))
    samples, linked, found = max(1, math.ceil(count / AUDITED)), 0, 0.0
    for turn in range(min(samples, MOST_AUDITS)):
        more, within = audit(placed, placed.where(F.pmod(F.xxhash64("id"), F.lit(samples)) == turn))
        linked, found = linked + more, found + within
        if linked >= LEAST_LINKED:
            break
    return found / linked if linked else 1.0


def audit(placed: DataFrame, sample: DataFrame) -> tuple[int, float]:
    """How many vectors of a small sample have links, and the sum of their shares of links within their components."""
    asked = sample.collect()
    queries = placed.sparkSession.sparkContext.broadcast([(row.id, row.component, unit_rows(pa.array([row.vector], pa.list_(pa.float64())))[0]) for row in asked])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, components, lengths = batch.column(0).to_numpy(), batch.column(2).to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
            for length in np.unique(lengths):
                same = [x for x in queries.value if len(x[2]) == length]
                if not same:
                    continue
                names, sought, own = np.array([x[0] for x in same]), np.array([x[2] for x in same]).T, np.flatnonzero(lengths == length)
                linked, found = np.zeros((2, len(same)), np.int64)
                for part in np.split(own, range(BLOCK, len(own), BLOCK)):
                    near = unit_rows(batch.column(1).take(pa.array(part))) @ sought >= COSINE
                    near &= ids[part][:, None] != names
                    linked += near.sum(0)
                    found += (near & (components[part][:, None] == np.array([x[1] for x in same]))).sum(0)
                some = linked > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (names, linked, found)], ["id", "linked", "found"])

    links = placed.mapInArrow(look_up, "id long, linked long, found long").groupBy("id").agg((F.sum("found") / F.sum("linked")).alias("found"))
    linked, found = links.agg(F.count("*"), F.sum("found")).first()
    return linked, found or 0.0


def link_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """How each vector is linked to others with a cosine of 0.95 or more.

    One row for each key: ``n_links`` other vectors are similar, and ``component_id`` is the
    smallest key that links lead to. Vectors that are null or zero, or hold a null or
    a number that isn't finite, have no links, and neither do vectors of different length.
    Rows that share a key count as one, with the greatest of their vectors. A null key
    has no links and no component. ``key`` must be a whole number. ``recall`` is the share of
    links found, as measured on samples; it is the same in all rows.
    """
    rows = embeddings.groupBy(F.col(key).cast("long").alias("id")).agg(F.max(vector).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = rows.where(F.col("id").isNotNull() & usable).checkpoint()
    none = vectors.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("cosine"), F.lit(False).alias("joined")).limit(0)
    count = vectors.count()
    graph = NeighbourGraph(vectors, none).improve(planes_apart(vectors, count))
    for turn in range(1, MOST_ROUNDS + 1):
        groups = graph.neighbourhoods()
        graph = graph.improve(groups if turn <= ROUNDS else groups.unionByName(planes_apart(vectors, count, turn)), turn)
        if turn >= ROUNDS:
            components = connected_components(graph.lists.where("joined").select("a", "b"))
            recall = measure_recall(vectors, components, count)
            if recall >= LEAST_RECALL:
                break
    else:
        components, recall = compare_all(vectors), 1.0

    counted = in_blocks(components, vectors).mapInArrow(count_links, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))
    linked = counted.join(components.withColumnRenamed("node", "id"), "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"), F.lit(recall).alias("recall")
    )
