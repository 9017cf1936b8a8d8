"""Exact search for the vectors with the largest inner products.

Vectors are turned into whole numbers first, so that scores are exact. A vector is cut into
segments, and the segments' means and deviations bound its inner product with any other
vector. A few long segments rule out most candidates, more and shorter ones most of the
rest, and only what is left is multiplied in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A component is multiplied by this and rounded down.
SCALE = 256
#: Segments of a vector at each resolution, from coarse to fine.
RESOLUTIONS = (4, 16)
#: Components of the queries that all tasks get at once (32 MB).
BLOCK_VALUES = 1 << 22
#: Pairs of a query and a candidate that are bounded at once.
PAIRS = 1 << 20
LEAST_SCORE, LARGEST_SCORE = -(1 << 63), (1 << 63) - 1
#: A product of whole matrices takes less time than one in so many of its pairs alone.
DENSE = 16
FOUND = "query_id long, vec_id long, score long"


def by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors as matrices of whole numbers, one for each length of vectors."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        own = pa.array(np.flatnonzero(lengths == length))
        values = vectors.take(own).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield ids.take(own).to_numpy(), np.floor(values * SCALE).reshape(len(own), length)


def segment_features(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that two rows' inner product is at most that of their features."""
    starts = np.arange(segments) * rows.shape[1] // segments
    lengths = np.diff(starts, append=rows.shape[1])
    sums, squares = np.add.reduceat(rows, starts, axis=1), np.add.reduceat(rows**2, starts, axis=1)
    deviations = np.sqrt(np.maximum(lengths * squares - sums**2, 0))
    return np.hstack([sums, deviations]) / np.sqrt(np.tile(lengths, 2))


def products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``."""
    if len(i) * DENSE > len(a) * len(b):
        return (a @ b.T)[i, j]
    step = BLOCK_VALUES // max(1, a.shape[1]) + 1
    parts = (slice(k, k + step) for k in range(0, len(i), step))
    return np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", a[i[part]], b[j[part]]) for part in parts)])


class Search:
    """The best candidates so far for queries of one length."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, most: int) -> None:
        self.ids, self.rows, self.most = ids, rows, most
        self.features = [segment_features(rows, n) for n in RESOLUTIONS if 2 * n <= rows.shape[1]]
        self.best = tuple(np.empty(0, np.int64) for _ in FOUND.split(","))
        self.least = np.full(len(ids), -np.inf)  # scores that a further candidate must reach

    def near(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row whose bounds reach the query's least score."""
        sizes = np.linalg.norm(self.rows, axis=1), np.linalg.norm(rows, axis=1)
        least = self.least[:, None] - 0.5 - 1e-7 * np.outer(*sizes)  # more than what rounding takes from a bound
        if not self.features:
            return np.indices(least.shape).reshape(2, -1)
        query, row = np.nonzero(~(self.features[0] @ segment_features(rows, RESOLUTIONS[0]).T < least))
        for own, segments in zip(self.features[1:], RESOLUTIONS[1:]):
            left = ~(products(own, query, segment_features(rows, segments), row) < least[query, row])
            query, row = query[left], row[left]
        return query, row

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        query, row = self.near(rows)
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        sums = products(self.rows, query, rows, row)
        peaks = np.abs(self.rows).max(1, initial=0)[query] * np.abs(rows).max(1, initial=0)[row] * rows.shape[1]
        large = np.flatnonzero(~(peaks < 2**53))  # a float doesn't hold such a sum exactly
        sums[large] = 0
        scores = sums.astype(np.int64)
        for i in large:
            exact = sum(int(x) * int(y) for x, y in zip(self.rows[query[i]], rows[row[i]]))
            scores[i] = min(max(exact, LEAST_SCORE), LARGEST_SCORE)
        good = scores >= self.least[query]
        query, row, scores = query[good], row[good], scores[good]
        self.keep(np.concatenate([self.best[0], query]), np.concatenate([self.best[1], ids[row]]), np.concatenate([self.best[2], scores]))

    def keep(self, query: np.ndarray, name: np.ndarray, score: np.ndarray) -> None:
        """Keep each query's best, with the best score of candidates that share an id."""
        order = np.lexsort((~score, name, query))
        query, name, score = query[order], name[order], score[order]
        again = np.append(False, (query[1:] == query[:-1]) & (name[1:] == name[:-1]))[: len(query)]
        query, name, score = query[~again], name[~again], score[~again]
        order = np.lexsort((name, ~score, query))
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, name, score = (x[order][place < self.most] for x in (query, name, score))
        self.best = query, name, score
        full, counts = np.unique(query, return_counts=True)
        last = np.cumsum(counts) - 1
        self.least[full[counts == self.most]] = score[last[counts == self.most]]


def search_block(rows: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    """Each task's best candidates among ``rows`` (id, vector) for a block of queries (id, vector)."""
    context = rows.sparkSession.sparkContext
    queries = queries.combine_chunks()
    chunks = queries["id"].chunks and by_length(queries["id"].chunk(0), queries["vector"].chunk(0))
    asked = context.broadcast({matrix.shape[1]: (ids, matrix) for ids, matrix in chunks})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {length: Search(ids, matrix, most) for length, (ids, matrix) in asked.value.items()}
        for batch in batches:
            for ids, matrix in by_length(*batch.columns):
                if found := searches.get(matrix.shape[1]):
                    step = PAIRS // len(found.ids) + 1
                    for i in range(0, len(ids), step):
                        found.add(ids[i : i + step], matrix[i : i + step])
        for found in searches.values():
            query, name, score = found.best
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.ids[query], name, score)], ["query_id", "vec_id", "score"])

    best = rows.mapInArrow(search, FOUND).checkpoint()
    asked.destroy()
    return best


def largest_products(queries: DataFrame, vectors: DataFrame, most: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``most`` vectors with the largest inner products, other than the one with its own key.

    One row per query and ``rank`` (from 1): ``query_id``, ``vec_id`` and ``score``. Equal scores
    are ranked by the smaller key. Only vectors of one length are compared. Null vectors, those
    that hold a null or a number that isn't finite, and rows without a key take no part. Of
    candidates that share a key the best score counts, of such queries the greatest vector.
    ``key`` must be a whole number. Scores beyond the range of a long are set to its ends.

    Queries are dealt into blocks of bounded size. All tasks get a block at once and read the
    vectors where they are stored, so that only the best candidates are shuffled.
    """

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))

    asked = usable(queries).groupBy("id").agg(F.max("vector").alias("vector")).checkpoint()
    blocks = (asked.agg(F.sum(F.size("vector"))).first()[0] or 0) // BLOCK_VALUES + 1
    parts = [search_block(usable(vectors), asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), most) for block in range(blocks)]
    best = functools.reduce(DataFrame.unionByName, parts).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
