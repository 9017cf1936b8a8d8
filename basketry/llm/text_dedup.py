"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document's shingles are its runs of five words, weighted by how often they occur in it
and how rare they are among all documents. Improved consistent weighted sampling draws
samples that two documents share with the probability of their weighted Jaccard
similarity, and a second set of samples does so for the plain one. Documents that agree in a band of samples are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks, whole_groups
from basketry.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares a band of four samples with probability 0.998.
BANDS, BAND_SAMPLES = 12, 4
SAMPLES = BANDS * BAND_SAMPLES
#: Sets of samples: by weight, and with all shingles alike.
SETS = 2
#: Shingles in a smaller share of all texts weigh as much as those in one text. So at most a thousand
#: times as many shingles as an average text has are kept with a weight of their own.
COMMON_SHARE = 0.001
#: Number of texts from which on a shingle in a single one has the full weight of 2.
FULL_WEIGHT_TEXTS = 1 << 16
#: Random numbers of the sampling are drawn from a table of this size.
POOL = 1 << 16
#: Pairs that share fewer samples of a set are 3.5 standard deviations below the least similarity.
LEAST_SHARED = round(SAMPLES * (SIMILARITY - 3.5 * (SIMILARITY * (1 - SIMILARITY) / SAMPLES) ** 0.5))
#: Larger sets of candidates are compared in parts, each pair of parts in a task of its own.
MOST_TOGETHER = 20_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def _is_word() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * GOLDEN
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


def shingle_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles: the text's number, the shingle's hash, how often it occurs.

    Words are runs of letters and digits in lower case. A text of fewer than five words has
    one shingle of all its words; a text without words has none.
    """
    joined = "\n".join(x.lower() for x in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    word = _is_word()[codes]
    first = np.flatnonzero(word & ~np.append(False, word[:-1]))
    if not len(first):
        return np.array([], np.int64), np.array([], np.uint32), np.array([], np.int64)
    place = np.arange(len(codes), dtype=np.uint64)
    place -= np.repeat(np.append(np.uint64(0), place[first]), np.diff(first, prepend=0, append=len(codes)))
    letters = np.where(word, _mix(codes.astype(np.uint64) | place << np.uint64(21)), np.uint64(0))
    words = _mix(np.add.reduceat(letters, first))
    ends = np.cumsum([len(x.lower()) + 1 for x in texts])
    text = np.searchsorted(ends, first, "right")
    begins, counts = np.unique(text, return_index=True, return_counts=True)[1:]
    left = np.repeat(begins + counts, counts) - np.arange(len(text))  # words from here to the text's end
    hashes = words
    for i in range(1, SHINGLE_WORDS):
        hashes = _mix(hashes) + np.where(left > i, np.append(words[i:], np.zeros(i, np.uint64))[: len(words)], np.uint64(0))
    keep = left >= SHINGLE_WORDS
    keep[begins] = True
    keys, counts = np.unique(text[keep].astype(np.uint64) << np.uint64(32) | _mix(hashes[keep]) >> np.uint64(32), return_counts=True)
    return (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), counts


class Rarity(NamedTuple):
    """Weights of the shingles that are common, by their hashes in order, and the weight of all others."""

    common: np.ndarray
    weights: np.ndarray
    rare: np.float32

    def of(self, ids: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(ids), self.rare)
        at = np.minimum(np.searchsorted(self.common, ids), len(self.common) - 1)
        return np.where(self.common[at] == ids, self.weights[at], self.rare)


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a block each shingle occurs."""
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            ids, counts = np.unique(shingle_texts(block)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int32)), pa.array(counts)], ["id", "n"])


def fit_rarity(documents: DataFrame, text: str = "text") -> Rarity:
    """Weights of shingles, from 1 for those in all documents to 2, by counts over all documents."""
    total = documents.count()
    counted = documents.select(text).mapInArrow(count_shingles, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counted.where(F.col("n") >= max(2, COMMON_SHARE * total)).toArrow()
    common, counts = rows["id"].to_numpy().view(np.uint32), rows["n"].to_numpy()
    order = np.argsort(common)

    def weight(count: np.ndarray | int) -> np.ndarray:
        return np.float32(1 + np.log1p(total / count) / np.log1p(max(total, FULL_WEIGHT_TEXTS)))

    return Rarity(common[order], weight(counts[order]), weight(1))


def weigh(texts: list[str], rarity: Rarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's shingles with their TF-IDF weights."""
    text, ids, counts = shingle_texts(texts)
    return text, ids, ((1 + np.log(counts)) * rarity.of(ids)).astype(np.float32)


@functools.cache
def _random() -> tuple[np.ndarray, ...]:
    """The sampling's random numbers: r and log c (c, r of a gamma distribution), beta, and a factor for each sample."""
    rng = np.random.default_rng(20)
    r, c = rng.gamma(2, 1, (2, POOL))
    factors = rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return r.astype(np.float32), np.log(c).astype(np.float32), rng.random(POOL, np.float32), factors


def sample(starts: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of each text, whose shingles begin at ``starts``: one row per text, first those by weight, then the plain ones."""
    r_pool, c_pool, beta_pool, factors = _random()
    plain_pool = c_pool - r_pool * (1 - beta_pool)  # the value of a shingle of weight 1
    logs = np.log(weights)
    drawn = np.empty((len(starts), SETS * SAMPLES), np.uint32)

    def least(value: np.ndarray, name: np.ndarray) -> np.ndarray:
        """The name with the least value. Shifted to be positive, floats are ordered as their bits are."""
        order = np.maximum(value + np.float32(512), np.float32(0)).view(np.uint32).astype(np.uint64) << np.uint64(32)
        return np.minimum.reduceat(order | name, starts)

    for i, factor in enumerate(factors):
        at = (ids * factor) >> np.uint32(16)
        r, beta = r_pool[at], beta_pool[at]
        level = np.floor(logs / r + beta)
        value = c_pool[at] - r * (level - beta + 1)
        drawn[:, i] = least(value, ids ^ level.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B))
        drawn[:, SAMPLES + i] = least(plain_pool[at], ids)
    return drawn


def _rows(values: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in values], pa.binary())


def similar_pairs(keys: np.ndarray, samples: np.ndarray, ids: list[np.ndarray], weights: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links of at least the least similarity that connect all candidates which such links connect.

    Two documents are linked if the weighted Jaccard similarity of their shingles is high
    enough, or the plain one: a few rare words don't part copies. From one document on,
    everything reached so far is compared with what isn't yet reached; pairs that are
    connected already need no comparison.
    """
    count = len(keys)
    sums, sizes = np.array([w.sum() for w in weights]), np.array([len(w) for w in weights])

    def least(union: float | np.ndarray) -> float | np.ndarray:
        return SIMILARITY * union * (1 - 1e-6)

    names, places = np.unique(np.concatenate(ids), return_inverse=True)
    places = np.split(places, np.cumsum([len(x) for x in ids])[:-1])
    own = np.zeros(len(names), np.float32)
    # Begin with those that share most samples with the others, as they reach most.
    common = np.zeros(count, np.int64)
    for column in samples.T if count > 2 else ():
        _, inverse, times = np.unique(column, return_inverse=True, return_counts=True)
        common += times[inverse]
    links, left = [], np.argsort(-common, kind="stable")
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop(0)
            near = ((samples[left] == samples[one]).reshape(-1, SETS, SAMPLES).sum(2) >= LEAST_SHARED).any(1)
            # Neither similarity can be more than the smaller total's share of the larger.
            near &= np.any([np.minimum(x[left], x[one]) >= least(np.maximum(x[left], x[one])) for x in (sums, sizes)], axis=0)
            own[places[one]] = weights[one]
            for i in np.flatnonzero(near):
                other = left[i]
                at = own[places[other]]
                shared, both = np.minimum(at, weights[other]).sum(), np.count_nonzero(at)
                near[i] = shared >= least(sums[one] + sums[other] - shared) or both >= least(sizes[one] + sizes[other] - both)
            own[places[one]] = 0
            links += [(keys[one], keys[x]) for x in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each set of candidates (set, key, samples, ids, weights), sorted by set."""
    for table, groups in whole_groups(batches):
        keys = table["key"].to_numpy()
        samples = np.frombuffer(b"".join(table["samples"].to_pylist()), np.uint32).reshape(-1, SETS * SAMPLES)
        ids = [np.frombuffer(x, np.uint32) for x in table["ids"].to_pylist()]
        weights = [np.frombuffer(x, np.float32) for x in table["weights"].to_pylist()]
        found = [x for i, j in groups for x in similar_pairs(keys[i:j], samples[i:j], ids[i:j], weights[i:j])]
        links = np.array(found, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])


def find_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of near duplicates that each document belongs to: ``key`` and ``class_id``.

    Documents with a similarity of 0.8 or more are linked; a class is what links connect,
    and is named by its smallest key. Equal texts are always of one class, among them null
    and empty ones. Other texts without words have no near duplicates. One row per row of
    ``documents``; rows that share a key count as one document, and those without a key
    have no class. ``key`` must be a whole number.
    """
    session = documents.sparkSession
    rarity = session.sparkContext.broadcast(fit_rarity(documents, text))
    digest = F.md5(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))
    texts = documents.select(F.col(key).cast("long").alias("key"), digest.alias("digest"), F.col(text).alias("text"))

    @F.arrow_udf(returnType="binary")
    def draw(column: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(column):
            number, ids, weights = weigh(block, rarity.value)
            present, starts = np.unique(number, return_index=True)
            rows = np.full(len(block), None, object)
            if len(present):
                rows[present] = [x.tobytes() for x in sample(starts, ids, weights)]
            parts += rows.tolist()
        return pa.array(parts, pa.binary())

    @F.arrow_udf(returnType="struct<ids:binary,weights:binary>")
    def shingles(column: pa.Array) -> pa.Array:
        ids, weights = [], []
        for block in text_blocks(column):
            number, names, values = weigh(block, rarity.value)
            edges = np.searchsorted(number, np.arange(1, len(block)))
            ids += [x.tobytes() for x in np.split(names, edges)]
            weights += [x.tobytes() for x in np.split(values, edges)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(weights, pa.binary())], ["ids", "weights"])

    drawn = texts.select("key", "digest", draw("text").alias("samples")).checkpoint()
    different = drawn.groupBy("digest").agg(F.min("key").alias("key"), F.first("samples").alias("samples")).where("key is not null")

    width = 4 * BAND_SAMPLES
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("samples", 1 + width * i, width)) for i in range(SETS * BANDS)))
    banded = different.where("samples is not null").select("key", F.explode(bands).alias("band"))
    # Bands that bring the same documents together need one comparison.
    full = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("key").cast("decimal(20,0)")).alias("members")).where("n > 1")
    sets = full.groupBy("n", "members").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("n") / MOST_TOGETHER).alias("parts"))
    part = F.pmod(F.xxhash64("key"), "parts")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    candidates = banded.join(sets, "band").select("band", "key", "parts", part.alias("part"), others).where("parts = 1 or part <> other")
    candidates = candidates.select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("set"), "key").checkpoint()

    wanted = candidates.select("key").distinct().join(different, "key")
    described = texts.join(wanted.select("key", "digest", "samples"), ["key", "digest"]).dropDuplicates(["key"])
    described = described.select("key", "samples", shingles("text").alias("shingles")).select("key", "samples", "shingles.*")
    dealt = candidates.join(described, "key").select("set", "key", "samples", "ids", "weights").repartition("set").sortWithinPartitions("set")
    components = connected_components(dealt.mapInArrow(link_candidates, "a long, b long"))

    first = different.select("digest", F.col("key").alias("node")).join(components, "node", "left")
    classes = first.select("digest", F.coalesce("component", "node").alias("class_id"))
    return drawn.select("key", "digest").join(classes, "digest", "left").select(
        F.col("key").alias(key), F.when(F.col("key").isNotNull(), F.col("class_id")).alias("class_id")
    )
