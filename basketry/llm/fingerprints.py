"""SimHash fingerprints of documents, and a search for near ones.

A document's terms are its runs of three words. Each occurrence votes with the signs of
the term's 64 hash bits, so a term weighs as much as it occurs; the majority makes the
fingerprint's bits. Documents that share most of their terms differ in few bits.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HALF = BITS // 2
#: Bit 0 of both halves of a long: two counters of 32 bits, so that 32 sums count 64 bits.
PAIR = 1 | 1 << HALF


def terms(text: Column) -> Column:
    """Runs of three lower-case words; the last two start with the last words and are shorter."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.arrays_zip(words, F.slice(words, 2, 1 << 30), F.slice(words, 3, 1 << 30))


def fingerprint_texts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by its ``fingerprint``, a long; one row for each row of ``texts``.

    Equal texts have equal fingerprints. A text without words, or null, has fingerprint 0.
    A bit for which as many terms vote as against is 0.
    """
    others = [c for c in texts.columns if c not in (text, "fingerprint")]
    # A number for each row keeps repeated rows apart. All terms of a row are counted in the task that reads it.
    numbered = texts.select(F.monotonically_increasing_id().alias("__row"), *others, F.col(text).alias("__text"))
    rows = numbered.select("__row", *others, F.explode_outer(terms(F.col("__text"))).alias("__term"))
    hashed = rows.withColumn("__hash", F.when(F.col("__term").isNotNull(), F.xxhash64("__term")))
    sums = [F.sum(F.shiftrightunsigned("__hash", i).bitwiseAND(F.lit(PAIR))).alias(f"__votes{i}") for i in range(HALF)]
    # All columns are part of the key: with numbers alone to add up, Spark counts without sorting.
    counted = hashed.groupBy("__row", *others).agg(F.count("__hash").alias("__terms"), *sums)

    def bit(votes: Column, place: int) -> Column:
        return F.when(votes * 2 > F.col("__terms"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    bits = [bit(F.col(f"__votes{i}").bitwiseAND(F.lit((1 << HALF) - 1)), i) for i in range(HALF)]
    bits += [bit(F.shiftrightunsigned(f"__votes{i}", HALF), i + HALF) for i in range(HALF)]
    return counted.select(*others, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints that differ in at most ``radius`` bits.

    The bits are cut into twice as many blocks as the radius. In any pair to be found at
    least half of the blocks agree, so one table for each choice of half of the blocks,
    keyed by their bits, brings every such pair together.
    """
    blocks = 2 * radius
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (reduce(or_, c) for c in combinations(masks, radius))]
    different = fingerprints.select("fingerprint").dropna().distinct()
    table = F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("table", "mask")
    keyed = different.select("fingerprint", table).select("table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(keyed.withColumnRenamed("fingerprint", "b"), ["table", "key"])
    near = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
    return near.select("a", "b").distinct()


def count_near(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """For each different fingerprint, how many rows have it or a near one: ``fingerprint``, ``n_near``."""
    copies = fingerprints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    near = near_fingerprints(copies, radius)
    both = near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")).select("pair.*")
    others = both.join(copies, F.col("b") == F.col("fingerprint")).select(F.col("a").alias("fingerprint"), "copies")
    return copies.unionByName(others).groupBy("fingerprint").agg(F.sum("copies").alias("n_near"))
