"""Product codes that sell the same item under near-identical titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.operators.products import CODE

#: Titles match if they share at least this percentage of their words taken together.
SHARED_PERCENT = 80
#: Words in a smaller share of titles need no exact count: they are rare enough. At most a thousand
#: times as many words as a title has on average are more common.
COMMON_SHARE = 0.001


def title_words(titles: DataFrame) -> DataFrame:
    """Codes with the different words of their titles in order; none if there is no title."""
    words = F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    return titles.select(CODE, F.coalesce(F.array_sort(F.array_distinct(words)), F.array().cast("array<string>")).alias("words"))


def matching_sets(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of word sets (set, words) that match.

    With each set's words ordered from rare to common, two matching sets have a word in common
    among the first few of each, so only such sets meet. Most of those that don't match have
    too many different bits in their sketches, which takes far less time than comparing words.
    """
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= COMMON_SHARE * sets.count())
    worded = sets.select("set", F.explode("words").alias("word")).join(F.broadcast(common), "word", "left")
    ordered = worded.groupBy("set").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)), "word"))).getField("word").alias("words"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("word"), F.lit(64)).cast("int"))).alias("sketch"),
    )

    size = F.size("words")
    least_shared = F.ceil(size * SHARED_PERCENT / 100).cast("int")
    first = F.explode(F.slice("words", F.lit(1), size - least_shared + 1)).alias("word")
    keyed = ordered.select("set", "words", "sketch", size.alias("size"), first)
    left, right = (keyed.select("word", *(F.col(c).alias(f"{side}_{c}") for c in ("set", "words", "sketch", "size"))) for side in "ab")

    sizes = F.col("a_size") + F.col("b_size")
    # Each word that only one of them has sets at most one bit that the other lacks.
    different_bits = F.bit_count(F.col("a_sketch").bitwiseXOR(F.col("b_sketch")))
    near = (F.col("a_set") < F.col("b_set")) & ((100 + SHARED_PERCENT) * different_bits <= (100 - SHARED_PERCENT) * sizes)
    both = F.size(F.array_intersect("a_words", "b_words"))
    matching = 100 * both >= SHARED_PERCENT * (sizes - both)
    return left.join(right, "word").where(near).where(matching).select(F.col("a_set").alias("a"), F.col("b_set").alias("b"))


def product_families(titles: DataFrame) -> DataFrame:
    """The family of every product code: ``family_code``, the smallest code in it, and its ``family_size``.

    ``titles`` has one row per code with its ``title``. Codes are of one family if a chain of
    matching titles connects them. Codes with the same words count as one until the end, so
    that many listings of one item cost no more than one.
    """
    words = title_words(titles).checkpoint()
    sets = words.where(F.size("words") > 0).groupBy("words").agg(F.min(CODE).alias("set")).checkpoint()
    linked = connected_components(matching_sets(sets).checkpoint())
    named = sets.join(linked, F.col("set") == F.col("node"), "left").select("words", F.coalesce("component", "set").alias("family_code"))
    families = words.join(named, "words", "left").select(CODE, F.coalesce("family_code", CODE).alias("family_code")).checkpoint()
    return families.join(families.groupBy("family_code").agg(F.count("*").alias("family_size")), "family_code").select(CODE, "family_code", "family_size")
