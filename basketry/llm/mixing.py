"""Mixing sources to target weights by entropy balancing.

Every document starts with a rate of one copy. Of all rates that give each source its
target number of words and no document more than ``MOST_COPIES``, the ones that stay
closest to the start in relative entropy are exponentially tilted by size:
``min(MOST_COPIES, exp(tilt * size / mean size))``. Newton's method finds each source's
tilt from a histogram of its sizes, so all sources are solved side by side and none
needs its documents in one place. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words that the mix takes for each word there is.
GROWTH = 1.5
MOST_COPIES = 2
#: The histogram has so many bins each time the size doubles.
BINS_PER_DOUBLING = 8
NEWTON_STEPS = 60
#: Documents whose rounding may be changed in a source so that its words meet the target.
CORRECTIONS = 32
#: Documents that each bin puts forward for such a change, either way.
OFFERS = 8


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, growth: float = GROWTH) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``n`` documents and ``target``.

    Sources, by name with null last, share ``growth`` times all words by their weights. A
    target stops at ``MOST_COPIES`` times its source's size; the excess is shared out anew
    until none is above. Only this one row per source is sorted in one place.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(MOST_COPIES))
    weighed = sources.withColumn("weight", weight).withColumn("limit", limit)
    # Fill up the sources that need least for their weight first. While they fill up, the words
    # left for a unit of weight rise; they are highest where the first source isn't filled.
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * growth - before) / rest
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "n", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def size_bin(size: Column) -> Column:
    return F.floor(F.log2(size) * BINS_PER_DOUBLING).cast("int")


def tilted(tilt: Column, x: Column) -> Column:
    """Rate of a document whose size is x times the mean of its source."""
    return F.when(tilt * x >= F.log(F.lit(float(MOST_COPIES))), float(MOST_COPIES)).otherwise(F.exp(F.least(tilt * x, F.lit(1.0))))


def solve_tilt(bins: Column, target: Column) -> Column:
    """Newton's method on the convex dual: the tilt at which the words of all bins meet the target.

    ``bins`` holds structs of ``x`` and ``words``. The root stays between two bounds; a step
    that would leave them halves their distance instead.
    """

    def total(tilt: Column, term) -> Column:
        return F.aggregate(bins, F.lit(0.0), lambda so_far, b: so_far + b["words"] * term(tilt, b["x"]))

    def slope(tilt: Column, x: Column) -> Column:
        return F.when(tilt * x < F.log(F.lit(float(MOST_COPIES))), x * tilted(tilt, x)).otherwise(0.0)

    def state(low: Column, high: Column, tilt: Column) -> Column:
        return F.struct(low.alias("low"), high.alias("high"), tilt.alias("tilt"))

    def step(now: Column, _: Column) -> Column:
        measured = F.struct((total(now["tilt"], tilted) - target).alias("gap"), total(now["tilt"], slope).alias("slope"))

        def move(m: Column) -> Column:
            low = F.when(m["gap"] < 0, now["tilt"]).otherwise(now["low"])
            high = F.when(m["gap"] < 0, now["high"]).otherwise(now["tilt"])
            newton = now["tilt"] - m["gap"] / F.when(m["slope"] > 0, m["slope"])
            return state(low, high, F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2))

        return F.element_at(F.transform(F.array(measured), move), 1)

    start = state(F.lit(-1e6), F.lit(1e6), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]


def corrections(rounded: DataFrame) -> DataFrame:
    """Single copies to add or take away so that each source's words meet its target.

    Each bin of a source puts forward some documents that can have a copy more and some
    that can do with one less. The one that brings the source closest to its target is taken,
    again and again, while that helps.
    """
    document = F.struct("key", "size")
    spread = F.xxhash64("key", "size")
    bins = (
        rounded.where("size > 0")
        .groupBy("source", size_bin(F.col("size")).alias("bin"), F.pmod(spread, F.lit(OFFERS)).alias("place"))
        .agg(
            F.first("target").alias("target"),
            F.sum(F.col("size") * F.col("copies")).alias("taken"),
            F.min_by(document, F.when(F.col("copies") < MOST_COPIES, spread)).alias("more"),
            F.max_by(document, F.when(F.col("copies") > 0, spread)).alias("less"),
        )
    )

    def offer(document: Column, change: int) -> Column:
        return F.when(document.isNotNull(), F.struct(document["key"].alias("key"), document["size"].alias("size"), F.lit(change).alias("change")))

    sources = bins.groupBy("source").agg(
        (F.first("target") - F.sum("taken")).alias("gap"),
        F.flatten(F.collect_list(F.array_compact(F.array(offer(F.col("more"), 1), offer(F.col("less"), -1))))).alias("offers"),
    )

    def state(gap: Column, offers: Column, taken: Column) -> Column:
        return F.struct(gap.alias("gap"), offers.alias("offers"), taken.alias("taken"))

    def step(now: Column, _: Column) -> Column:
        rated = F.transform(now["offers"], lambda o: F.struct(F.abs(now["gap"] - o["size"] * o["change"]).alias("off"), o.alias("offer")))

        def take(best: Column) -> Column:
            offer = best["offer"]
            others = F.filter(now["offers"], lambda o: ~o["key"].eqNullSafe(offer["key"]))
            better = state(now["gap"] - offer["size"] * offer["change"], others, F.concat(now["taken"], F.array(offer)))
            return F.when(best["off"] < F.abs(now["gap"]), better).otherwise(now)

        return F.element_at(F.transform(F.array(F.array_min(rated)), take), 1)

    start = state(F.col("gap"), F.col("offers"), F.slice("offers", 1, 0))
    chosen = F.aggregate(F.sequence(F.lit(1), F.lit(CORRECTIONS)), start, step)["taken"]
    one = F.explode(chosen).alias("one")
    return sources.select("source", one).select(
        F.col("source").alias("its_source"), F.col("one.key").alias("its_key"), F.col("one.size").alias("its_size"), "one.change"
    )


def mix_sources(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: tuple[int, ...] = WEIGHTS, growth: float = GROWTH) -> DataFrame:
    """How often to repeat each document: ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    One row per row of ``documents``. Copies run from 0 to ``MOST_COPIES``; with them the
    words of a source come to about its ``target``, as near as whole documents allow.
    Rounding depends on key and size alone, so that reruns agree and repeated rows get
    the same copies. Null texts have size 0; a null source is a source of its own.
    """
    sizes = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, growth)

    def of_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        table = table.withColumnRenamed("source", "own_source")
        return rows.join(table, F.col("source").eqNullSafe(F.col("own_source")), "left").drop("own_source")

    mean = F.col("source_size") / F.col("n")
    bins = sizes.where("size > 0").groupBy("source", size_bin(F.col("size")).alias("bin")).agg(F.sum("size").alias("words"), F.avg("size").alias("typical"))
    bins = of_source(bins, targets).groupBy("source").agg(
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.first(mean).alias("mean"),
        F.collect_list(F.struct((F.col("typical") / mean).alias("x"), F.col("words").cast("double").alias("words"))).alias("bins"),
    )
    tilts = bins.select("source", "source_size", "target", "mean", solve_tilt(F.col("bins"), F.col("target")).alias("tilt")).checkpoint()

    full = F.col("target") >= F.col("source_size") * F.lit(float(MOST_COPIES))
    rate = F.when(full, float(MOST_COPIES)).otherwise(tilted(F.col("tilt"), F.col("size") / F.col("mean")))
    chance = (F.xxhash64("key", "size") % (1 << 30) + (1 << 30)) / float(1 << 31)
    copies = F.when(F.col("size") > 0, F.least(F.floor(rate + chance), F.lit(MOST_COPIES))).otherwise(1)
    rounded = of_source(sizes, tilts).withColumn("copies", copies.cast("int"))

    changes = corrections(rounded)
    same = F.col("key").eqNullSafe(F.col("its_key")) & F.col("source").eqNullSafe(F.col("its_source")) & (F.col("size") == F.col("its_size"))
    return (
        rounded.join(changes, same, "left")
        .select(
            F.col("key").alias(key),
            F.col("source").alias(source),
            "size",
            F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"),
        )
    )
