"""Collocations: phrases that occur more often than their parts let expect.

Each task counts phrases in hash containers below a shallow trie of word ids. A container
that grows too large bursts into smaller subtrees, and once a task holds too much, its
largest subtrees leave as sorted, compressed runs. Runs are merged per partition of
prefixes. From there on only frequent phrases matter, which are joined as plain rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import list_array, text_blocks

#: Words of the longest phrase, and bits of a word's id in the number that stands for a phrase.
LONGEST = 3
ID_BITS = 63 // LONGEST
SHIFTS = np.arange(LONGEST)[::-1] * ID_BITS
#: Stands between pieces of text. Id 0, also for the missing words of shorter phrases.
END = b"."
#: Lower-cases A-Z, turns all that ends a piece into END, and tabs into blanks.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + END * 9)
#: Bytes of text whose phrases are counted at once; they hold at most half as many words.
STEP = 1 << 20
#: Word ids in use before a task begins anew. With those of one step they must fit ID_BITS.
VOCABULARY = 1 << 17
#: Texts that are sorted by language at once.
TEXTS = 500
#: Phrases in a container before it bursts, and in a task before its largest subtrees are spilled.
CONTAINER, HELD = 1 << 14, 1 << 18
#: Bytes of text for each partition of prefixes, and partitions that phrases with the same first two words may go to.
PARTITION_BYTES, SLICES = 1 << 21, 64
#: A run is one row: its phrases, one to a line, how often each occurs, and how many words they count.
RUNS = pa.schema([("partition", pa.int64()), ("lang", pa.string()), ("phrases", pa.string()), ("counts", pa.list_(pa.int64())), ("words", pa.int64())])


class PhraseTrie:
    """Counts of the phrases of one language.

    A phrase is a number made of its words' ids, so that all phrases with one prefix, a
    subtree, are a range of numbers. Each container holds one such range.
    """

    def __init__(self) -> None:
        self.starts: list[int] = [0]
        self.containers: list[dict[int, int]] = [{}]

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of different phrases in ascending order."""
        edges = [0, *np.searchsorted(phrases, self.starts[1:]).tolist(), len(phrases)]
        for place in range(len(self.containers))[::-1]:
            container, part = self.containers[place], slice(edges[place], edges[place + 1])
            for phrase, n in zip(phrases[part].tolist(), counts[part].tolist()):
                container[phrase] = container.get(phrase, 0) + n
            if len(container) > CONTAINER:
                self.burst(place)

    def burst(self, place: int) -> None:
        """Replace a container by smaller ones for the subtrees in it."""
        items = sorted(self.containers[place].items())
        parts = [dict(items[i : i + CONTAINER // 2]) for i in range(0, len(items), CONTAINER // 2)]
        self.starts[place : place + 1] = [self.starts[place], *(next(iter(part)) for part in parts[1:])]
        self.containers[place : place + 1] = parts

    def spill(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the phrases of all containers that hold at least so many, in ascending order."""
        found = [np.empty((2, 0), np.int64)]
        for place, container in enumerate(self.containers):
            if len(container) >= least:
                pairs = np.array([list(container), list(container.values())])
                found.append(pairs[:, np.argsort(pairs[0])])
                self.containers[place] = {}
        return tuple(np.concatenate(found, axis=1))


class PhraseCounter:
    """Counts phrases in any number of texts with bounded memory. ``partitions``: of prefixes."""

    def __init__(self, partitions: int) -> None:
        self.partitions = partitions
        self.forget()

    def forget(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict(lambda: len(self.ids), {END: 0})
        self.tries: defaultdict[str, PhraseTrie] = defaultdict(PhraseTrie)

    def count(self, lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Add the phrases in ``texts``; runs that are spilled meanwhile are returned."""
        text = " . ".join(texts).encode().translate(FOLD).replace(END, b" . ")
        end, words = 0, []
        while end < len(text):
            start, end = end, text.find(b" ", end + STEP)
            end = len(text) if end < 0 else end
            words += text[start:end].split()
            if end == len(text):
                words += [END] * (LONGEST - 1)
            begun = max(0, len(words) - LONGEST + 1)  # the others begin phrases of the next step
            ids = np.fromiter(map(self.ids.__getitem__, words), np.int64)
            words = words[begun:]
            phrase, found, whole = np.zeros(begun, np.int64), [], np.ones(begun, bool)
            for k, shift in enumerate(SHIFTS):
                word = ids[k : k + begun]
                whole &= word > 0
                phrase = phrase | word << shift
                found.append(phrase[whole])
            self.tries[lang].add(*np.unique(np.concatenate(found), return_counts=True))
            sizes = [len(container) for trie in self.tries.values() for container in trie.containers]
            if sum(sizes) > HELD:
                yield from self.spill(HELD // (2 * len(sizes)))  # smaller ones hold at most half of it
            if len(self.ids) > VOCABULARY:
                yield from self.spill()
                self.forget()

    def spill(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        """Runs of the containers that hold at least ``least`` phrases, one row for each partition and language.

        There are more partitions and more runs in a larger input, so a run has to cost next to
        nothing by itself: all runs of a language are cut from the same arrays at once.
        """
        words = pa.array(self.ids, pa.binary()).cast(pa.string())
        marks = np.fromiter(map(zlib.crc32, self.ids), np.int64, len(self.ids))
        for lang, trie in self.tries.items():
            phrases, counts = trie.spill(least)
            if not len(phrases):
                continue
            ids = phrases[:, None] >> SHIFTS & (1 << ID_BITS) - 1
            prefix = marks[ids[:, 0]] * 31 + marks[ids[:, 1]] + zlib.crc32(lang.encode())
            partition = (prefix * 7 + marks[ids[:, 2]] % SLICES) % self.partitions
            order = np.argsort(partition, kind="stable")
            ids, counts = ids[order], counts[order]
            present, starts = np.unique(partition[order], return_index=True)
            columns = [words.take(pa.array(column, mask=column == 0)) for column in ids.T]
            names = pc.binary_join_element_wise(*columns, " ", null_handling="skip")
            lengths = np.diff(starts, append=len(order))
            single = np.add.reduceat(np.where(ids[:, 1] == 0, counts, 0), starts)
            joined = [pc.binary_join(list_array(lengths, names, pa.string()), "\n"), list_array(lengths, counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(present), pa.repeat(lang, len(present)), *joined, pa.array(single)], schema=RUNS)


def merge_runs(least: int, table: pa.Table) -> pa.Table:
    """Sum up the runs of one partition: phrases that occur ``least`` times, and all words of each language (phrase: null)."""
    lists = table["counts"].combine_chunks()
    langs = table["lang"].combine_chunks().take(pc.list_parent_indices(lists))
    phrases = pc.list_flatten(pc.split_pattern(table["phrases"], "\n"))
    runs = pa.table({"lang": langs, "phrase": phrases, "n": pc.list_flatten(lists)})
    merged = runs.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"])
    totals = table.group_by("lang", use_threads=False).aggregate([("words", "sum")])
    totals = pa.table([totals["lang"], pa.nulls(len(totals), pa.string()), totals["words_sum"]], merged.column_names)
    return pa.concat_tables([merged.filter(pc.greater_equal(merged["n_sum"], least)), totals]).rename_columns(["lang", "phrase", "n"])


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Phrases of up to three words that occur at least ``least`` times: ``lang``, ``phrase``, ``n``.

    ``texts`` has columns ``lang`` and ``text``. Rows without a phrase have the number of all words.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(partitions)
        for batch in (whole.slice(i, TEXTS) for whole in batches for i in range(0, len(whole), TEXTS)):
            for lang in pc.unique(batch["lang"]).to_pylist():
                for block in text_blocks(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    yield from counter.count(lang, block)
        yield from counter.spill()

    runs = texts.select("lang", "text").mapInArrow(count, "partition long, lang string, phrases string, counts array<long>, words long")
    return runs.groupBy("partition").applyInArrow(lambda table: merge_runs(least, table), "lang string, phrase string, n long")


def first_words(phrase: Column, count: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def find_collocations(documents: DataFrame, least: int = 10, inner_share: int = 50, most: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` strongest phrases of two or three words in each language.

    Texts are split at punctuation and line ends, and words at blanks; A-Z count as a-z. A phrase
    that occurs ``a`` times is cut in two where its score, floor(1000000 * a * a / (l * r)), is
    least, ``l`` and ``r`` being how often the parts occur. Phrases within a longer one that
    occurs at least ``inner_share`` percent as often are left out. One row per language and
    ``rank``: ``phrase``, ``a``, ``l``, ``r``, the language's number of words ``n``, and ``score``.
    A null language is ``und``; null and empty texts hold no phrases.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = count_phrases(texts, least).checkpoint()
    totals = counted.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    known = counted.where("phrase is not null")
    phrases = known.withColumn("words", F.size(F.split("phrase", " "))).where("words > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": first_words(F.col("phrase"), F.col("k")), "rest": first_words(F.col("phrase"), F.col("k") - F.col("words"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide["a"] * wide["a"], wide["l"] * wide["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: F.array_join(F.slice(words, i, m), " "))))
    within = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inner_share * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
