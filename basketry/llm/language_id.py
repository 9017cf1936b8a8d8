"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks

#: N-grams are hashed into this many buckets.
BUCKETS = 1 << 15
#: Characters an n-gram may have.
LENGTHS = (1, 2, 3)
#: More labels than this are taken for a wrong column: the model grows by a row with each.
MOST_LABELS = 1000
UNDETERMINED = "und"


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams ending at each character, one row per length, and each text's first character.

    Texts are lower-cased and follow one another with a separator before each; n-grams
    that hold a separator go to an extra last bucket.
    """
    joined = "\0" + "\0".join(x.lower().replace("\0", " ") for x in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    breaks = codes == 0
    rolled, crosses = np.zeros(len(codes), np.uint32), np.zeros(len(codes), bool)
    rows = []
    for n in range(max(LENGTHS)):
        shifted = np.append(np.zeros(n, np.uint32), codes)[: len(codes)]
        rolled = (rolled + shifted) * np.uint32(0x9E3779B1)
        rolled ^= rolled >> np.uint32(15)
        crosses |= shifted == 0
        if n + 1 in LENGTHS:
            rows.append(np.where(crosses, BUCKETS, rolled & np.uint32(BUCKETS - 1)).astype(np.int32))
    return np.array(rows), np.flatnonzero(breaks)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per label of one partition; bucket -1 counts the texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column(0).to_pylist(), object)
        done = 0
        for block in text_blocks(batch.column(1)):
            own = labels[done : done + len(block)]
            done += len(block)
            for label in set(own):
                grams, _ = hashed_ngrams([x for x, y in zip(block, own, strict=True) if y == label])
                total = totals.setdefault(label, np.zeros(BUCKETS + 2, np.int64))
                total[:-1] += np.bincount(grams.ravel(), minlength=BUCKETS + 1)
                total[-1] += (own == label).sum()
    for label, total in totals.items():
        total[BUCKETS] = 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(seen)), pa.array(np.where(seen > BUCKETS, -1, seen), pa.int32()), pa.array(total[seen])],
            ["label", "bucket", "n"],
        )


def fit_language_model(labelled: DataFrame, label: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Learn from every labelled text: the labels, and a matrix of log probabilities (bucket, label).

    The last row holds the labels' log shares. Partitions send their counts, never texts.
    Rows without a label or text are left out; without any other, there are no labels.
    """
    counts = (
        labelled.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
        .dropna()
        .mapInArrow(count_ngrams, "label string, bucket int, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    # One row per label, so the driver can refuse a wrong column before it asks for the matrix.
    per_label = counts.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("buckets")).limit(MOST_LABELS + 1)
    rows = sorted(per_label.toLocalIterator(), key=lambda row: row.label)
    if len(rows) > MOST_LABELS:
        raise ValueError(f"column {label} has over {MOST_LABELS} different labels")
    table = np.zeros((BUCKETS + 2, len(rows)))
    for i, row in enumerate(rows):
        found = np.array([(x.bucket, x.n) for x in row.buckets])
        table[found[:, 0], i] = found[:, 1]
    grams = table[:BUCKETS] + 0.5
    table[:BUCKETS] = np.log(grams / grams.sum(0))
    table[BUCKETS] = 0
    table[-1] = np.log(table[-1] / max(1, table[-1].sum()))
    return [row.label for row in rows], table.astype(np.float32)


def identify_language(
    texts: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", into: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add the text's most likely language, and its posterior probability as ``score``.

    A null text, one without a letter, and any text under a model without labels are
    ``und`` with score 0. Equally likely languages: the first by name. Columns already
    named so are replaced.
    """
    labels = model[0]
    shared = texts.sparkSession.sparkContext.broadcast(model[1])

    @F.arrow_udf(returnType="struct<lang:int,score:double>")
    def classify(column: pa.Array) -> pa.Array:
        table = shared.value
        picked, sure = [], []
        for block in text_blocks(column):
            grams, starts = hashed_ngrams(block)
            logs = np.zeros((len(block), table.shape[1]))
            for row in grams:
                logs += np.add.reduceat(table[row], starts, axis=0, dtype=np.float64)
            logs += table[-1]
            picked.append(logs.argmax(1))
            sure.append(1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1))
        values = [np.concatenate(x) if x else [] for x in (picked, sure)]
        return pa.StructArray.from_arrays([pa.array(values[0], pa.int32()), pa.array(values[1], pa.float64())], ["lang", "score"])

    if not labels:
        return texts.withColumns({into: F.lit(UNDETERMINED), score: F.lit(0.0)})
    # Spark would otherwise classify once more for a filter on the result.
    classify = classify.asNondeterministic()
    guess, written = "__guess", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    names = F.array(*map(F.lit, labels))
    return (
        texts.withColumn(guess, classify(F.col(text)))
        .withColumns(
            {
                into: F.when(written, F.get(names, F.col(guess)["lang"])).otherwise(UNDETERMINED),
                score: F.when(written, F.col(guess)["score"]).otherwise(0.0),
            }
        )
        .drop(guess)
    )
