"""From raw documents to token ids: a training corpus in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns documents for the next: the
columns of ``documents``, with texts and languages as the stage has set them. The last
returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import tokenizer_path
from basketry.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from basketry.llm.mixing import count_words, mix_sources
from basketry.llm.pieces import encode_pieces
from basketry.llm.secrets import blob_id, redact, scan_new_texts
from basketry.llm.text_dedup import find_near_duplicates

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and set ``lang`` to the one recognised.

    The model learns from the documents that name their language. If none does, all stay as they are.
    """
    model = fit_language_model(docs)
    if not model[0]:
        return docs.select(*COLUMNS)
    told = identify_language(docs.select(*COLUMNS), model, into="told", score="told_score")
    return told.where(F.col("told") != UNDETERMINED).withColumn("lang", F.col("told")).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, and one of repeated rows."""
    classes = find_near_duplicates(docs)
    surplus = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the secrets in texts that hold some; all documents stay."""
    found = scan_new_texts(docs).where(F.size("spans") > 0).select("blob_id", F.lit(True).alias("has_secrets"))
    marked = docs.select(*COLUMNS, blob_id(F.col("text")).alias("blob_id")).join(found, "blob_id", "left")
    masked = redact(marked.withColumn("masked", F.when(F.col("has_secrets"), F.col("text"))), "masked")
    changed = {"text": F.coalesce("masked", "text"), "n_chars": F.coalesce(F.length("masked").cast("long"), "n_chars")}
    return masked.withColumns(changed).select(*COLUMNS)


def repeat_to_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources come to their target weights."""
    copies = mix_sources(docs).select(F.col("doc_id").alias("its_id"), F.col("source").alias("its_source"), F.col("size").alias("its_size"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & F.col("source").eqNullSafe(F.col("its_source")) & (count_words(F.col("text")) == F.col("its_size"))
    taken = docs.select(*COLUMNS).join(copies.where("copies > 0"), same)
    return taken.select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the bytes of the text that each id covers."""
    encoded = encode_pieces(docs.select(*COLUMNS), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", "n_chars", "encoded.*")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", repeat_to_target_mix),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
    return STAGES[-1][1](spark, docs, data_dir)
