"""Jobs over a data folder: each applies one operator to a whole table.

Every function takes ``(spark, data_dir)`` and returns one row per document or vector.
Texts are summed up as digests, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import tokenizer_path
from basketry.llm.language_id import fit_language_model, identify_language
from basketry.llm.licenses import scan_licenses
from basketry.llm.mixing import mix_sources
from basketry.llm.phrases import find_collocations
from basketry.llm.pieces import decode_pieces, encode_pieces
from basketry.llm.secrets import BASE_RULES, RULES, blob_id, list_spans, update_ledger
from basketry.llm.text_dedup import find_near_duplicates
from basketry.llm.token_counts import count_tokens
from basketry.llm.top_products import largest_products
from basketry.llm.vector_dedup import link_vectors
from basketry.sources.tables import default_root

#: Texts with more tokens than this don't fit a training window.
WINDOW_TOKENS = 1024


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into pieces and decode it again: counts and digests of both.

    ``spans_hash`` stands for the original bytes that each piece covers.
    """
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(documents(spark, data_dir, "doc_id", "text"), model)
    spans = F.xxhash64("encoded.begins", "encoded.ends").alias("spans_hash")
    decoded = decode_pieces(encoded.select("doc_id", F.col("encoded.ids").alias("ids"), spans), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
        "spans_hash",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    found = scan_licenses(documents(spark, data_dir, "doc_id", "text"))
    return found.select(
        "doc_id",
        "license.n_words",
        F.size("license.places").cast("long").alias("n_base"),
        F.array_min("license.places").alias("first_word"),
        F.array_max("license.places").alias("last_word"),
        F.array_join("license.base_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that learned from the documents not held out."""
    texts = documents(spark, data_dir, "doc_id", "text", "lang")
    model = fit_language_model(texts.where(~held_out(F.col("doc_id"))))
    told = identify_language(texts.drop("lang"), model)
    return told.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window."""
    counted = count_tokens(documents(spark, data_dir, "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"),
    )


def secret_report(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document, from one scan of each different text.

    Pass the same ``ledger_path`` again and only texts and rule versions that are new since
    then are scanned. Without one, the run begins a ledger of its own. It is stored before
    its findings go back to the documents, so that Spark can split a text with many copies.
    """
    files = documents(spark, data_dir, "doc_id", "text")
    ledger = update_ledger(files, ledger_path or default_root(spark, f"secret_ledgers/{uuid.uuid4().hex}")).withColumnRenamed("blob_id", "scanned_blob")

    def count(rule) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule.key)).cast("long").alias(f"n_{rule.name}")

    found = ledger.select(
        "scanned_blob",
        *map(count, BASE_RULES),
        digest(list_spans(F.col("spans"), BASE_RULES)).alias("base_sha256"),
        list_spans(F.col("spans"), RULES).alias("spans"),
    )
    paths = files.select("doc_id", blob_id(F.col("text")).alias("blob_id"))
    return paths.join(found, F.col("blob_id") == F.col("scanned_blob")).drop("blob_id", "scanned_blob")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document to meet its source's target."""
    mixed = mix_sources(documents(spark, data_dir, "doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def text_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document; the one the class is named by is kept."""
    classes = find_near_duplicates(documents(spark, data_dir, "doc_id", "text"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def vector_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding to similar ones; the smallest of each component is kept."""
    linked = link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return find_collocations(documents(spark, data_dir, "lang", "text"))


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products, for every fiftieth embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return largest_products(embeddings.where(F.col("vec_id") % 50 == 0), embeddings)
