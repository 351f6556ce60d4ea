"""The operators applied to a folder of Parquet tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import (
    decontaminate,
    language,
    mixing,
    near_vectors,
    neighbours,
    quality,
    simhash,
    token_counts,
    token_files,
    vector_codes,
    web_text,
)
from fleetwatch.llm import personal_data as personal_data_spans
from fleetwatch.llm.tables import stored
from fleetwatch.session import work_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents of two of three id classes."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language.train(docs.where(~F.col("held_out")), F.col("text"), F.col("lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document as binary files and check them as read back.

    The tokenizer's folder is the setting TOKENIZER_DIR.
    """
    return token_digests(_table(spark, folder, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document of newly written token files: where it starts, its length and the CRC-32 of its ids."""
    spark = docs.sparkSession
    files = token_files.write_token_files(docs, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", work_path(spark, "token-files"))
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data, and of terms that reveal it, in every document."""
    found = personal_data_spans.disclosures(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data_spans.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal_data_spans.span_list(F.col("base")), 256).alias("base_sha256"),
                        personal_data_spans.span_list(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return _table(spark, folder, "pages").select("page_id", "url", web_text.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.score(docs, model).select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and after its personal data gives way to placeholders."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    found = personal_data_spans.entities(_table(spark, folder, "documents"))
    changes = F.transform("base", lambda s: F.struct(s["start"], s["end"], F.concat(
        F.lit("["), s["kind"], F.lit("]")).alias("new")))
    counted = token_counts.with_counts(found, tokenizer).withColumn("n_tokens_before", F.col("n_tokens"))
    return token_counts.recount(counted, changes, tokenizer).select(
        "doc_id", "n_tokens_before", F.size("base").alias("n_edits"), "n_encoded", "n_tokens")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code of every vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = vector_codes.usable(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    books = vector_codes.train(vectors)
    coded = stored(vector_codes.encode(vectors, books).drop("embedding"), "vector-codes")
    errors = stored(coded.groupBy(F.col("label").alias("same")).agg(F.sum("code_error").alias("label_error")), "label-errors")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), F.col("code_error").alias("error"), "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates of its label every vector has, and which vector of each group of them to keep."""
    found = near_vectors.near_duplicates(_table(spark, folder, "embeddings"), "label")
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
