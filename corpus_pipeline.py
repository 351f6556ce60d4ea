"""Prepare a training corpus: from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage
before it kept.  ``run`` writes every stage's result as Parquet under the
checkpoint folder and reads it back, so a lost executor never costs more than
the stage at hand.  All stages but the last return the columns of ``docs``.

A row is known by its ``doc_id`` and its text together, so different texts under
one id, or without an id, are judged each on its own.  A null text is empty, and
an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import decontaminate, language, mixing, simhash
from fleetwatch.llm.queries import token_digests
from fleetwatch.llm.tables import small_batches, stored


def _row() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language (no text, or no letter in it).

    The languages are learnt from the rows with ``lang``; if no row has one, none is recognisable.
    """
    model = language.train(docs, F.col("text"), F.col("lang"))
    rows = language.identify(docs.select(F.struct("*").alias("doc")), model, "doc.text")
    return rows.where(F.col("lang_pred") != language.UNDETERMINED).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id (null first) of each group of near-duplicates, and repeated rows once."""
    groups = simhash.near_duplicates(docs.select(_row().alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return docs.withColumn("_row", _row()).join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    matches = decontaminate.benchmark_matches(docs.select(_row().alias("doc_id"), "text"), items)
    with small_batches(spark):
        leaks = stored(matches.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return docs.withColumn("_row", _row()).join(leaks, "_row", "left_anti").select(docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share.

    Repeated rows are taken as often as the mix takes them together.
    """
    taken = mixing.mix(docs.select(_row().alias("doc_id"), "source", "text")).groupBy(F.col("doc_id").alias("_row")).agg(
        F.sum("copies").alias("_copies")).where("_copies > 0")
    rows = docs.withColumn("_row", _row()).dropDuplicates(["_row"]).join(taken, "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what they hold for each document."""
    return token_digests(docs)


STAGES = [
    ("known language", known_language),
    ("one of each near-duplicate", one_of_each),
    ("without benchmark items", without_benchmarks),
    ("weighted mix of sources", weighted_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        rows = stage(spark, docs, folder)
        with small_batches(spark):
            docs = stored(rows, name.replace(" ", "-"))
    return docs
