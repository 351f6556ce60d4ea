"""Checks of what the topics delivered: repeated payloads and redelivered offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.messages import distinct_records, record_place


def repeated_payloads(capture: DataFrame) -> DataFrame:
    """Payload texts held at two or more distinct offsets (producer retries), byte for byte.

    Two hashes of each text find the candidates, so only texts that may be
    repeated are grouped themselves.  Every aggregation is partial, so a text
    repeated very often stays cheap.
    """
    hashed = capture.where(F.col("value").isNotNull()).select(
        *record_place(capture), "value", F.xxhash64("value").alias("long_hash"), F.hash("value").alias("short_hash"))
    hashes = ["long_hash", "short_hash"]
    candidates = distinct_records(hashed.drop("value")).groupBy(*hashes).count().where(F.col("count") >= 2)
    records = distinct_records(hashed.join(candidates, hashes, "left_semi"))
    per_text = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return per_text.where(F.col("n") >= 2)


def redelivered_offsets(capture: DataFrame) -> DataFrame:
    """Offsets the capture holds on more than one row, with the number of copies."""
    per_offset = capture.groupBy("offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.where(F.col("copies") > 1)
