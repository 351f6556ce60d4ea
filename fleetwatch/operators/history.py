"""Uploaded history files: parsing and the history questions.

Input is the uploads table: one row per line of an uploaded file
(upload_id, file_name, line_no, line, uploaded_at).  Line 1 of every upload
is its header.  Repeated lines and re-sent uploads count each time, as the
history archive keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.history import address_key, history_fields, is_blank_line


def parse_history(uploads: DataFrame) -> DataFrame:
    """Each non-blank data line as (upload_id, line_no, drone_id, stat_message, address, violation_code)."""
    lines = uploads.where((F.col("line_no") > 1) & ~is_blank_line(F.col("line")))
    return lines.select("upload_id", "line_no", *history_fields(F.col("line")))


def history_violation_counts(parsed: DataFrame) -> DataFrame:
    """Parsed lines per non-NULL violation code."""
    return (parsed.where(F.col("violation_code").isNotNull())
            .groupBy("violation_code").agg(F.count(F.lit(1)).alias("n")))


def history_violations_per_drone(parsed: DataFrame) -> DataFrame:
    """Per drone: parsed lines and the lines with a violation code."""
    return (parsed.where(F.col("drone_id").isNotNull()).groupBy("drone_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("violation_code").isNotNull()).cast("long").alias("n_violations")))


def history_address_counts(parsed: DataFrame) -> DataFrame:
    """Lines and violations per place; composed/decomposed accents and extra spaces count as one place."""
    keyed = parsed.where(F.col("address").isNotNull()).select(
        address_key(F.col("address")).alias("address"), "violation_code")
    return keyed.groupBy("address").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("violation_code").isNotNull()).cast("long").alias("n_violations"))


def combined_violations_per_drone(records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each drone's violations in live telemetry and in history lines, side by side.

    Both sides are aggregated per drone before the full outer join, so the
    join sees one row per drone and side.  Ids are compared as numbers.
    """
    live = (records.where(F.col("violation_code").isNotNull())
            .groupBy("drone_id").agg(F.count(F.lit(1)).alias("n_live")))
    hist = (parsed.where(F.col("drone_id").isNotNull() & F.col("violation_code").isNotNull())
            .groupBy(F.col("drone_id").cast("double").alias("drone_id"))
            .agg(F.count(F.lit(1)).alias("n_history")))
    joined = live.join(hist, "drone_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select("drone_id", F.coalesce("n_live", zero).alias("n_live"),
                         F.coalesce("n_history", zero).alias("n_history"))


def resent_history_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads that repeat an earlier upload of the same file line for line.

    Each upload is fingerprinted by its file name, line count and two
    independent 64-bit hashes of its (line_no, line) pairs, combined with
    XOR so the aggregate is partial and order-free.  Within a fingerprint
    the earliest upload (by upload time, then id) is the original.  Every
    candidate pair is then verified line by line with an equi-join on
    (original, line_no), so a hash collision can never report a false match.
    """
    pair_a = F.xxhash64(F.col("line_no"), F.col("line"))
    pair_b = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("fleetwatch"))
    prints = uploads.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"), F.first("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(pair_a).alias("h1"), F.bit_xor(pair_b).alias("h2"))
    fingerprint = ["file_name", "n_lines", "h1", "h2"]
    firsts = prints.groupBy(*fingerprint).agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("first"))
    candidates = (prints.join(firsts, fingerprint)
                  .select("upload_id", F.col("first.upload_id").alias("first_upload_id"), "n_lines")
                  .where(F.col("upload_id") != F.col("first_upload_id")))
    mine = uploads.select("upload_id", "line_no", "line")
    originals = candidates.select("first_upload_id").distinct()
    # Only lines of uploads that some candidate names as its original take part in the comparison.
    theirs = (uploads.select(F.col("upload_id").alias("first_upload_id"), "line_no", F.col("line").alias("first_line"))
              .join(originals, "first_upload_id", "left_semi"))
    matched = (candidates.join(mine, "upload_id").join(theirs, ["first_upload_id", "line_no"])
               .where(F.col("line") == F.col("first_line"))
               .groupBy("upload_id", "first_upload_id", "n_lines").agg(F.count(F.lit(1)).alias("n_equal")))
    return matched.where(F.col("n_equal") == F.col("n_lines")).select("upload_id", "first_upload_id")
