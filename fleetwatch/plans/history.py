"""Named history jobs over a folder of input tables (``history_uploads.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import history as hist
from fleetwatch.plans.telemetry import VIOLATION, records
from fleetwatch.session import work_path
from fleetwatch.sources.files import load_history_lines as history_lines
from fleetwatch.sources.files import read_table
from fleetwatch.sources.sinks import append_history as append_history_csv
from fleetwatch.sources.sinks import read_history_archive
from fleetwatch.sources.topics import publish_topic, read_topic


# SQL that states the expected result (DuckDB, tables as views under their names) for the history jobs.
LOAD_HISTORY_LINES_SQL = """
SELECT upload_id, line_no, line AS value FROM history_uploads WHERE line_no > 1
"""

PARSE_HISTORY_SQL = """
WITH lines AS (
  SELECT upload_id, line_no, string_split(line, ';') AS p
  FROM history_uploads
  WHERE line_no > 1 AND trim(line, ' ' || chr(9) || chr(13)) <> ''
), fields AS (
  SELECT upload_id, line_no,
         trim(p[1], ' ' || chr(9) || chr(13)) AS f1, trim(p[2], ' ' || chr(9) || chr(13)) AS f2,
         trim(p[3], ' ' || chr(9) || chr(13)) AS f3, trim(p[4], ' ' || chr(9) || chr(13)) AS f4
  FROM lines
)
SELECT upload_id, line_no,
       CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS drone_id,
       CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS stat_message,
       NULLIF(f3, '') AS address,
       CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS violation_code
FROM fields
"""

HISTORY_VIOLATION_COUNTS_SQL = f"""
SELECT violation_code, count(*) AS n FROM ({PARSE_HISTORY_SQL}) WHERE violation_code IS NOT NULL
GROUP BY violation_code
"""

HISTORY_VIOLATIONS_PER_DRONE_SQL = f"""
SELECT drone_id, count(*) AS n_lines, count(violation_code) AS n_violations
FROM ({PARSE_HISTORY_SQL}) WHERE drone_id IS NOT NULL GROUP BY drone_id
"""


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded history files as captured: one row per line."""
    return read_table(spark, folder, "history_uploads")


def load_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every upload except the header, exactly as stored."""
    return history_lines(uploads(spark, folder))


def parse_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line split into drone id, status, address and violation code."""
    return hist.parse_history(uploads(spark, folder))


def history_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """History lines per violation code."""
    return hist.history_violation_counts(parse_history(spark, folder))


def history_violations_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Per drone: history lines and the lines that carry a violation code."""
    return hist.history_violations_per_drone(parse_history(spark, folder))


def history_address_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per place: history lines and violations, with spellings of one address merged."""
    return hist.history_address_counts(parse_history(spark, folder))


def combined_violations_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Per drone: violations in live telemetry next to violations in history lines."""
    return hist.combined_violations_per_drone(records(spark, folder, VIOLATION), parse_history(spark, folder))


def resent_history_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads that repeat an earlier upload of the same file line for line."""
    return hist.resent_history_uploads(uploads(spark, folder))


def publish_history_lines(lines: DataFrame, topic: str) -> None:
    """Publish history lines (upload_id, line_no, value) as unkeyed records, in upload and line order."""
    out = lines.select(F.lit(None).cast("string").alias("key"), "value", "upload_id", "line_no")
    publish_topic(out, topic, order_by=["upload_id", "line_no"])


def publish_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every line but each file's header to a history topic and read the topic back."""
    topic = work_path(spark, "history-topic")
    publish_history_lines(history_lines(uploads(spark, folder)), topic)
    return spark.read.parquet(topic).select("upload_id", "line_no", "key", "value")


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the history records in one batch to a fresh CSV archive and read it back."""
    archive = work_path(spark, "history-archive")
    lines = history_lines(uploads(spark, folder)).select(F.lit(None).cast("string").alias("key"), "value")
    append_history_csv(lines, archive)
    return read_history_archive(spark, archive)


def history_topic(spark: SparkSession, folder: str) -> str:
    """A fresh history topic holding every data line of the uploads; returns its folder."""
    topic = work_path(spark, "history-topic")
    publish_history_lines(history_lines(uploads(spark, folder)), topic)
    return topic


def read_history_topic(spark: SparkSession, topic: str) -> DataFrame:
    """A history topic folder read as one batch."""
    return read_topic(spark, topic)
