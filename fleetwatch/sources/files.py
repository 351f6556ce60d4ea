"""Batch readers: capture tables, message files, history uploads, landing images, the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.images import LANDING_FOLDER, LANDING_SUFFIX, landing_key
from fleetwatch.schemas import TELEMETRY_ARCHIVE


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_message_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines message files as unkeyed text records, one per line, bad and empty lines included.

    Lines end at LF, CR or CRLF; the terminator is not part of the line.  The
    file position of each line is kept (file path, split start, position in
    the split) so that publishing can keep file order.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.lit(None).cast("string").alias("key"), F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("position"))


def load_history_lines(uploads: DataFrame) -> DataFrame:
    """Lines of uploaded history files without each file's header (line 1), all others kept."""
    return uploads.where(F.col("line_no") > 1).select("upload_id", "line_no", F.col("line").alias("value"))


# Reads each line of an uploaded history file whole: the header line of every file is
# skipped, no field delimiter (U+0001 never occurs in the text), no quoting, no trimming,
# and records end only at a line feed so a trailing carriage return stays in the line.
HISTORY_FILE_OPTIONS = {
    "header": "true",
    "sep": "\u0001",
    "quote": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded history files as (file_path, value) lines, without each file's header line.

    Spark's CSV reader drops exactly one header line per file, also when a
    file is split across tasks.  It also skips blank lines; the uploads table
    (``load_history_lines``) keeps them.
    """
    lines = spark.read.schema("value STRING").options(**HISTORY_FILE_OPTIONS).csv(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), "value")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The image landing folder as rows of (path, modification_time, length, content).

    Spark's file scans make no split for a zero-length file, so an empty
    image file in a real folder is not listed here (a captured table of the
    folder keeps it).
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def load_images(files: DataFrame, folder: str = LANDING_FOLDER, suffix: str = LANDING_SUFFIX) -> DataFrame:
    """Landing files named '<folder>/<digits><suffix>' as (path, key, length, md5); others skipped.

    Only the digest leaves the scan, so later joins and shuffles carry a few
    bytes per image instead of its content.
    """
    key = landing_key(F.col("path"), folder, suffix)
    return files.where(key.isNotNull()).select(
        "path", key.alias("key"), F.octet_length("content").cast("long").alias("length"),
        F.md5("content").alias("md5"))


def scan_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """A telemetry archive that batch jobs appended to, with its fixed schema.

    ``streaming.telemetry.read_archive`` reads the one that the ingest stream writes.
    """
    return spark.read.schema(TELEMETRY_ARCHIVE).parquet(path)
