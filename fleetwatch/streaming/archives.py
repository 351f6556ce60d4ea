"""Streaming archives of the history topic and the image topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions.images import ARCHIVE_ROOT, ARCHIVE_SUFFIX
from fleetwatch.operators.images import accepted_images, refused_image_keys
from fleetwatch.operators.messages import distinct_records
from fleetwatch.sources.sinks import HISTORY_CSV_OPTIONS, write_image_objects
from fleetwatch.sources.topics import read_binary_topic, read_text_topic

HISTORY_TRIGGER = {"processingTime": "3 seconds"}
IMAGE_TRIGGER = {"processingTime": "10 seconds"}
OFFSETS = "key STRING, offset BIGINT"


def start_history_archive(spark: SparkSession, topic: str, archive: str, checkpoint: str,
                          brokers: str | None = None, options: dict | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every history record, (key, line) untouched, as a row of a headerless CSV archive.

    The archive has its own folder, apart from the telemetry archive.  The
    CSV file sink commits through its log, so a restart neither loses nor
    repeats lines; values are written untrimmed with RFC 4180 quoting.
    """
    records = read_text_topic(spark, topic, brokers, options).select("key", "value")
    return (records.writeStream.format("csv").options(**HISTORY_CSV_OPTIONS)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or HISTORY_TRIGGER)).start(archive))


def _archive_batch(root: str, suffix: str, refused_log: str, offsets: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        refused = refused_image_keys(batch)
        if not refused.isEmpty():
            # A retried batch may append its refusals again; readers keep one row per offset.
            refused.write.mode("append").parquet(refused_log)
        newest = _newer_images(batch, offsets)
        write_image_objects(newest, root, suffix)
        # After the objects: a batch stopped in between writes the same objects again.
        accepted_images(newest).groupBy("key").agg(F.max("offset").alias("offset")).write.mode("append").parquet(offsets)
    return apply


def _newer_images(batch: DataFrame, offsets: str) -> DataFrame:
    """The records of ``batch`` that no stored object of their key is newer than."""
    batch.sparkSession.createDataFrame([], OFFSETS).write.mode("append").parquet(offsets)
    stored = batch.sparkSession.read.schema(OFFSETS).parquet(offsets).groupBy("key").agg(F.max("offset").alias("stored"))
    return batch.join(stored, "key", "left").where(
        F.col("stored").isNull() | (F.col("offset") >= F.col("stored"))).select(batch.columns)


def read_refused(spark: SparkSession, refused_log: str) -> DataFrame:
    """The refused image records logged by ``start_image_archive``, one row per offset."""
    return distinct_records(spark.read.schema("offset BIGINT, key STRING, reason STRING").parquet(refused_log))


def start_image_archive(spark: SparkSession, topic: str, checkpoint: str, refused_log: str,
                        root: str = ARCHIVE_ROOT, suffix: str = ARCHIVE_SUFFIX, brokers: str | None = None,
                        options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep one stored object per image key, the highest offset winning; log refused records.

    Each micro-batch reduces its records to the latest per key and writes
    those objects with write-then-rename, so a retried batch leaves whole
    objects and the same result.  A small table beside the refused records
    keeps the offset of each stored object, so a record that arrives late
    never replaces a newer one.  Refused records (NULL, empty or
    path-like keys, NULL values) are logged with their offsets.
    """
    images = read_binary_topic(spark, topic, brokers, options)
    return (images.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or IMAGE_TRIGGER))
            .foreachBatch(_archive_batch(root, suffix, refused_log, f"{refused_log.rstrip('/')}_offsets")).start())


def archived_keys(images: DataFrame) -> DataFrame:
    """The keys that hold an object after ``images`` have been archived."""
    return accepted_images(images).select("key").distinct()

