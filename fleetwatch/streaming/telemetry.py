"""Streaming jobs over the telemetry topic.

Ingest and alert routing each read the topic on their own, with their own
checkpoint.  A capture can deliver one offset several times (ranges sent
again after a consumer restart, possibly days later and out of order); both
jobs store each record once (see ``streaming.records``).

The running counts and the notifications follow the tables that these jobs write.
Every job keeps its state in Spark's state store and its progress in Spark's
checkpoint, so a restart neither loses nor repeats a record.

Triggers default to the intervals the service uses (3 s for ingest, 10 s for
alerts); pass ``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions.fleet import ALERT_CODE, failing
from fleetwatch.functions.messages import decode_messages, decode_with_quoted_numbers, encode_message
from fleetwatch.operators.fleet import latest_status
from fleetwatch.schemas import NOTIFICATION, QUARANTINE, TELEMETRY_ARCHIVE, TEXT_ENVELOPE
from fleetwatch.sources.topics import read_text_topic
from fleetwatch.streaming.records import append_stream, first_deliveries, follow_table
from fleetwatch.streaming.tables import VersionWriter, upsert_versioned

INGEST_TRIGGER = {"processingTime": "3 seconds"}
ALERT_TRIGGER = {"processingTime": "10 seconds"}

# The ingest table: valid and rejected records side by side, parted by outcome.
VALID, REJECTED = "valid", "rejected"
INGESTED = T.StructType([*TELEMETRY_ARCHIVE.fields, T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])

ALERT_TOPIC_SCHEMA = "offset BIGINT, partition INT, key STRING, value STRING, published_at TIMESTAMP, source_offset BIGINT"
VIOLATION_COUNTS = "violation_code DOUBLE, n BIGINT"
FAILURES_PER_DRONE = "drone_id DOUBLE, n_failures BIGINT"
REASON_COUNTS = "reason STRING, n BIGINT"
STATUS_SCHEMA = ("drone_id DOUBLE, offset BIGINT, time DOUBLE, battery DOUBLE, temperature DOUBLE, "
                 "drone_latitude DOUBLE, drone_longitude DOUBLE, violation_code DOUBLE")


def start_ingest(spark: SparkSession, topic: str, archive: str, checkpoint: str, brokers: str | None = None,
                 options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Validate the telemetry topic into a Parquet archive, with rejected records and their reason in quarantine.

    Both are partitions of the folder ``archive``, which each micro-batch writes
    at once; see ``read_archive`` and ``read_quarantine``.
    """
    decoded = decode_messages(first_deliveries(read_text_topic(spark, topic, brokers, options)))
    return _store_outcomes(decoded, archive, checkpoint, trigger)


def _store_outcomes(decoded: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    outcome = F.when(F.col("reason").isNull(), VALID).otherwise(REJECTED)
    return append_stream(decoded.withColumn("outcome", outcome).select(INGESTED.names), table, checkpoint,
                         trigger or INGEST_TRIGGER, "outcome")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The valid records stored by ``start_ingest``, with their fixed schema."""
    return spark.read.schema(INGESTED).parquet(archive).where(F.col("outcome") == VALID).select(TELEMETRY_ARCHIVE.names)


def read_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """The records that ``start_ingest`` rejected, with their reason."""
    return spark.read.schema(INGESTED).parquet(archive).where(F.col("outcome") == REJECTED).select(QUARANTINE.names)


def start_replay(spark: SparkSession, archive: str, replayed: str, checkpoint: str,
                 decode: Callable[[DataFrame], DataFrame] = decode_with_quoted_numbers, trigger: dict | None = None,
                 options: dict | None = None) -> StreamingQuery:
    """Validate the quarantine of ``archive`` again under a changed rule, ``decode``.

    Every rejected record goes to ``replayed``, a table like ``archive``, and there
    either to the valid records or back into quarantine.  One write settles a
    record's place, so a stop at any moment neither loses nor repeats it.  Records that
    are rejected later follow with the next run.  After another change of the rule,
    replay ``replayed`` in turn.
    """
    envelope = [f.name for f in TEXT_ENVELOPE.fields]
    return _store_outcomes(decode(_follow_ingest(spark, archive, REJECTED, options).select(envelope)), replayed, checkpoint, trigger)


def read_replayed(spark: SparkSession, archive: str, replayed: str) -> DataFrame:
    """All ingested records once, each with its present ``outcome``, and ``moved`` if the replay took it out of quarantine.

    Records that the replay has not reached yet are still in quarantine.
    """
    first, again = (spark.read.schema(INGESTED).parquet(table) for table in (archive, replayed))
    waiting = first.where(F.col("outcome") == REJECTED).join(again.select("partition", "offset"), ["partition", "offset"], "left_anti")
    settled = first.where(F.col("outcome") == VALID).unionByName(waiting).withColumn("moved", F.lit(False))
    return settled.unionByName(again.withColumn("moved", F.col("outcome") == VALID))


def start_alert_router(spark: SparkSession, topic: str, alert_topic: str, checkpoint: str,
                       code: float = ALERT_CODE, brokers: str | None = None, options: dict | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish every valid message whose violation code equals ``code`` to the alert topic, re-encoded.

    ``alert_topic`` is a folder-backed topic.  An alert keeps its source offset,
    which is also its offset there.
    """
    decoded = decode_messages(first_deliveries(read_text_topic(spark, topic, brokers, options)))
    alerts = decoded.where(F.col("reason").isNull() & (F.col("violation_code") == F.lit(float(code))))
    return append_stream(alerts.select(
        "offset", "partition", F.lit(None).cast("string").alias("key"), encode_message().alias("value"),
        F.current_timestamp().alias("published_at"), F.col("offset").alias("source_offset")),
        alert_topic, checkpoint, trigger or ALERT_TRIGGER)


def read_alert_topic(spark: SparkSession, alert_topic: str) -> DataFrame:
    """A folder-backed alert topic written by ``start_alert_router``."""
    return spark.read.schema(ALERT_TOPIC_SCHEMA).parquet(alert_topic)


def start_alert_publisher(spark: SparkSession, alert_topic: str, brokers: str, kafka_topic: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Send the alerts of a folder-backed topic on to Kafka, at least once each, with the source offset in a header."""
    header = F.struct(F.lit("source_offset").alias("key"), F.col("source_offset").cast("string").cast("binary").alias("value"))
    alerts = follow_table(spark, alert_topic, ALERT_TOPIC_SCHEMA).select("key", "value", F.array(header).alias("headers"))
    return (alerts.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", kafka_topic)
            .option("includeHeaders", "true").option("checkpointLocation", checkpoint).trigger(**(trigger or ALERT_TRIGGER)).start())


def start_notifications(spark: SparkSession, alert_topic: str, outbox: str, checkpoint: str,
                        sender: str, recipient: str, subject: str, trigger: dict | None = None) -> StreamingQuery:
    """Write one notification per alert (fixed sender, recipient, subject; the alert as body) to an outbox.

    A mail relay delivers from the outbox, where each alert appears exactly
    once, also across restarts.
    """
    mail = follow_table(spark, alert_topic, ALERT_TOPIC_SCHEMA).select(
        "source_offset", F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"), F.lit(subject).alias("subject"),
        F.col("value").alias("body"))
    return append_stream(mail, outbox, checkpoint, trigger or ALERT_TRIGGER)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """The notifications written by ``start_notifications``."""
    return spark.read.schema(NOTIFICATION).parquet(outbox)


def _follow_ingest(spark: SparkSession, archive: str, outcome: str, options: dict | None) -> DataFrame:
    return follow_table(spark, archive, INGESTED, options).where(F.col("outcome") == outcome)


def _keep_counts(counts: DataFrame, table: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Publish a streaming aggregate after every micro-batch, as a new version of ``table`` (a row per code, drone or reason)."""
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or INGEST_TRIGGER)).foreachBatch(VersionWriter(table).write).start())


def start_violation_counts(spark: SparkSession, archive: str, table: str, checkpoint: str,
                           trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Keep the per-code violation counts of the archive up to date with every micro-batch."""
    violations = _follow_ingest(spark, archive, VALID, options).where(F.col("violation_code").isNotNull())
    return _keep_counts(violations.groupBy("violation_code").agg(F.count(F.lit(1)).alias("n")), table, checkpoint, trigger)


def start_failures_per_drone(spark: SparkSession, archive: str, table: str, checkpoint: str,
                             trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Keep each drone's count of failing records; a drone appears with 0 on its first valid record."""
    failures = F.count_if(failing(F.col("battery"))).cast("long").alias("n_failures")
    return _keep_counts(_follow_ingest(spark, archive, VALID, options).groupBy("drone_id").agg(failures), table, checkpoint, trigger)


def start_reject_reason_counts(spark: SparkSession, archive: str, table: str, checkpoint: str,
                               trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Keep a running count of quarantined records per reason."""
    rejected = _follow_ingest(spark, archive, REJECTED, options)
    return _keep_counts(rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n")), table, checkpoint, trigger)


def _merge_status(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Latest status per drone over the previous table and the batch's valid records."""
    fresh = decode_messages(batch).where(F.col("reason").isNull())
    candidates = latest_status(fresh)
    if previous is not None:
        candidates = candidates.unionByName(previous)
    return latest_status(candidates)


def start_status_table(spark: SparkSession, topic: str, table: str, checkpoint: str,
                       brokers: str | None = None, options: dict | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Upsert each batch into a status table keyed by drone; an older event time never replaces a newer one.

    Copies of one record give the same candidate, so the merge needs no
    de-duplication.  The table holds one row per drone.
    """
    stream = read_text_topic(spark, topic, brokers, options)
    return (stream.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or INGEST_TRIGGER))
            .foreachBatch(upsert_versioned(table, STATUS_SCHEMA, _merge_status)).start())


def start_preview(spark: SparkSession, topic: str, num_rows: int = 10, brokers: str | None = None,
                  options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` records (offset, key, value) of each micro-batch on the driver's console.

    For an operator watching the topic; nothing is stored, so no checkpoint
    is needed.
    """
    stream = read_text_topic(spark, topic, brokers, options).select("offset", "key", "value")
    return (stream.writeStream.format("console").option("numRows", num_rows).option("truncate", "false")
            .trigger(**(trigger or INGEST_TRIGGER)).start())
