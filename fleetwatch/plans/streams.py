"""Named streaming and archive jobs over a folder of input tables.

Each job starts its streaming query over the captured topic table (read as
a stream from the tables folder), runs it with ``availableNow`` until the
input is processed, and returns what its sink holds, read back.  Outputs
and checkpoints go to a fresh folder under the session's checkpoint root.
In production the same ``start_*`` functions run continuously on Kafka
topics with the service's trigger intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.messages import distinct_records, telemetry_rows
from fleetwatch.plans.history import history_topic
from fleetwatch.plans.telemetry import (
    DEFAULT_RECIPIENT, DEFAULT_SENDER, DEFAULT_SUBJECT, capture)
from fleetwatch.schemas import MESSAGE_FIELDS, TEXT_ENVELOPE
from fleetwatch.session import stored, work_path
from fleetwatch.sources.files import scan_telemetry as scan
from fleetwatch.sources.sinks import append_telemetry as append_rows
from fleetwatch.sources.sinks import read_history_archive, read_image_objects
from fleetwatch.sources.topics import read_binary_topic as binary_topic
from fleetwatch.sources.topics import read_text_topic as text_topic
from fleetwatch.streaming import archives, telemetry, tickets
from fleetwatch.streaming.tables import read_version

ONCE = {"availableNow": True}


def table_topic(folder: str, name: str) -> str:
    """The path that streams one captured table, stored as a single file or as a folder of part files.

    Spark streams a single file only if the path is a pattern, so the last letter is written as one.
    """
    return f"{folder}/{name}.parque[t]"


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception():
            raise q.exception()


def read_text_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the telemetry topic into a Parquet sink and read it back: one row per offset, text unchanged.

    The raw topic is delivered as is; repeated offsets are removed when the
    sink is read, with one partial aggregation on the offset.
    """
    out = work_path(spark, "text-topic")
    stream = text_topic(spark, table_topic(folder, "drone_messages"))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(**ONCE).start(f"{out}/data"))
    _finish(q)
    return distinct_records(spark.read.schema(TEXT_ENVELOPE).parquet(f"{out}/data"))


def read_binary_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the image topic and read it back, describing each value by length and md5."""
    out = work_path(spark, "binary-topic")
    stream = binary_topic(spark, table_topic(folder, "image_messages"))
    described = stream.select("offset", "partition", "key", F.octet_length("value").cast("long").alias("length"),
                              F.md5("value").alias("md5"), "published_at")
    q = (described.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(**ONCE).start(f"{out}/data"))
    _finish(q)
    return distinct_records(spark.read.parquet(f"{out}/data"))


def run_ingest(spark: SparkSession, folder: str) -> str:
    """Run the ingest stream over the captured telemetry topic; returns the archive's folder."""
    out = work_path(spark, "ingest")
    q = telemetry.start_ingest(spark, table_topic(folder, "drone_messages"), f"{out}/archive", f"{out}/_checkpoint", trigger=ONCE)
    _finish(q)
    return f"{out}/archive"


def ingest_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the captured topic through the ingest job once and read the archive back."""
    return telemetry.read_archive(spark, run_ingest(spark, folder))


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the captured topic through the ingest job once and read the quarantine back."""
    return telemetry.read_quarantine(spark, run_ingest(spark, folder))


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then let rejected messages with quoted numbers into the archive; where each record is now."""
    archive = run_ingest(spark, folder)
    out = work_path(spark, "replay")
    _finish(telemetry.start_replay(spark, archive, f"{out}/replayed", f"{out}/_checkpoint", trigger=ONCE))
    place = F.when(F.col("outcome") == telemetry.VALID, "archive").otherwise("quarantine")
    return telemetry.read_replayed(spark, archive, f"{out}/replayed").select(
        "offset", place.alias("place"), "moved", "value", "reason", *MESSAGE_FIELDS)


def scan_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the telemetry topic, then read the archive back with its fixed schema."""
    return telemetry.read_archive(spark, run_ingest(spark, folder))


def append_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid records to a fresh archive in two batch writes, split near the median offset.

    The capture is decoded once, into a work table that both writes read.
    """
    archive = work_path(spark, "telemetry-archive")
    rows = stored(telemetry_rows(capture(spark, folder)), "telemetry-rows")
    median = rows.agg(F.percentile_approx("offset", 0.5)).first()[0] or 0
    append_rows(rows.where(F.col("offset") < F.lit(median)), archive)
    append_rows(rows.where(F.col("offset") >= F.lit(median)), archive)
    return scan(spark, archive)


def route_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Route the topic's urgent messages to a fresh alert topic and read it back."""
    out = work_path(spark, "alerts")
    q = telemetry.start_alert_router(spark, table_topic(folder, "drone_messages"), f"{out}/topic", f"{out}/_checkpoint",
                                     trigger=ONCE)
    _finish(q)
    return telemetry.read_alert_topic(spark, f"{out}/topic").select("source_offset", "key", "value")


def send_alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Route alerts, then turn the alert stream into outbox notifications; read the outbox back."""
    out = work_path(spark, "notifications")
    router = telemetry.start_alert_router(spark, table_topic(folder, "drone_messages"), f"{out}/alert-topic", f"{out}/_checkpoint/router",
                                          trigger=ONCE)
    _finish(router)
    mailer = telemetry.start_notifications(spark, f"{out}/alert-topic", f"{out}/outbox",
                                           f"{out}/_checkpoint/outbox", DEFAULT_SENDER, DEFAULT_RECIPIENT,
                                           DEFAULT_SUBJECT, trigger=ONCE)
    _finish(mailer)
    return telemetry.read_outbox(spark, f"{out}/outbox")


def archive_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history lines to a topic, stream them into the CSV archive, and read it back."""
    topic = history_topic(spark, folder)
    out = work_path(spark, "history-stream")
    q = archives.start_history_archive(spark, topic, f"{out}/archive", f"{out}/_checkpoint", trigger=ONCE)
    _finish(q)
    return read_history_archive(spark, f"{out}/archive")


def archive_images(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the image topic into one object per key under a fresh root; read the objects back."""
    out = work_path(spark, "image-stream")
    root = f"{out}/objects"
    q = archives.start_image_archive(spark, table_topic(folder, "image_messages"), f"{out}/_checkpoint", f"{out}/refused", root=root,
                                     trigger=ONCE)
    _finish(q)
    images = spark.read.parquet(f"{folder.rstrip('/')}/image_messages.parquet")
    return read_image_objects(archives.archived_keys(images), root)


def _running(spark: SparkSession, folder: str, start, name: str, schema: str) -> DataFrame:
    """Ingest the topic, then keep a running aggregate over the archive as a stream."""
    archive = run_ingest(spark, folder)
    out = work_path(spark, name)
    q = start(spark, archive, f"{out}/table", f"{out}/_checkpoint", trigger=ONCE)
    _finish(q)
    table = read_version(spark, f"{out}/table", schema)
    return table if table is not None else spark.createDataFrame([], schema)


def stream_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then keep running violation counts per code over the archive stream."""
    return _running(spark, folder, telemetry.start_violation_counts, "violation-counts",
                    telemetry.VIOLATION_COUNTS)


def stream_failures_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then keep running failure counts per drone over the archive stream."""
    return _running(spark, folder, telemetry.start_failures_per_drone, "failures-per-drone",
                    telemetry.FAILURES_PER_DRONE)


def stream_reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then keep running reject counts per reason over the quarantine stream."""
    return _running(spark, folder, telemetry.start_reject_reason_counts, "reject-reasons",
                    telemetry.REASON_COUNTS)


def latest_drone_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the per-drone status table and read its newest version."""
    out = work_path(spark, "status")
    q = telemetry.start_status_table(spark, table_topic(folder, "drone_messages"), f"{out}/table", f"{out}/_checkpoint",
                                     trigger=ONCE)
    _finish(q)
    table = read_version(spark, f"{out}/table", telemetry.STATUS_SCHEMA)
    if table is None:
        return spark.createDataFrame([], telemetry.STATUS_SCHEMA)
    return table


def draft_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream violations and their evidence images into a table of ticket drafts, and read it back."""
    out = work_path(spark, "tickets")
    reports, evidence = f"{out}/reports", f"{out}/evidence"
    _finish(tickets.start_violation_reports(spark, table_topic(folder, "drone_messages"), reports, f"{out}/_checkpoint/reports",
                                            trigger=ONCE))
    _finish(tickets.start_evidence(spark, reports, table_topic(folder, "image_messages"), evidence,
                                   f"{out}/_checkpoint/evidence", trigger=ONCE))
    _finish(tickets.start_ticket_table(spark, reports, evidence, f"{out}/tickets", f"{out}/_checkpoint/tickets", trigger=ONCE))
    return tickets.read_tickets(spark, f"{out}/tickets")
