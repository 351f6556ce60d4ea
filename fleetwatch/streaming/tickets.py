"""Parking-ticket drafts from two streams: violations on the telemetry topic, evidence images on the image topic.

A message and its image arrive in either order, seconds or days apart.  Three
queries bring them together, each with Spark's own state and checkpoint:

1. ``start_violation_reports`` stores every violation record once.
2. ``start_evidence`` joins the stored reports with the image topic.  The join
   keeps both sides, so the one that comes first waits for the other.
3. ``start_ticket_table`` keeps one draft per distinct violation and appends
   the drafts that changed to the ticket table.

Image bytes stay in the scan: only their length and checksum are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions.images import image_key
from fleetwatch.functions.messages import decode_messages
from fleetwatch.operators.images import accepted_images
from fleetwatch.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA
from fleetwatch.sources.topics import read_binary_topic, read_text_topic
from fleetwatch.streaming.records import append_stream, create_table, follow_table

TICKET_TRIGGER = {"processingTime": "10 seconds"}

#: The reports that name one image are dealt to so many tasks, in case very many name the same.
SHARES = 4

REPORTS = T.StructType([T.StructField("offset", T.LongType()), *MESSAGE_SCHEMA.fields])
_IMAGE = [T.StructField("image_offset", T.LongType()), T.StructField("length", T.LongType()), T.StructField("md5", T.StringType())]
EVIDENCE = T.StructType([*MESSAGE_SCHEMA.fields, *_IMAGE])
TICKETS = T.StructType([T.StructField("source_offset", T.LongType()), T.StructField("n_reports", T.LongType()),
                        *MESSAGE_SCHEMA.fields, *_IMAGE, T.StructField("update", T.LongType())])


def start_violation_reports(spark: SparkSession, topic: str, reports: str, checkpoint: str, brokers: str | None = None,
                            options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each valid record that reports a violation to ``reports``, once however often it is delivered."""
    decoded = decode_messages(read_text_topic(spark, topic, brokers, options))
    violations = decoded.where(F.col("reason").isNull() & F.col("violation_code").isNotNull())
    once = violations.select("partition", "offset", *MESSAGE_FIELDS).dropDuplicates(["partition", "offset"])
    return append_stream(once.select("offset", *MESSAGE_FIELDS), reports, checkpoint, trigger or TICKET_TRIGGER)


def start_evidence(spark: SparkSession, reports: str, image_topic: str, evidence: str, checkpoint: str,
                   brokers: str | None = None, options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append a row to ``evidence`` for each report and record of the image that it names."""
    share = F.pmod(F.xxhash64(*MESSAGE_FIELDS), F.lit(SHARES))
    named = follow_table(spark, reports, REPORTS, options).select(
        *MESSAGE_FIELDS, image_key(F.col("image")).alias("key"), share.cast("int").alias("share")).where("key is not null")
    images = accepted_images(read_binary_topic(spark, image_topic, brokers, options)).select(
        "key", F.col("offset").alias("image_offset"), F.octet_length("value").cast("long").alias("length"),
        F.md5("value").alias("md5"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return append_stream(named.join(images, ["key", "share"]).select(*EVIDENCE.names), evidence, checkpoint, trigger or TICKET_TRIGGER)


def start_ticket_table(spark: SparkSession, reports: str, evidence: str, tickets: str, checkpoint: str,
                       options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep one draft per distinct violation, with its newest image, and append changed drafts to ``tickets``.

    A batch that is run again after a stop appends equal rows under the same
    update number, which readers take once.
    """
    def absent(*fields: T.StructField) -> list[Column]:
        return [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]

    reported = follow_table(spark, reports, REPORTS, options).select(*REPORTS.names, *absent(*_IMAGE))
    seen = follow_table(spark, evidence, EVIDENCE, options).select(*absent(REPORTS["offset"]), *EVIDENCE.names)
    drafts = reported.unionByName(seen).groupBy(*MESSAGE_FIELDS).agg(
        F.min("offset").alias("source_offset"), F.count("offset").alias("n_reports"),
        F.max(F.when(F.col("image_offset").isNotNull(), F.struct(*[f.name for f in _IMAGE]))).alias("newest"))

    create_table(tickets)

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.select("*", "newest.*", F.lit(batch_id).cast("long").alias("update")).select(*TICKETS.names).write.mode(
            "append").parquet(tickets)

    return (drafts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or TICKET_TRIGGER)).foreachBatch(append).start())


def read_tickets(spark: SparkSession, tickets: str) -> DataFrame:
    """The current draft of every violation; ``length`` and ``md5`` are null until its image arrives."""
    current = F.struct("source_offset", "n_reports", "length", "md5")
    drafts = spark.read.schema(TICKETS).parquet(tickets).groupBy(*MESSAGE_FIELDS).agg(F.max_by(current, "update").alias("draft"))
    # An image can be stored before the report that names it is counted.
    return drafts.where("draft.n_reports > 0").select(
        "draft.source_offset", "draft.n_reports", "drone_id", "violation_code", "time", "drone_latitude", "drone_longitude",
        image_key(F.col("image")).alias("image_key"), "draft.length", "draft.md5")
