"""Topics: Kafka, or a folder of Parquet files holding the same record envelope.

A topic record is (offset, partition, key, value, published_at).  With Kafka
the broker assigns offsets and partitions.  A folder-backed topic is an
append-only Parquet table in that envelope; its publisher supplies rising,
distinct offsets.  Both read back as the same DataFrame, batch or stream, so
every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetwatch.schemas import BINARY_ENVELOPE, TEXT_ENVELOPE


# What a micro-batch reads at most, unless the options set another limit: records of Kafka, bytes of files (but a whole file).
KAFKA_LIMIT = {"maxOffsetsPerTrigger": "500000"}
FOLDER_LIMIT = {"maxBytesPerTrigger": str(256 << 20)}


def _kafka_envelope(df: DataFrame, binary: bool) -> DataFrame:
    value = F.col("value") if binary else F.col("value").cast("string")
    return df.select(F.col("offset"), F.col("partition"), F.col("key").cast("string").alias("key"),
                     value.alias("value"), F.col("timestamp").alias("published_at"))


def _read_topic_stream(spark: SparkSession, topic: str, brokers: str | None, binary: bool,
                       options: dict | None) -> DataFrame:
    options = dict(options or {})
    if not any(name.lower().endswith("pertrigger") for name in options):
        options |= KAFKA_LIMIT if brokers else FOLDER_LIMIT
    if brokers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                  .option("subscribe", topic).options(**options))
        return _kafka_envelope(reader.load(), binary)
    schema = BINARY_ENVELOPE if binary else TEXT_ENVELOPE
    return spark.readStream.schema(schema).options(**options).parquet(topic)


def read_text_topic(spark: SparkSession, topic: str, brokers: str | None = None,
                    options: dict | None = None) -> DataFrame:
    """Stream a text topic as (offset, partition, key, value, published_at), all text unchanged.

    ``topic`` is a Kafka topic name when ``brokers`` is given, else the
    topic's folder.  ``options`` pass through, e.g. ``maxOffsetsPerTrigger``
    or ``maxFilesPerTrigger`` to bound each micro-batch otherwise than by default.
    """
    return _read_topic_stream(spark, topic, brokers, False, options)


def read_binary_topic(spark: SparkSession, topic: str, brokers: str | None = None,
                      options: dict | None = None) -> DataFrame:
    """Stream the image topic: string key, binary value, offset, partition and publish time."""
    return _read_topic_stream(spark, topic, brokers, True, options)


def read_topic(spark: SparkSession, topic: str, binary: bool = False, brokers: str | None = None) -> DataFrame:
    """Read a whole topic as one batch."""
    if brokers:
        df = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return _kafka_envelope(df, binary)
    return spark.read.schema(BINARY_ENVELOPE if binary else TEXT_ENVELOPE).parquet(topic)


def _next_offset(spark: SparkSession, topic: str) -> int:
    try:
        row = spark.read.parquet(topic).agg(F.max("offset")).first()
    except AnalysisException:
        return 0
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def publish_topic(records: DataFrame, topic: str, order_by: list | None = None,
                  brokers: str | None = None) -> None:
    """Append ``records`` (key, value and any extra columns) to a topic as one batch.

    Kafka assigns offsets itself.  For a folder-backed topic the offsets
    continue after the topic's last offset and rise in ``order_by`` order:
    a range-partitioned sort, after which ``monotonically_increasing_id``
    grows with the order across partitions.  Without ``order_by`` the
    offsets are distinct but follow the input partitions.
    """
    if brokers:
        cols = [F.col("key").cast("string").alias("key"), F.col("value")]
        records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", brokers) \
            .option("topic", topic).save()
        return
    spark = records.sparkSession
    base = _next_offset(spark, topic)
    ordered = records.orderBy(*order_by) if order_by else records
    extra = [c for c in records.columns if c not in ("key", "value", "offset", "partition", "published_at")]
    out = ordered.select(
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.spark_partition_id().alias("partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value"),
        F.current_timestamp().alias("published_at"),
        *extra)
    out.write.mode("append").parquet(topic)
