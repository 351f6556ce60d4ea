"""Jobs over JSON-lines message files: load them as lines and publish each line on the telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.session import work_path
from fleetwatch.sources.files import load_message_lines
from fleetwatch.sources.topics import publish_topic, read_topic


def message_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the message files under ``path`` as an unkeyed record (key NULL, value the line)."""
    return load_message_lines(spark, path).select("key", "value")


def publish_message_lines(spark: SparkSession, path: str, topic: str) -> None:
    """Publish every line of the message files, unvalidated and in file order, to the telemetry topic."""
    lines = load_message_lines(spark, path)
    publish_topic(lines.select("key", "value", "file_path", "block_start", "position"), topic,
                  order_by=["file_path", "block_start", "position"])


def publish_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Publish the message files under ``path`` to a fresh topic and read the topic back as (key, value)."""
    topic = work_path(spark, "message-topic")
    publish_message_lines(spark, path, topic)
    return read_topic(spark, topic).select("key", "value")
