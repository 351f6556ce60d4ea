"""Schemas of messages, topic envelopes, archives and history rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a drone status message, in their published order.
MESSAGE_FIELDS = (
    "drone_id", "stat_message", "drone_latitude", "drone_longitude",
    "time", "battery", "temperature", "violation_code", "image",
)
REQUIRED_FIELDS = MESSAGE_FIELDS[:7]
OPTIONAL_FIELDS = MESSAGE_FIELDS[7:]

# Positions of the older ';'-separated archive record: stat_message is not stored.
DELIMITED_FIELDS = (
    "drone_id", "drone_latitude", "drone_longitude", "time",
    "battery", "temperature", "violation_code", "image",
)
DELIMITED_REQUIRED = DELIMITED_FIELDS[:6]

# Reasons a telemetry payload is rejected, in the order they are tried.
REJECT_REASONS = ("malformed_json", "wrong_type", "missing_field")

MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in MESSAGE_FIELDS])

TEXT_ENVELOPE = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

BINARY_ENVELOPE = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])

# The telemetry archive: the record's envelope, its payload unchanged, and the typed fields.
TELEMETRY_ARCHIVE = T.StructType(list(TEXT_ENVELOPE.fields) + list(MESSAGE_SCHEMA.fields))

QUARANTINE = T.StructType(list(TEXT_ENVELOPE.fields) + [T.StructField("reason", T.StringType())])

HISTORY_ARCHIVE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

HISTORY_ROW = T.StructType([
    T.StructField("drone_id", T.IntegerType()),
    T.StructField("stat_message", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("violation_code", T.IntegerType()),
])

NOTIFICATION = T.StructType([
    T.StructField("source_offset", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

DELIMITED_TYPED = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in DELIMITED_FIELDS])
