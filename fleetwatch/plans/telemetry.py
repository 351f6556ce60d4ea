"""Named telemetry jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the captured
tables (``drone_messages.parquet`` and the others) and returns a lazy
DataFrame.  The telemetry capture is validated and reduced to one row per
record here; over a telemetry archive written by the ingest stream the same
operators run directly on ``scan_telemetry``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.delimited import add_delimited_record
from fleetwatch.functions.messages import decode_messages, encode_message
from fleetwatch.operators import capture as cap
from fleetwatch.operators import daily, fleet, hotspots, sequences
from fleetwatch.operators import messages as msg
from fleetwatch.operators.report import fleet_report as build_fleet_report
from fleetwatch.schemas import MESSAGE_FIELDS
from fleetwatch.session import stored, work_path
from fleetwatch.sources.files import read_table
from fleetwatch.sources.sinks import preview_records as preview

DEFAULT_SENDER = "alerts@fleet.invalid"
DEFAULT_RECIPIENT = "duty@fleet.invalid"
DEFAULT_SUBJECT = "ALERT! DRONE !"


# SQL that states the expected result (DuckDB, tables as views under their names) for the capture checks.
REDELIVERED_OFFSETS_SQL = """
SELECT "offset", count(*) AS copies FROM drone_messages GROUP BY "offset" HAVING count(*) > 1
"""

REPEATED_PAYLOADS_SQL = """
WITH records AS (SELECT DISTINCT "offset", value FROM drone_messages WHERE value IS NOT NULL)
SELECT value, count(*) AS n, min("offset") AS first_offset, max("offset") AS last_offset
FROM records GROUP BY value HAVING count(*) >= 2
"""

PREVIEW_RECORDS_SQL = """
SELECT DISTINCT "offset", key, value FROM drone_messages ORDER BY "offset" LIMIT 10
"""


def capture(spark: SparkSession, folder: str) -> DataFrame:
    """The telemetry topic as captured: offset, partition, key, value, published_at."""
    return read_table(spark, folder, "drone_messages")


# Filters that several questions share; they apply before repeated records are removed.
VIOLATION = "violation_code IS NOT NULL"
FAILING = "battery = 0"


def records(spark: SparkSession, folder: str, where: str = "true") -> DataFrame:
    """Valid telemetry records, one per offset, with the nine typed fields."""
    return msg.valid_records(capture(spark, folder), where=where)


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's nine typed fields, or its reject reason."""
    return msg.parse_messages(capture(spark, folder))


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose payload is a valid message, unchanged."""
    return msg.valid_messages(capture(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose payload is not a valid message, with the reason."""
    return msg.rejected_messages(capture(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per reason; always three rows."""
    return msg.reject_reason_counts(capture(spark, folder))


def select_alerts(spark: SparkSession, folder: str, code: float = fleet.ALERT_CODE) -> DataFrame:
    """Valid records with the urgent violation code (4 by default)."""
    return fleet.select_alerts(records(spark, folder, f"violation_code = {float(code)}D"), code)


def select_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records that report any violation code."""
    return fleet.select_violations(records(spark, folder, VIOLATION))


def flag_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record flagged failing when its battery reads exactly 0."""
    return fleet.flag_failures(records(spark, folder))


def classify_hemisphere(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record labelled north or south of the equator."""
    return fleet.classify_hemisphere(records(spark, folder))


def classify_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record labelled cold or hot."""
    return fleet.classify_temperature(records(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record re-encoded as compact JSON in field order."""
    return records(spark, folder).select("offset", encode_message().alias("json"))


def alert_notifications(spark: SparkSession, folder: str, sender: str = DEFAULT_SENDER,
                        recipient: str = DEFAULT_RECIPIENT, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """One notification per alert record, the re-encoded alert as body."""
    alerts = fleet.select_alerts(records(spark, folder, VIOLATION))
    return alerts.select(F.col("offset").alias("source_offset"), F.lit(sender).alias("sender"),
                         F.lit(recipient).alias("recipient"), F.lit(subject).alias("subject"),
                         encode_message().alias("body"))


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1: valid records per violation code."""
    return fleet.violation_counts(records(spark, folder, VIOLATION))


def violation_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1's proportion: each code's count and share of all violations."""
    return fleet.violation_shares(records(spark, folder, VIOLATION))


def violations_by_hemisphere(spark: SparkSession, folder: str) -> DataFrame:
    """Question 2: violations north and south, with their shares."""
    return fleet.violations_by_hemisphere(records(spark, folder, VIOLATION))


def failures_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3: failing records in cold and in hot weather."""
    return fleet.failures_by_temperature(records(spark, folder, FAILING))


def low_battery_count(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4's numerator: records that report an empty battery."""
    return fleet.low_battery_count(records(spark, folder, FAILING))


def low_battery_share(spark: SparkSession, folder: str) -> DataFrame:
    """Question 4: the percentage of records that report an empty battery."""
    return fleet.low_battery_share(records(spark, folder))


def failures_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Question 5: failing records per drone, drones without failures included."""
    return fleet.failures_per_drone(records(spark, folder))


def most_common_violation(spark: SparkSession, folder: str) -> DataFrame:
    """Question 1's answer: the most reported violation code."""
    return fleet.most_common_violation(records(spark, folder, VIOLATION))


def top_hemisphere(spark: SparkSession, folder: str) -> DataFrame:
    """Question 2's answer: the hemisphere with more violations."""
    return fleet.top_hemisphere(records(spark, folder, VIOLATION))


def top_failure_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Question 3's answer: whether more failures happen in cold or hot weather."""
    return fleet.top_failure_temperature(records(spark, folder, FAILING))


def drone_label(spark: SparkSession, folder: str) -> DataFrame:
    """The display label of every drone, as the report keys question 5."""
    return fleet.drone_labels(records(spark, folder))


def alerts_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Urgent alerts per drone with the times of its first and last alert."""
    return fleet.alerts_per_drone(records(spark, folder, VIOLATION))


def daily_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per event day and code."""
    return fleet.daily_violation_counts(records(spark, folder, VIOLATION))


def low_battery_drone_share(spark: SparkSession, folder: str) -> DataFrame:
    """The share of drones that ever reported an empty battery."""
    return fleet.low_battery_drone_share(records(spark, folder))


def approx_low_battery_drone_share(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the share of drones that ever failed, for very large fleets."""
    return fleet.approx_low_battery_drone_share(records(spark, folder))


def publish_lag_per_drone(spark: SparkSession, folder: str) -> DataFrame:
    """Per drone, how many valid records arrived more than an hour after their event, and the largest lag."""
    timed = msg.valid_records(capture(spark, folder), MESSAGE_FIELDS + ("published_at",))
    return fleet.publish_lag_per_drone(timed)


def to_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as the older ';' archive record; rejected payloads give ''."""
    decoded = msg.parse_messages(capture(spark, folder))
    formatted = add_delimited_record(decoded, "_record")
    record = F.when(F.col("reason").isNull(), F.col("_record")).otherwise(F.lit(""))
    return formatted.select("offset", record.alias("record"))


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload texts held at two or more offsets."""
    return cap.repeated_payloads(capture(spark, folder))


def redelivered_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets the capture holds more than once."""
    return cap.redelivered_offsets(capture(spark, folder))


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ten records with the lowest offsets, for an operator to watch."""
    return preview(capture(spark, folder), 10)


def fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five fleet questions answered over the valid records, as one long table."""
    return build_fleet_report(records(spark, folder))


def _stored_records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Columns of the valid records, decoded once for jobs that read them several times."""
    return stored(msg.valid_records(capture(spark, folder), columns), "records")


def drone_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Each drone's outages, from the first empty-battery report to the next report with charge."""
    return sequences.drone_outages(_stored_records(spark, folder, "drone_id", "time", "battery"))


def status_at_violation(spark: SparkSession, folder: str) -> DataFrame:
    """What each drone last reported before a violation."""
    return sequences.status_at_violation(_stored_records(
        spark, folder, "drone_id", "time", "stat_message", "battery", "drone_latitude", "drone_longitude", "violation_code"))


def violation_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Connected areas where parking violations pile up."""
    return hotspots.violation_hotspots(records(spark, folder, VIOLATION))


def fleet_size_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different drones report in the day, the 7 and the 28 days that end with each day.

    The summaries are stored in two goes: records that came in time, then those published over a day late.
    """
    sketches = work_path(spark, "fleet-sketches")
    valid = decode_messages(capture(spark, folder)).where("reason is null").select("drone_id", "time", "published_at")
    late = F.unix_seconds("published_at") - F.col("time") > 86_400
    for part in (~late, late):
        daily.add_fleet_days(valid.where(part), sketches)
    return daily.fleet_size(spark.read.schema(daily.FLEET_SKETCHES).parquet(sketches), {"n_day": 1, "n_7_days": 7, "n_28_days": 28})
