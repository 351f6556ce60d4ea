"""Validation of captured telemetry: parse, keep, reject and count reasons.

Input is a topic capture with the text envelope (offset, partition, key,
value, published_at).  A capture may hold the same offset on several rows
(ranges delivered again after a consumer restart); such rows are copies and
form one record.  Decoding is narrow, so each function decodes first, keeps
only the columns it returns and then removes repeated records: the shuffle
that de-duplicates carries no more than the output needs.  Copies are equal, so
a filter may come first and spares the rest of the rows the shuffle.

The streaming ingest writes a telemetry archive that is already one row per
record, so analytics over ``scan_telemetry`` needs none of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.messages import decode_messages
from fleetwatch.schemas import MESSAGE_FIELDS, REJECT_REASONS, TEXT_ENVELOPE


def record_place(df: DataFrame) -> list[str]:
    """The columns that tell records apart.

    Topics number offsets per partition.  A table without the partition tells records apart by offset.
    """
    return [c for c in ("partition", "offset") if c in df.columns]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: rows that share the topic partition and offset are copies."""
    return df.dropDuplicates(record_place(df))


def _records(decoded: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each record once."""
    return distinct_records(decoded.select(*dict.fromkeys([*record_place(decoded), *columns]))).select(*columns)


def parse_messages(capture: DataFrame) -> DataFrame:
    """offset, the nine fields (NULL when rejected) and the reject reason (NULL when valid)."""
    decoded = decode_messages(capture)
    return _records(decoded, "offset", *MESSAGE_FIELDS, "reason")


def valid_messages(capture: DataFrame) -> DataFrame:
    """Records whose payload is a valid message: offset, key and value unchanged."""
    decoded = decode_messages(capture)
    return _records(decoded.where(F.col("reason").isNull()), "offset", "key", "value")


def rejected_messages(capture: DataFrame) -> DataFrame:
    """Every record that is not a valid message, with its reject reason."""
    decoded = decode_messages(capture)
    return _records(decoded.where(F.col("reason").isNotNull()), "offset", "key", "value", "reason")


def telemetry_rows(capture: DataFrame) -> DataFrame:
    """Valid records as telemetry-archive rows: the envelope plus the nine typed fields."""
    decoded = decode_messages(capture)
    envelope = [f.name for f in TEXT_ENVELOPE.fields]
    return _records(decoded.where(F.col("reason").isNull()), *envelope, *MESSAGE_FIELDS)


def quarantine_rows(capture: DataFrame) -> DataFrame:
    """Rejected records with their full envelope and reason, for the quarantine table."""
    decoded = decode_messages(capture)
    envelope = [f.name for f in TEXT_ENVELOPE.fields]
    return _records(decoded.where(F.col("reason").isNotNull()), *envelope, "reason")


def valid_records(capture: DataFrame, columns: tuple[str, ...] = MESSAGE_FIELDS, where: str = "true") -> DataFrame:
    """Valid records for which ``where`` holds, as offset plus typed fields, one row per record.

    This is what the telemetry archive holds; analytics take it as input.
    """
    decoded = decode_messages(capture)
    return _records(decoded.where(F.col("reason").isNull()).where(where), "offset", *columns)


def count_by_reason(rejected: DataFrame) -> DataFrame:
    """Exactly one row per reject reason, zero-filled, from rows with a ``reason`` column.

    One global aggregate of per-reason counts (partial on every task), then
    unpivoted, so no join with a list of reasons is needed.
    """
    counts = rejected.agg(*[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("n")) for r in REJECT_REASONS
    ])).alias("row")).select("row.reason", "row.n")


def reject_reason_counts(capture: DataFrame) -> DataFrame:
    """How many records each reason rejects; always three rows."""
    return count_by_reason(rejected_messages(capture).select("reason"))
