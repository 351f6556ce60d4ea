"""Jobs over the older ';'-separated telemetry archive (``delimited_records``: line_id, value)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetwatch.functions.delimited import from_delimited_fields
from fleetwatch.functions.fleet import failing_as_written
from fleetwatch.operators import sequences
from fleetwatch.operators.report import fleet_report
from fleetwatch.plans.telemetry import drone_outages
from fleetwatch.schemas import DELIMITED_FIELDS, DELIMITED_REQUIRED, DELIMITED_TYPED
from fleetwatch.session import arrow_filesystem, work_path
from fleetwatch.sources.files import read_table


# SQL that states the expected result (DuckDB, tables as views under their names): positions of the ';' record as doubles.
FROM_DELIMITED_SQL = """
WITH parts AS (SELECT line_id, string_split(value, ';') AS p FROM delimited_records),
fields AS (
  SELECT line_id, list_transform(range(1, 9), lambda i: trim(p[i], ' ' || chr(9) || chr(13))) AS f FROM parts
)
SELECT line_id,
""" + ",\n".join(
    f"  CASE WHEN regexp_full_match(f[{i + 1}], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN CAST(f[{i + 1}] AS DOUBLE) END AS {name}"
    for i, name in enumerate(("drone_id", "drone_latitude", "drone_longitude", "time", "battery", "temperature",
                              "violation_code", "image"))) + "\nFROM fields\n"


def delimited_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The older archive as captured: (line_id, value)."""
    return read_table(spark, folder, "delimited_records")


def split_records(lines: DataFrame) -> DataFrame:
    """(line_id, eight typed fields) of every line, by position."""
    return lines.select("line_id", *from_delimited_fields(F.col("value")))


def complete() -> F.Column:
    """True where every required position (id, position, time, battery, temperature) parsed."""
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in DELIMITED_REQUIRED])


def delimited_telemetry(lines: DataFrame) -> DataFrame:
    """Lines that carry every required field, as records the fleet questions accept."""
    typed = split_records(lines)
    return typed.where(complete()).withColumnRenamed("line_id", "offset")


def from_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the older archive split into its eight typed fields by position."""
    return split_records(delimited_lines(spark, folder))


def fleet_report_from_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The five fleet questions over the older archive; a failure is a battery that reads 0.0 at one decimal."""
    telemetry = delimited_telemetry(delimited_lines(spark, folder))
    return fleet_report(telemetry, fail=failing_as_written(F.col("battery")))


def _loaded_ids(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema("line_id BIGINT").parquet(table)
    except AnalysisException:
        return None


def backfill(lines: DataFrame, table: str, rejects: str) -> None:
    """Load the older archive into a typed Parquet table; lines missing a required field go to ``rejects``.

    The lines are split once into a staged table (under the checkpoint
    root) with a completeness flag, so both outputs come from a single parse
    and a single read of the input.  Lines whose ``line_id`` either output
    already holds are skipped, so running the backfill again after a failure
    completes it without repeating a row, and running it on a finished load
    changes nothing.
    """
    spark = lines.sparkSession
    staged = lines.select("line_id", "value", *from_delimited_fields(F.col("value")))
    staged = staged.withColumn("_complete", complete())
    for done in (_loaded_ids(spark, table), _loaded_ids(spark, rejects)):
        if done is not None:
            staged = staged.join(done, "line_id", "left_anti")
    stage_path = work_path(spark, "backfill-staging")
    staged.write.mode("errorifexists").parquet(stage_path)
    stage = spark.read.parquet(stage_path)
    stage.where("_complete").select(*[f.name for f in DELIMITED_TYPED.fields]).write.mode("append").parquet(table)
    stage.where("not _complete").select("line_id", "value").write.mode("append").parquet(rejects)
    filesystem, base = arrow_filesystem(stage_path)
    filesystem.delete_dir(base)


def backfill_delimited_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the older archive into a fresh typed table and read the table back."""
    root = work_path(spark, "delimited-backfill")
    backfill(delimited_lines(spark, folder), f"{root}/telemetry", f"{root}/rejects")
    return spark.read.schema(DELIMITED_TYPED).parquet(f"{root}/telemetry").select(
        "line_id", *DELIMITED_FIELDS)


def violations_during_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the older archive that a drone recorded while its telemetry shows an empty battery."""
    return sequences.violations_during_outages(backfill_delimited_archive(spark, folder), drone_outages(spark, folder))
