"""Stored daily summaries that later questions are answered from, without reading old records again.

Both tables here only grow by appending.  Their rows are small: some numbers for
each day and violation code, or one sketch for each day and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.fleet import failing, hemisphere, temperature_band
from fleetwatch.functions.messages import decode_messages
from fleetwatch.operators.fleet import event_day
from fleetwatch.operators.messages import distinct_records

DAY_TOTALS = ("report_date DATE, violation_code DOUBLE, n_records BIGINT, n_low_battery BIGINT, n_cold BIGINT, n_hot BIGINT, "
              "n_north BIGINT, n_south BIGINT, run TIMESTAMP")
NIGHTLY_REPORT = ("report_date DATE, n_new BIGINT, n_records BIGINT, n_violations BIGINT, top_violation_code DOUBLE, "
                  "top_hemisphere STRING, top_failure_band STRING, low_battery_pct DOUBLE, run TIMESTAMP")
FLEET_SKETCHES = "day DATE, drones BINARY"

#: 2 to this power is the number of registers of a sketch: a standard error under 1%, in at most 16 kB.
SKETCH_BITS = 14


def _latest_run(rows: DataFrame) -> DataFrame:
    """The rows of each date's last run; a date that runs again replaces itself."""
    runs = rows.groupBy("report_date").agg(F.max("run").alias("run"))
    return rows.join(runs, ["report_date", "run"], "left_semi")


def add_days(capture: DataFrame, totals: str, report: str) -> None:
    """Add the records of ``capture`` to the stored totals and store the fleet answers of their dates.

    ``capture`` holds all records published on one or more UTC dates: usually those
    of the last day.  Answers cover all dates up to their own.  Only
    the new records and the totals are read.  A date that runs again, also after
    a run that stopped midway, gives the same totals and answers.
    """
    spark = capture.sparkSession
    code, fail = F.col("violation_code"), failing(F.col("battery"))
    side, band = hemisphere(F.col("drone_latitude")), temperature_band(F.col("temperature"))
    valid = decode_messages(capture).where("reason is null").select(
        "partition", "offset", event_day(F.unix_seconds("published_at")).alias("report_date"), "violation_code", "battery", "temperature",
        "drone_latitude")
    counts = distinct_records(valid).groupBy("report_date", "violation_code").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(fail).alias("n_low_battery"),
        F.count_if(fail & (band == "cold")).alias("n_cold"), F.count_if(fail & (band == "hot")).alias("n_hot"),
        F.count_if(code.isNotNull() & (side == "north")).alias("n_north"),
        F.count_if(code.isNotNull() & (side == "south")).alias("n_south"))
    run = spark.sql("SELECT current_timestamp() AS now").first()["now"]
    counts.withColumn("run", F.lit(run)).write.mode("append").parquet(totals)
    answers = _answers(_latest_run(spark.read.schema(DAY_TOTALS).parquet(totals)))
    new = spark.read.schema(DAY_TOTALS).parquet(totals).where(F.col("run") == F.lit(run)).select("report_date").distinct()
    answers.join(new, "report_date", "left_semi").withColumn("run", F.lit(run)).write.mode("append").parquet(report)


def _answers(totals: DataFrame) -> DataFrame:
    """One row per date with the answers over all dates up to it."""
    numbers = ("n_records", "n_low_battery", "n_cold", "n_hot", "n_north", "n_south")
    per_code = F.collect_list(F.when(F.col("violation_code").isNotNull(), F.struct("violation_code", "n_records")))
    days = totals.groupBy("report_date").agg(*[F.sum(n).alias(n) for n in numbers], per_code.alias("codes"))
    # One row per date, so this window holds some hundred rows a year.
    so_far = Window.partitionBy().orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("report_date", F.col("n_records").alias("n_new"), *[F.sum(n).over(so_far).alias(n) for n in numbers],
                       F.flatten(F.collect_list("codes").over(so_far)).alias("codes"))
    codes = days.select("report_date", F.explode("codes").alias("c")).groupBy("report_date", "c.violation_code").agg(
        F.sum("c.n_records").alias("n")).groupBy("report_date").agg(
        F.sum("n").alias("n_violations"), F.max(F.struct("n", (-F.col("violation_code")).alias("code"))).alias("top"))
    return days.join(codes, "report_date", "left").select(
        "report_date", "n_new", "n_records", F.coalesce("n_violations", F.lit(0).cast("long")).alias("n_violations"),
        (-F.col("top.code")).alias("top_violation_code"),
        F.when(F.col("n_north") >= F.col("n_south"), "north").otherwise("south").alias("top_hemisphere"),
        F.when(F.col("n_cold") >= F.col("n_hot"), "cold").otherwise("hot").alias("top_failure_band"),
        (F.lit(100.0) * F.col("n_low_battery") / F.col("n_records")).alias("low_battery_pct"))


def read_nightly_report(spark: SparkSession, report: str) -> DataFrame:
    """The answers of each date, as known that night."""
    return _latest_run(spark.read.schema(NIGHTLY_REPORT).parquet(report)).drop("run")


def add_fleet_days(records: DataFrame, sketches: str) -> None:
    """Add a sketch of the drones that ``records`` name on each event day.

    Records may come late, in any order and more than once: sketches of a day are merged when they are read.
    """
    drone = F.xxhash64(F.col("drone_id") + F.lit(0.0))  # -0.0 and 0.0 are one drone
    records.groupBy(event_day(F.col("time")).alias("day")).agg(
        F.hll_sketch_agg(drone, F.lit(SKETCH_BITS)).alias("drones")).write.mode("append").parquet(sketches)


def fleet_size(sketches: DataFrame, periods: dict[str, int]) -> DataFrame:
    """About how many different drones report in each of ``periods`` (name: days) that ends with a day.

    One row per day with records, from the stored sketches alone.
    """
    days = sketches.groupBy("day").agg(F.hll_union_agg("drones").alias("drones"))
    reached = days.select("drones", F.posexplode(F.sequence(
        "day", F.date_add("day", max(periods.values()) - 1))).alias("age", "day"))
    merged = reached.join(days.select("day"), "day", "left_semi").groupBy("day").agg(*[
        F.hll_union_agg(F.when(F.col("age") < length, F.col("drones"))).alias(name) for name, length in periods.items()])
    return merged.select("day", *[F.hll_sketch_estimate(name).cast("double").alias(name) for name in periods])
