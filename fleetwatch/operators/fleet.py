"""The fleet questions and per-message selections over telemetry records.

Every function takes *records*: one row per telemetry record with the typed
message fields, as the telemetry archive holds them (``scan_telemetry``) or
as ``valid_records`` derives them from a capture.  Records are counted, not
drones, unless a name says otherwise.

Grouped counts are sums of 0/1 flags, so Spark aggregates partially on every
task before the shuffle: a drone that sends a large share of all messages
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.fleet import (
    ALERT_CODE, COLD_BELOW, HOT_ABOVE, drone_label, failing, hemisphere, temperature_band)


def _pct(n, total):
    return F.try_divide(F.lit(100.0) * n.cast("double"), total.cast("double"))


def _two_rows(counts: DataFrame, label: str, names: tuple[str, str], extra: dict | None = None) -> DataFrame:
    """Unpivot a one-row aggregate of two counts into two labelled rows."""
    extra = extra or {}
    rows = [F.struct(F.lit(name).alias(label), F.col(name).cast("long").alias("n"),
                     *[expr(name).alias(k) for k, expr in extra.items()]) for name in names]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def select_alerts(records: DataFrame, code: float = ALERT_CODE) -> DataFrame:
    """Records whose violation code equals ``code`` numerically (4 and 4.0 alike)."""
    return records.where(F.col("violation_code") == F.lit(float(code)))


def select_violations(records: DataFrame) -> DataFrame:
    """Records that report any violation code, code 0 included."""
    return records.where(F.col("violation_code").isNotNull())


def flag_failures(records: DataFrame) -> DataFrame:
    """Each record's battery and whether it reports a failing drone (battery exactly 0)."""
    return records.select("offset", "battery", failing(F.col("battery")).alias("failing"))


def classify_hemisphere(records: DataFrame) -> DataFrame:
    """Each record's latitude and hemisphere: 'north' above 0, 'south' below, NULL on the equator."""
    return records.select("offset", "drone_latitude", hemisphere(F.col("drone_latitude")).alias("hemisphere"))


def classify_temperature(records: DataFrame, cold_below: float = COLD_BELOW,
                         hot_above: float = HOT_ABOVE) -> DataFrame:
    """Each record's temperature and band: 'cold' below ``cold_below``, 'hot' above ``hot_above``."""
    return records.select("offset", "temperature",
                          temperature_band(F.col("temperature"), cold_below, hot_above).alias("band"))


def violation_counts(records: DataFrame) -> DataFrame:
    """Question 1: records per violation code."""
    return select_violations(records).groupBy("violation_code").agg(F.count(F.lit(1)).alias("n"))


def violation_shares(records: DataFrame) -> DataFrame:
    """Question 1's proportion: each code's count and percentage of all violations.

    The total comes from a window over the (small) per-code result, so the
    records are scanned once.
    """
    counts = violation_counts(records)
    total = F.sum("n").over(Window.partitionBy())  # over the per-code rows: one row per distinct code
    return counts.select("violation_code", "n", _pct(F.col("n"), total).alias("pct"))


def violations_by_hemisphere(records: DataFrame) -> DataFrame:
    """Question 2: violations north and south, each as a share of all violations (equator included)."""
    lat = F.col("drone_latitude")
    counts = select_violations(records).agg(
        F.count_if(lat > 0).alias("north"), F.count_if(lat < 0).alias("south"), F.count(F.lit(1)).alias("total"))
    return _two_rows(counts, "hemisphere", ("north", "south"),
                     {"pct": lambda name: _pct(F.col(name), F.col("total"))})


def top_hemisphere(records: DataFrame) -> DataFrame:
    """Question 2's answer: the hemisphere with more violations; north wins a tie."""
    return _top(violations_by_hemisphere(records).select("hemisphere", "n"), "hemisphere", ("north", "south"))


def failures_by_temperature(records: DataFrame, cold_below: float = COLD_BELOW,
                            hot_above: float = HOT_ABOVE) -> DataFrame:
    """Question 3: failing records in cold and in hot weather; always two rows."""
    band = temperature_band(F.col("temperature"), cold_below, hot_above)
    fail = failing(F.col("battery"))
    counts = records.agg(F.count_if(fail & (band == "cold")).alias("cold"),
                         F.count_if(fail & (band == "hot")).alias("hot"))
    return _two_rows(counts, "band", ("cold", "hot"))


def top_failure_temperature(records: DataFrame) -> DataFrame:
    """Question 3's answer: the band with more failures; cold wins a tie."""
    return _top(failures_by_temperature(records), "band", ("cold", "hot"))


def _top(two_rows: DataFrame, label: str, order: tuple[str, str]) -> DataFrame:
    rank = F.when(F.col(label) == F.lit(order[0]), F.lit(0)).otherwise(F.lit(1))
    return two_rows.orderBy(F.desc("n"), rank).limit(1).select(label, "n")


def most_common_violation(records: DataFrame) -> DataFrame:
    """Question 1's answer: the code with the most records; the lowest code wins a tie."""
    return violation_counts(records).orderBy(F.desc("n"), F.asc("violation_code")).limit(1)


def low_battery_count(records: DataFrame) -> DataFrame:
    """Question 4's numerator: records whose battery reads 0; exactly one row."""
    return records.agg(F.count_if(failing(F.col("battery"))).cast("long").alias("n_low_battery"))


def low_battery_share(records: DataFrame) -> DataFrame:
    """Question 4: percentage of all records that report an empty battery."""
    agg = records.agg(F.count_if(failing(F.col("battery"))).cast("long").alias("n_low_battery"),
                      F.count(F.lit(1)).alias("n_records"))
    return agg.select("n_low_battery", "n_records", _pct(F.col("n_low_battery"), F.col("n_records")).alias("pct"))


def failures_per_drone(records: DataFrame) -> DataFrame:
    """Question 5: failing records per drone, drones that never failed listed with 0."""
    return records.groupBy("drone_id").agg(
        F.count_if(failing(F.col("battery"))).cast("long").alias("n_failures"))


def drone_labels(records: DataFrame) -> DataFrame:
    """One display label per distinct drone id."""
    return records.select("drone_id").distinct().select("drone_id", drone_label(F.col("drone_id")).alias("label"))


def alerts_per_drone(records: DataFrame, code: float = ALERT_CODE) -> DataFrame:
    """Urgent alerts per drone with the event times of its first and last alert."""
    return select_alerts(records, code).groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("n_alerts"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def event_day(time_col) -> F.Column:
    """UTC calendar date of an event time given in (possibly fractional) epoch seconds.

    Whole seconds are floored first and divided in integer arithmetic, so a
    time just before midnight never rounds into the next day.
    """
    seconds = F.floor(time_col)
    days = (seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)
    return F.date_from_unix_date(days.try_cast("int"))


def daily_violation_counts(records: DataFrame) -> DataFrame:
    """Violations per event day and code; a late-published message counts on the day it happened."""
    return (select_violations(records)
            .groupBy(event_day(F.col("time")).alias("day"), "violation_code")
            .agg(F.count(F.lit(1)).alias("n")))


def low_battery_drone_share(records: DataFrame) -> DataFrame:
    """Question 4 as worded: the share of drones that ever reported an empty battery.

    Two-level aggregation: first one row per drone (partial on every task),
    then a global count of drones and failing drones.
    """
    per_drone = records.groupBy("drone_id").agg(F.max(failing(F.col("battery")).cast("int")).alias("failed"))
    agg = per_drone.agg(F.count(F.lit(1)).alias("n_drones"), F.sum("failed").cast("long").alias("n_failing_drones"))
    agg = agg.select("n_drones", F.coalesce(F.col("n_failing_drones"), F.lit(0).cast("long")).alias("n_failing_drones"))
    return agg.select("n_drones", "n_failing_drones", _pct(F.col("n_failing_drones"), F.col("n_drones")).alias("pct"))


def approx_low_battery_drone_share(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated share of drones that ever failed, in one pass with no shuffle of drone ids.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged across
    tasks, so the cost does not grow with the number of drones.  ``rsd`` is
    the relative standard deviation of each estimate; 0.01 keeps the error
    well inside 5%.
    """
    drone = F.col("drone_id") + F.lit(0.0)  # -0.0 and 0.0 are one drone
    agg = records.agg(
        F.approx_count_distinct(drone, rsd).cast("double").alias("n_drones"),
        F.approx_count_distinct(F.when(failing(F.col("battery")), drone), rsd).cast("double").alias("n_failing"))
    n_failing = F.least(F.col("n_failing"), F.col("n_drones"))
    pct = F.when(F.col("n_drones") > 0, F.least(F.lit(100.0), F.lit(100.0) * n_failing / F.col("n_drones")))
    return agg.select("n_drones", n_failing.alias("n_failing_drones"), pct.alias("pct"))


def latest_status(records: DataFrame) -> DataFrame:
    """Latest reported status per drone: greatest event time, then greatest offset.

    ``max_by`` over a (time, offset) struct is a partial aggregate, so the
    shuffle carries one row per drone per task.
    """
    order = F.struct(F.col("time"), F.col("offset"))
    status = F.struct("offset", "time", "battery", "temperature", "drone_latitude", "drone_longitude",
                      "violation_code")
    latest = records.groupBy("drone_id").agg(F.max_by(status, order).alias("s"))
    return latest.select("drone_id", "s.offset", "s.time", "s.battery", "s.temperature", "s.drone_latitude",
                         "s.drone_longitude", "s.violation_code")


def publish_lag_per_drone(records: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per drone: records, records published more than ``late_after`` seconds after their event time,
    and the largest publish lag in seconds.

    Late records are the ones the daily counts move back to their event day;
    a drone with many of them buffers messages or has a drifting clock.
    ``records`` need ``published_at`` besides the message fields.
    """
    lag = F.unix_micros(F.col("published_at")) / F.lit(1_000_000.0) - F.col("time")
    return records.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(lag > F.lit(float(late_after))).cast("long").alias("n_late"),
        F.max(lag).alias("max_lag"))
