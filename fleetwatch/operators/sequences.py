"""Questions about the order of a drone's records: outages, and what it last reported before an event.

A window over all records of a drone would sort a hot drone in a single task.
So records are dealt in ranges of their order, and a drone's records may span
several ranges.  Each range is solved on its own, and only its borders, one or
two rows for each drone and range, are then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.fleet import failing
from fleetwatch.session import stored


def in_ranges(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with ``_range``, which rises with the order of a key's rows.

    Written to a work table, since another run would draw other borders.
    ``rows`` are read twice, first to find the borders.
    """
    dealt = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    return stored(dealt, "ranges").repartition(key, "_range")


def drone_outages(records: DataFrame) -> DataFrame:
    """One row per outage: an unbroken run of a drone's records with an empty battery, by event time, then offset.

    ``end_time`` is the time of the drone's next record, null if there is none.
    """
    # -0.0 and 0.0 are one drone.
    rows = records.select((F.col("drone_id") + F.lit(0.0)).alias("drone_id"), "time", "offset",
                          failing(F.col("battery")).alias("failing"))
    dealt = in_ranges(rows, "drone_id", "time", "offset")
    in_order = Window.partitionBy("drone_id", "_range").orderBy("time", "offset")
    changed = ~F.lag("failing").over(in_order).eqNullSafe(F.col("failing"))
    runs = dealt.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_order)).groupBy(
        "drone_id", "_range", "run", "failing").agg(F.min(F.struct("time", "offset")).alias("first"), F.count(F.lit(1)).alias("n"))
    by_run = Window.partitionBy("drone_id", "_range").orderBy("run")
    # Written because two plans read it; a drone without changes has one row in each range.
    runs = stored(runs.withColumn("end_time", F.lead("first.time").over(by_run)).withColumn(
        "opens", F.col("run") == 1).withColumn("closes", F.col("end_time").isNull()), "battery-runs")
    inner = runs.where("failing and not opens and not closes").select("drone_id", "first", "end_time", "n")
    return inner.union(_join_borders(runs.where("opens or closes"))).select(
        F.col("first.offset").alias("first_offset"), "drone_id", F.col("first.time").alias("start_time"), "end_time",
        F.col("n").alias("n_records"))


def _join_borders(runs: DataFrame) -> DataFrame:
    """Outages among the first and last runs of all ranges: those that meet at a border are one."""
    by_range = Window.partitionBy("drone_id").orderBy("_range", "run")
    before = F.lag(F.struct("failing", "closes")).over(by_range)
    goes_on = F.coalesce(F.col("failing") & F.col("opens") & before["failing"] & before["closes"], F.lit(False))
    joined = runs.withColumn("new", (~goes_on).cast("int")).withColumn(
        "end_time", F.coalesce("end_time", F.lead("first.time").over(by_range))).withColumn(
        "outage", F.sum("new").over(by_range))
    return joined.where("failing").groupBy("drone_id", "outage").agg(
        F.min("first").alias("first"), F.max_by("end_time", F.struct("_range", "run")).alias("end_time"),
        F.sum("n").alias("n")).select("drone_id", "first", "end_time", "n")


def latest_before(events: DataFrame, facts: DataFrame, key: str, time: str, tie: str, same_time: bool = False) -> DataFrame:
    """Each event with ``latest``, the last of its key's facts before it, as a struct; null if there is none.

    ``events`` and ``facts`` both have the columns ``key`` and ``time``.  Of facts
    of one time the greatest ``tie`` counts.  With ``same_time``, a fact of the
    event's own time counts as well.
    """
    def side(rows: DataFrame, place: int, event: Column, fact: Column) -> DataFrame:
        return rows.select(key, time, F.lit(place).alias("_side"), event.alias("_event"), fact.alias("_fact"))

    event, fact = F.struct(*events.columns), F.struct(*facts.columns)
    no_event = F.lit(None).cast(events.select(event.alias("s")).schema["s"].dataType)
    no_fact = F.lit(None).cast(facts.select(fact.alias("s")).schema["s"].dataType)
    both = side(events, 1 if same_time else 0, event, no_fact).union(side(facts, 0 if same_time else 1, no_event, fact))
    both = both.withColumn("_tie", F.col("_fact")[tie])
    dealt = in_ranges(both, key, time, "_side", "_tie")
    in_order = Window.partitionBy(key, "_range").orderBy(time, "_side", "_tie")
    near = dealt.withColumn("_near", F.last("_fact", ignorenulls=True).over(in_order)).where("_event is not null")
    # The last fact of each range, handed on to the ranges after it.
    ends = dealt.groupBy(key, "_range").agg(F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.struct(time, "_tie"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_far", F.last("_end", ignorenulls=True).over(earlier)).drop("_end")
    return near.join(ends, [key, "_range"]).select("_event.*", F.coalesce("_near", "_far").alias("latest"))


def status_at_violation(records: DataFrame) -> DataFrame:
    """Each violation with what its drone last reported at an earlier event time, however long ago."""
    drone = F.col("drone_id") + F.lit(0.0)
    violations = records.where("violation_code is not null").select("offset", drone.alias("drone_id"), "violation_code", "time")
    reports = records.select("offset", drone.alias("drone_id"), "time", "stat_message", "battery", "drone_latitude", "drone_longitude")
    found = latest_before(violations, reports, "drone_id", "time", "offset")
    names = {"offset": "offset", "time": "time", "stat_message": "stat_message", "battery": "battery",
             "drone_latitude": "latitude", "drone_longitude": "longitude"}
    return found.select("offset", "drone_id", "violation_code", "time",
                        *[F.col("latest")[field].alias(f"earlier_{name}") for field, name in names.items()])


def violations_during_outages(violations: DataFrame, outages: DataFrame) -> DataFrame:
    """The violations (line_id, drone_id, violation_code, time) that fall into one of ``drone_outages``.

    A drone's outages don't overlap, so only the last one that began can hold a violation.
    """
    outages = outages.withColumn("time", F.col("start_time"))
    rows = violations.where("violation_code is not null").select(
        "line_id", (F.col("drone_id") + F.lit(0.0)).alias("drone_id"), "violation_code", "time")
    found = latest_before(rows, outages, "drone_id", "time", "first_offset", same_time=True)
    return found.where(F.col("latest").isNotNull() & (F.col("latest.end_time").isNull() | (F.col("time") < F.col("latest.end_time")))).select(
        "line_id", "drone_id", "violation_code", "time", F.col("latest.first_offset").alias("outage_offset"),
        F.col("latest.start_time").alias("outage_start"), F.col("latest.end_time").alias("outage_end"))
