"""The fleet report: all five answers as one long table (question, metric, key, value).

The records are read once.  A single partial-then-final aggregation reduces
them to a summary with one row per (drone, violation code) holding every
count the questions need; the summary is checkpointed to the shared
checkpoint folder, and each answer is derived from that small table.  The
summary grows with the number of drones and codes, not with the number of
messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.fleet import COLD_BELOW, HOT_ABOVE, drone_label, failing, temperature_band
from fleetwatch.functions.numbers import plain_decimal_text
from fleetwatch.session import checkpoint_root

def fleet_summary(records: DataFrame, fail: Column | None = None, cold_below: float = COLD_BELOW,
                  hot_above: float = HOT_ABOVE) -> DataFrame:
    """Counts per (drone_id, violation_code): records, failures, cold and hot failures, north and south."""
    fail = failing(F.col("battery")) if fail is None else fail
    band = temperature_band(F.col("temperature"), cold_below, hot_above)
    lat = F.col("drone_latitude")
    return records.groupBy("drone_id", "violation_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fail).alias("n_fail"),
        F.count_if(fail & (band == "cold")).alias("n_cold"),
        F.count_if(fail & (band == "hot")).alias("n_hot"),
        F.count_if(lat > 0).alias("n_north"),
        F.count_if(lat < 0).alias("n_south"),
    )


def _row(question: int, metric: Column | str, key: Column, value: Column) -> Column:
    metric_col = F.lit(metric) if isinstance(metric, str) else metric
    return F.struct(F.lit(question).alias("question"), metric_col.alias("metric"),
                    key.cast("string").alias("key"), value.cast("double").alias("value"))


def _rows(df: DataFrame, *rows: Column) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(F.lit(100.0) * n.cast("double"), total.cast("double"))


def report_from_summary(summary: DataFrame) -> DataFrame:
    """The long report table from a ``fleet_summary``."""
    code_rows = (summary.where(F.col("violation_code").isNotNull())
                 .groupBy("violation_code").agg(F.sum("n").alias("n")))
    every_code = Window.partitionBy()  # over the per-code rows only: one row per distinct code
    by_code = code_rows.select(
        "violation_code", "n", _pct(F.col("n"), F.sum("n").over(every_code)).alias("pct"),
        F.row_number().over(every_code.orderBy(F.desc("n"), F.asc("violation_code"))).alias("rank"))
    code_key = plain_decimal_text(F.col("violation_code"))
    q1 = _rows(by_code, _row(1, "n", code_key, F.col("n")), _row(1, "pct", code_key, F.col("pct")))
    q1_top = _rows(by_code.where(F.col("rank") == 1), _row(1, "top", code_key, F.col("n")))

    totals = summary.agg(
        F.sum(F.when(F.col("violation_code").isNotNull(), F.col("n_north"))).alias("north"),
        F.sum(F.when(F.col("violation_code").isNotNull(), F.col("n_south"))).alias("south"),
        F.sum(F.when(F.col("violation_code").isNotNull(), F.col("n"))).alias("violations"),
        F.sum("n_cold").alias("cold"), F.sum("n_hot").alias("hot"),
        F.sum("n_fail").alias("n_low_battery"), F.sum("n").alias("n_records"))
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ("north", "south", "violations", "cold", "hot", "n_low_battery", "n_records")}
    top_hemi = F.when(z["south"] > z["north"], F.lit("south")).otherwise(F.lit("north"))
    top_band = F.when(z["hot"] > z["cold"], F.lit("hot")).otherwise(F.lit("cold"))
    null_key = F.lit(None).cast("string")
    q234 = _rows(
        totals,
        _row(2, "n", F.lit("north"), z["north"]), _row(2, "pct", F.lit("north"), _pct(z["north"], z["violations"])),
        _row(2, "n", F.lit("south"), z["south"]), _row(2, "pct", F.lit("south"), _pct(z["south"], z["violations"])),
        _row(2, "top", top_hemi, F.greatest(z["north"], z["south"])),
        _row(3, "n", F.lit("cold"), z["cold"]), _row(3, "n", F.lit("hot"), z["hot"]),
        _row(3, "top", top_band, F.greatest(z["cold"], z["hot"])),
        _row(4, "n_low_battery", null_key, z["n_low_battery"]), _row(4, "n_records", null_key, z["n_records"]),
        _row(4, "pct", null_key, _pct(z["n_low_battery"], z["n_records"])),
    )
    per_drone = summary.groupBy("drone_id").agg(F.sum("n_fail").alias("n_failures"))
    q5 = _rows(per_drone, _row(5, "n_failures", drone_label(F.col("drone_id")), F.col("n_failures")))
    return q1.unionByName(q1_top).unionByName(q234).unionByName(q5)


def fleet_report(records: DataFrame, fail: Column | None = None) -> DataFrame:
    """All five answers over ``records``; the summary is checkpointed so the records are read once."""
    checkpoint_root(records.sparkSession)
    summary = fleet_summary(records, fail).checkpoint(eager=True)
    return report_from_summary(summary)
