"""Number text, the ';' archive record in both directions, and the report keys."""

import math
import random
import struct
from pyspark.sql import functions as F

import oracles
from fleetwatch.plans import delimited, telemetry

SPECIAL = [0.0, -0.0, 0.15, 0.25, 0.35, 0.05, 12.45, 2.5, -2.5, 0.0000005, -3.5e-7, 1772409811.0, 1772409811.5,
           43.139297, -136.99252, 1e-30, 4499999999.9999995, 123.4564999999, 0.04]


def test_to_delimited_matches_python(spark, odd):
    got = {r.offset: r.record for r in telemetry.to_delimited(spark, odd).collect()}
    records = oracles.records(odd)
    assert set(got) == set(records)
    for offset, (_, (reason, f)) in records.items():
        if reason is not None:
            assert got[offset] == ""
            continue
        parts = [oracles.fixed(f["drone_id"], 6), oracles.fixed(f["drone_latitude"], 6),
                 oracles.fixed(f["drone_longitude"], 6), oracles.fixed(f["time"], 6), oracles.fixed(f["battery"], 1),
                 oracles.fixed(f["temperature"], 6)]
        parts += ["None" if f[k] is None else oracles.fixed(f[k], 6) for k in ("violation_code", "image")]
        assert got[offset] == ";".join(parts)


def test_from_delimited_matches_python(spark, odd):
    got = {r.line_id: r for r in delimited.from_delimited(spark, odd).collect()}
    for row in oracles.table(odd, "delimited_records"):
        parts = row["value"].split(";")
        for i, name in enumerate(oracles.FIELDS[:1] + ["drone_latitude", "drone_longitude", "time", "battery",
                                                       "temperature", "violation_code", "image"]):
            want = oracles.plain_number(parts[i]) if i < len(parts) else None
            assert got[row["line_id"]][name] == want, (row["value"], name)


def test_fleet_report_from_delimited(spark, sf001):
    lines = oracles.table(sf001, "delimited_records")
    recs = []
    for row in lines:
        parts = row["value"].split(";")
        vals = [oracles.plain_number(parts[i]) if i < len(parts) else None for i in range(8)]
        if all(v is not None for v in vals[:6]):
            recs.append(vals)
    report = {(r.question, r.metric, r.key): r.value
              for r in delimited.fleet_report_from_delimited(spark, sf001).collect()}
    assert report[(4, "n_records", None)] == len(recs)
    failing = sum(abs(v[4]) < 0.05 for v in recs)
    assert report[(4, "n_low_battery", None)] == failing
    backfilled = delimited.backfill_delimited_archive(spark, sf001)
    assert backfilled.count() == len(recs)


def test_drone_labels(spark, odd):
    ids = {f["drone_id"] + 0.0 for f in oracles.valid(odd).values()}
    got = {r.drone_id: r.label for r in telemetry.drone_label(spark, odd).collect()}
    assert got == {d: "id:" + oracles.fixed(d, 6) for d in ids}


def test_backfill_is_rerunnable(spark, odd):
    from fleetwatch.session import work_path
    lines = delimited.delimited_lines(spark, odd)
    root = work_path(spark, "backfill-test")
    first_half = lines.where(F.col("line_id") % 2 == 0)
    delimited.backfill(first_half, f"{root}/t", f"{root}/r")
    delimited.backfill(lines, f"{root}/t", f"{root}/r")
    delimited.backfill(lines, f"{root}/t", f"{root}/r")
    typed = spark.read.parquet(f"{root}/t")
    rejected = spark.read.parquet(f"{root}/r")
    assert typed.count() == typed.select("line_id").distinct().count()
    assert typed.count() + rejected.count() == lines.count()
    assert typed.count() == delimited.delimited_telemetry(lines).count()
