"""The fleet questions: a hand-worked scenario, empty input, and the full tables against Python."""

import collections
import json
import math

import pytest
from pyspark.sql import functions as F

import oracles
from fleetwatch.functions.messages import decode_messages
from fleetwatch.operators import fleet
from fleetwatch.operators.messages import valid_records
from fleetwatch.operators.report import fleet_report
from fleetwatch.plans import telemetry

# Made-up records, each for the rule beside it.
SCENARIO = [
    ("drone 21 fails on the equator: no hemisphere, a violation with code 0", 21, 0.0, 0.0, 15.0, 0),
    ("just above empty is no failure", 21, 52.5, 0.04, 9.9, 6),
    ("exactly 10 degrees is not cold", 22, -1.5, 0.0, 10.0, 6),
    ("just below 10 degrees is cold", 22, -1.5, 0.0, 9.99, None),
    ("exactly 20 degrees is not hot", 22, 48.0, 0.0, 20.0, 4),
    ("just above 20 degrees is hot", 23, 48.0, 0.0, 20.01, 4),
    ("south ties with north", 24, -33.0, 55.0, 31.0, 5),
    ("a drone that never fails is listed", 24, -33.0, 54.0, 31.0, 5),
]
BROKEN = ["[]", '{"drone_id": 21', '{"drone_id": "21"}']


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def scenario(spark):
    names = "drone_id", "drone_latitude", "battery", "temperature", "violation_code"
    payloads = [json.dumps(dict(zip(names, row), stat_message=2, drone_longitude=8.25, time=1773000000 + i))
                for i, (_, *row) in enumerate(SCENARIO)]
    rows = [(i, None, value) for i, value in enumerate(payloads + BROKEN)]
    return valid_records(spark.createDataFrame(rows, "offset long, key string, value string"))


def test_rules_at_their_limits(scenario):
    assert scenario.count() == len(SCENARIO)
    assert _rows(fleet.violation_counts(scenario), "violation_code", "n") == [(0.0, 1), (4.0, 2), (5.0, 2), (6.0, 2)]
    assert _rows(fleet.most_common_violation(scenario), "violation_code", "n") == [(4.0, 2)]  # ties go to the lowest code
    assert _rows(fleet.violations_by_hemisphere(scenario), "hemisphere", "n") == [("north", 3), ("south", 3)]
    assert _rows(fleet.top_hemisphere(scenario), "hemisphere", "n") == [("north", 3)]
    assert _rows(fleet.failures_by_temperature(scenario), "band", "n") == [("cold", 1), ("hot", 1)]
    assert _rows(fleet.top_failure_temperature(scenario), "band", "n") == [("cold", 1)]
    assert _rows(fleet.low_battery_share(scenario), "n_low_battery", "n_records", "pct") == [(5, 8, 62.5)]
    assert _rows(fleet.failures_per_drone(scenario), "drone_id", "n_failures") == [
        (21.0, 1), (22.0, 3), (23.0, 1), (24.0, 0)]
    assert _rows(fleet.select_alerts(scenario), "offset") == [(4,), (5,)]


def test_partitions_may_share_offsets(spark):
    body = dict(drone_id=3, stat_message=0, drone_latitude=1, drone_longitude=1, time=1, battery=1, temperature=1)
    rows = [(7, part, json.dumps(body | {"battery": part})) for part in (0, 1, 1)]
    capture = spark.createDataFrame(rows, "offset long, partition int, value string").selectExpr(
        "*", "CAST(NULL AS STRING) AS key")
    assert _rows(valid_records(capture), "offset", "battery") == [(7, 0.0), (7, 1.0)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], "offset long, " + ", ".join(f"{f} double" for f in oracles.FIELDS))
    assert fleet.violation_counts(empty).count() == 0
    assert fleet.most_common_violation(empty).count() == 0
    assert fleet.failures_per_drone(empty).count() == 0
    assert _rows(fleet.violations_by_hemisphere(empty), "hemisphere", "n", "pct") == [
        ("north", 0, None), ("south", 0, None)]
    assert _rows(fleet.failures_by_temperature(empty), "band", "n") == [("cold", 0), ("hot", 0)]
    assert _rows(fleet.top_hemisphere(empty), "hemisphere", "n") == [("north", 0)]
    assert _rows(fleet.top_failure_temperature(empty), "band", "n") == [("cold", 0)]
    assert _rows(fleet.low_battery_share(empty), "n_low_battery", "n_records", "pct") == [(0, 0, None)]
    assert _rows(fleet.low_battery_drone_share(empty), "n_drones", "n_failing_drones", "pct") == [(0, 0, None)]
    report = fleet_report(empty).collect()
    assert not [r for r in report if r.question in (1, 5)]
    assert {(r.question, r.metric, r.key) for r in report if r.value is None} == {
        (2, "pct", "north"), (2, "pct", "south"), (4, "pct", None)}


def test_boundaries(spark):
    rows = [(0, 1.0, 0.0, 10.0, -0.0, 0.0), (1, 1.0, 5.0, 20.0, 0.04, None), (2, 1.0, -1.0, 9.99, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "offset long, drone_id double, drone_latitude double, temperature double, "
                                     "battery double, violation_code double")
    hemi = {r.offset: r.hemisphere for r in fleet.classify_hemisphere(df).collect()}
    band = {r.offset: r.band for r in fleet.classify_temperature(df).collect()}
    fail = {r.offset: r.failing for r in fleet.flag_failures(df).collect()}
    assert hemi == {0: None, 1: "north", 2: "south"}
    assert band == {0: None, 1: None, 2: "cold"}
    assert fail == {0: True, 1: False, 2: True}
    assert _rows(fleet.violations_by_hemisphere(df), "hemisphere", "n", "pct") == [
        ("north", 0, 0.0), ("south", 1, 50.0)]


def _expected(folder):
    valid = oracles.valid(folder)
    codes = collections.Counter(f["violation_code"] for f in valid.values() if f["violation_code"] is not None)
    per_drone = collections.Counter()
    for f in valid.values():
        per_drone[f["drone_id"]] += f["battery"] == 0
    return valid, codes, per_drone


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    valid, codes, per_drone = _expected(path)
    assert dict(_rows(telemetry.violation_counts(spark, path), "violation_code", "n")) == dict(codes)
    assert dict(_rows(telemetry.failures_per_drone(spark, path), "drone_id", "n_failures")) == dict(per_drone)
    n_fail = sum(f["battery"] == 0 for f in valid.values())
    assert telemetry.low_battery_count(spark, path).first().n_low_battery == n_fail
    cold = sum(f["battery"] == 0 and f["temperature"] < 10 for f in valid.values())
    hot = sum(f["battery"] == 0 and f["temperature"] > 20 for f in valid.values())
    assert dict(_rows(telemetry.failures_by_temperature(spark, path), "band", "n")) == {"cold": cold, "hot": hot}
    viol = [f for f in valid.values() if f["violation_code"] is not None]
    north = sum(f["drone_latitude"] > 0 for f in viol)
    south = sum(f["drone_latitude"] < 0 for f in viol)
    got = {r.hemisphere: (r.n, r.pct) for r in telemetry.violations_by_hemisphere(spark, path).collect()}
    assert got["north"][0] == north and got["south"][0] == south
    assert math.isclose(got["north"][1], 100 * north / len(viol))
    top = max(codes.items(), key=lambda kv: (kv[1], -kv[0]))
    assert _rows(telemetry.most_common_violation(spark, path), "violation_code", "n") == [top]


def test_report_matches_questions(spark, sf001):
    report = {(r.question, r.metric, r.key): r.value for r in telemetry.fleet_report(spark, sf001).collect()}
    shares = telemetry.violation_shares(spark, sf001).collect()
    for r in shares:
        key = str(int(r.violation_code)) if r.violation_code.is_integer() else repr(r.violation_code)
        assert report[(1, "n", key)] == r.n
        assert math.isclose(report[(1, "pct", key)], r.pct)
    assert math.isclose(sum(r.pct for r in shares), 100.0)
    top = telemetry.most_common_violation(spark, sf001).first()
    assert report[(1, "top", str(int(top.violation_code)))] == top.n
    share = telemetry.low_battery_share(spark, sf001).first()
    assert report[(4, "n_low_battery", None)] == share.n_low_battery
    assert report[(4, "n_records", None)] == share.n_records
    labels = dict(_rows(telemetry.drone_label(spark, sf001), "drone_id", "label"))
    for r in telemetry.failures_per_drone(spark, sf001).collect():
        assert report[(5, "n_failures", labels[r.drone_id])] == r.n_failures


def test_drone_share_exact_and_approximate(spark, odd):
    valid = oracles.valid(odd)
    drones = {f["drone_id"] + 0.0 for f in valid.values()}
    failing = {f["drone_id"] + 0.0 for f in valid.values() if f["battery"] == 0}
    exact = telemetry.low_battery_drone_share(spark, odd).first()
    assert (exact.n_drones, exact.n_failing_drones) == (len(drones), len(failing))
    approx = telemetry.approx_low_battery_drone_share(spark, odd).first()
    for got, want in ((approx.n_drones, exact.n_drones), (approx.n_failing_drones, exact.n_failing_drones),
                      (approx.pct, exact.pct)):
        assert abs(got - want) <= 0.05 * want


def test_daily_counts_use_event_time(spark, sf001):
    import datetime
    valid = oracles.valid(sf001)
    expected = collections.Counter(
        (datetime.datetime.fromtimestamp(math.floor(f["time"]), datetime.timezone.utc).date(), f["violation_code"])
        for f in valid.values() if f["violation_code"] is not None)
    got = {(r.day, r.violation_code): r.n for r in telemetry.daily_violation_counts(spark, sf001).collect()}
    assert got == dict(expected)


def test_latest_status_prefers_event_time(spark):
    rows = [(1, 7.0, 100.0, 50.0), (2, 7.0, 90.0, 40.0), (3, 7.0, 100.0, 30.0), (4, 8.0, 5.0, 1.0)]
    df = spark.createDataFrame(rows, "offset long, drone_id double, time double, battery double").select(
        "*", F.lit(1.0).alias("temperature"), F.lit(1.0).alias("drone_latitude"),
        F.lit(1.0).alias("drone_longitude"), F.lit(None).cast("double").alias("violation_code"))
    got = {r.drone_id: (r.offset, r.battery) for r in fleet.latest_status(df).collect()}
    assert got == {7.0: (3, 30.0), 8.0: (4, 1.0)}


def test_alerts_per_drone(spark, odd):
    valid = oracles.valid(odd)
    alerts = collections.defaultdict(list)
    for f in valid.values():
        if f["violation_code"] == 4:
            alerts[f["drone_id"] + 0.0].append(f["time"])
    got = {r.drone_id: (r.n_alerts, r.first_time, r.last_time) for r in telemetry.alerts_per_drone(spark, odd).collect()}
    assert got == {d: (len(t), min(t), max(t)) for d, t in alerts.items()}


def test_decoded_codes_compare_as_numbers(spark):
    rows = [(1, '{"drone_id":1,"stat_message":0,"drone_latitude":1,"drone_longitude":1,"time":1,"battery":1,'
                '"temperature":1,"violation_code":4}'),
            (2, '{"drone_id":1.0,"stat_message":0,"drone_latitude":1,"drone_longitude":1,"time":1,"battery":1,'
                '"temperature":1,"violation_code":4.0}')]
    recs = valid_records(spark.createDataFrame(rows, "offset long, value string"))
    assert _rows(fleet.violation_counts(recs), "violation_code", "n") == [(4.0, 2)]
    assert fleet.failures_per_drone(recs).count() == 1
    assert decode_messages(spark.createDataFrame(rows, "offset long, value string")).where(
        F.col("reason").isNull()).count() == 2


def test_publish_lag_per_drone(spark, odd):
    rows = {}
    for row in oracles.table(odd, "drone_messages"):
        rows.setdefault(row["offset"], row)
    expected = {}
    for offset, row in rows.items():
        reason, f = oracles.decode(row["value"])
        if reason is not None:
            continue
        published = row["published_at"].timestamp()
        lag = published - f["time"]
        n, late, top = expected.get(f["drone_id"] + 0.0, (0, 0, None))
        expected[f["drone_id"] + 0.0] = (n + 1, late + (lag > 3600), lag if top is None else max(top, lag))
    got = {r.drone_id: (r.n_records, r.n_late, r.max_lag) for r in telemetry.publish_lag_per_drone(spark, odd).collect()}
    assert set(got) == set(expected)
    for d, (n, late, top) in expected.items():
        assert got[d][:2] == (n, late)
        assert math.isclose(got[d][2], top, abs_tol=1e-5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invariants(spark, request, folder):
    path = request.getfixturevalue(folder)
    per_drone = telemetry.failures_per_drone(spark, path).agg(F.sum("n_failures")).first()[0] or 0
    assert per_drone == telemetry.low_battery_count(spark, path).first().n_low_battery
    per_code = telemetry.violation_counts(spark, path).agg(F.sum("n")).first()[0] or 0
    assert per_code == telemetry.select_violations(spark, path).count()
    shares = telemetry.violation_shares(spark, path).agg(F.sum("pct")).first()[0]
    assert math.isclose(shares, 100.0)
