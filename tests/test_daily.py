"""Stored daily summaries against answers from all records."""

from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

from oracles import records, valid
from pyspark.sql import functions as F

from fleetwatch.operators import daily, fleet
from fleetwatch.plans import telemetry
from fleetwatch.session import work_path


def test_nightly_report_equals_the_questions_over_all_records(spark, sf001):
    capture = telemetry.capture(spark, sf001)
    out = work_path(spark, "nightly-test")
    day = F.to_date("published_at")
    parts = [capture.where(day < "2026-03-20"), capture.where(day == "2026-03-19"), capture.where(day >= "2026-03-20")]
    for part in parts:
        daily.add_days(part, f"{out}/totals", f"{out}/report")
    rows = {r.report_date: r for r in daily.read_nightly_report(spark, f"{out}/report").collect()}
    published = defaultdict(int)
    for row, (reason, _) in records(sf001).values():
        published[row["published_at"].date()] += reason is None
    assert {d: r.n_new for d, r in rows.items()} == {d: n for d, n in published.items() if n}
    for d in (date(2026, 3, 10), date(2026, 3, 19), max(rows)):
        until = telemetry.msg.telemetry_rows(capture.where(day <= F.lit(d))).cache()
        code, side, band = (f(until).first()[0] for f in (
            fleet.most_common_violation, fleet.top_hemisphere, fleet.top_failure_temperature))
        share = fleet.low_battery_share(until).first()
        r = rows[d]
        assert (r.n_records, r.n_violations) == (share.n_records, fleet.select_violations(until).count())
        assert (r.top_violation_code, r.top_hemisphere, r.top_failure_band, r.low_battery_pct) == (code, side, band, share.pct)
        until.unpersist()


def test_fleet_sizes(spark, sf001):
    drones = defaultdict(set)
    for f in valid(sf001).values():
        drones[datetime.fromtimestamp(f["time"] // 1, UTC).date()].add(f["drone_id"])
    found = telemetry.fleet_size_by_period(spark, sf001).collect()
    assert {r.day for r in found} == set(drones)
    for r in found:
        for length, estimate in ((1, r.n_day), (7, r.n_7_days), (28, r.n_28_days)):
            exact = len(set().union(*(drones.get(r.day - timedelta(days=i), set()) for i in range(length))))
            assert abs(estimate - exact) <= 0.05 * exact
