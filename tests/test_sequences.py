"""Outages, earlier reports and hotspots against plain versions, also with one drone that sends a third of all records."""

import random
from collections import Counter

import pytest
from oracles import valid

from fleetwatch.operators import hotspots, sequences
from fleetwatch.plans import delimited, telemetry

COLUMNS = ["offset", "drone_id", "time", "battery", "violation_code", "stat_message", "drone_latitude", "drone_longitude"]


@pytest.fixture(scope="module")
def messages():
    """Made-up records: drone 1 sends a third of them, many at the same time."""
    rng = random.Random(8)
    rows = {}
    for offset in range(6_000):
        rows[offset] = {"drone_id": 1.0 if offset % 3 == 0 else rng.choice([-0.0, 0.0, 2.5, *map(float, range(3, 90))]),
                        "time": float(rng.randrange(1_500)), "battery": rng.choice([0.0, -0.0, 0.04, 80.0]),
                        "violation_code": rng.choice([None, 0.0, 4.0]), "stat_message": 1.0,
                        "drone_latitude": rng.uniform(-1, 1), "drone_longitude": rng.choice([-180.0, 179.999, 180.0, 5.0, 181.0])}
    for offset in range(6_000, 8_000):  # a drone that never has charge
        rows[offset] = rows[0] | {"drone_id": 500.0, "time": float(offset), "battery": 0.0}
    return rows


def frame(spark, rows):
    data = [(offset, *[fields[c] for c in COLUMNS[1:]]) for offset, fields in rows.items()]
    return spark.createDataFrame(data, "offset long, " + ", ".join(f"{c} double" for c in COLUMNS[1:])).repartition(8)


def by_drone(rows):
    drones = {}
    for offset, f in rows.items():
        drones.setdefault(f["drone_id"], []).append((f["time"], offset, f))
    return {drone: sorted(seen, key=lambda r: r[:2]) for drone, seen in drones.items()}


def plain_outages(rows):
    found = set()
    for drone, seen in by_drone(rows).items():
        run = []
        for time, offset, f in [*seen, (None, None, None)]:
            if f is not None and f["battery"] == 0:
                run.append((time, offset))
            elif run:
                found.add((run[0][1], drone, run[0][0], time, len(run)))
                run = []
    return found


def plain_status(rows):
    found = {}
    for seen in by_drone(rows).values():
        earlier, same = None, []
        for time, offset, f in seen:
            if same and same[-1][0] < time:
                earlier, same = same[-1], []
            same.append((time, offset, f))
            if f["violation_code"] is not None:
                found[offset] = None if earlier is None else earlier[1]
    return found


def plain_hotspots(rows):
    cells = {}
    for f in rows.values():
        lat, lon = f["drone_latitude"], f["drone_longitude"]
        if f["violation_code"] is not None and -90 <= lat <= 90 and -180 <= lon <= 180:
            cells.setdefault((int(lat * 100.0 // 1), int(lon * 100.0 // 1)), Counter())[f["violation_code"]] += 1
    left = {cell for cell, codes in cells.items() if codes.total() >= 3}
    found = set()
    while left:
        ahead, spot = [left.pop()], []
        while ahead:
            a, b = ahead.pop()
            spot.append((a, b))
            near = {(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            ahead += near
        codes = sum((cells[c] for c in spot), Counter())
        found.add((*min(spot), len(spot), codes.total(), min(codes, key=lambda c: (-codes[c], c))))
    return found


def test_outages(spark, messages, sf001, odd):
    found = sequences.drone_outages(frame(spark, messages)).collect()
    assert len(found) == len({r.first_offset for r in found})
    assert {tuple(r) for r in found} == plain_outages(messages)
    for folder in (sf001, odd):
        assert {tuple(r) for r in telemetry.drone_outages(spark, folder).collect()} == plain_outages(valid(folder))


def test_status_at_violation(spark, messages, odd):
    found = sequences.status_at_violation(frame(spark, messages)).collect()
    assert {r.offset: r.earlier_offset for r in found} == plain_status(messages)
    assert len(found) == sum(f["violation_code"] is not None for f in messages.values())
    for r in found:
        earlier = messages.get(r.earlier_offset)
        assert (r.earlier_time, r.earlier_latitude) == ((earlier["time"], earlier["drone_latitude"]) if earlier else (None, None))
    assert {r.offset: r.earlier_offset for r in telemetry.status_at_violation(spark, odd).collect()} == plain_status(valid(odd))


def test_violations_during_outages(spark, sf001):
    archive = delimited.backfill_delimited_archive(spark, sf001).where("violation_code is not null").collect()
    outages = {}
    for offset, drone, start, end, _ in plain_outages(valid(sf001)):
        outages.setdefault(drone, []).append((offset, start, end))
    expected = {(r.line_id, r.drone_id, r.violation_code, r.time, *outage) for r in archive for outage in outages.get(r.drone_id, [])
                if outage[1] <= r.time and (outage[2] is None or r.time < outage[2])}
    found = delimited.violations_during_outages(spark, sf001).collect()
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected


def test_hotspots(spark, messages, sf001, odd):
    assert {tuple(r) for r in hotspots.violation_hotspots(frame(spark, messages)).collect()} == plain_hotspots(messages)
    for folder in (sf001, odd):
        assert {tuple(r) for r in telemetry.violation_hotspots(spark, folder).collect()} == plain_hotspots(valid(folder))


def test_a_long_chain_of_cells_is_one_hotspot(spark):
    # Made-up: 10,000 cells up one slope and down another, three violations in each.
    rows = {}
    for i in range(10_000):
        latitude = (i if i < 5_000 else 9_999 - i) / 100 + 0.005
        for _ in range(3):
            rows[len(rows)] = dict.fromkeys(COLUMNS, 1.0) | {"drone_latitude": latitude, "drone_longitude": i / 100 + 0.005}
    found = hotspots.violation_hotspots(frame(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(0, 0, 10_000, 30_000, 1.0)]
