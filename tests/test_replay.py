"""Replaying the quarantine: quoted numbers pass, every record keeps one place, also after a stop."""

import json
import re

import oracles

from fleetwatch.plans import streams
from fleetwatch.session import work_path
from fleetwatch.streaming import telemetry as live

ONCE = {"availableNow": True}
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?")


def plain_decode(value):
    """Decode a payload whose quoted numbers in message fields count as numbers."""
    reason, fields = oracles.decode(value)
    if reason != "wrong_type":
        return reason, fields
    message, _ = json.JSONDecoder().raw_decode(value.lstrip())
    if not isinstance(message, dict):
        return reason, fields
    return oracles.decode(json.dumps({k: json.loads(v) if isinstance(v, str) and NUMBER.fullmatch(v) else v for k, v in message.items()}))


def message(**changes) -> str:
    """A made-up payload; a change to ... leaves the field out."""
    fields = dict.fromkeys(oracles.REQUIRED, 1.5) | changes
    return json.dumps({k: v for k, v in fields.items() if v is not ...})


def places(rows) -> dict:
    found = [(r["offset"], (r["place"], r["moved"], r["value"], r["reason"], *[r[f] for f in oracles.FIELDS])) for r in rows.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def expected(values: dict) -> dict:
    out = {}
    for offset, value in values.items():
        reason, fields = plain_decode(value)
        out[offset] = ("quarantine" if reason else "archive", not reason and oracles.decode(value)[0] is not None, value, reason,
                       *[fields[f] if fields else None for f in oracles.FIELDS])
    return out


def test_replay_equals_a_plain_version(spark, odd):
    rows = {r["offset"]: r["value"] for r in oracles.table(odd, "drone_messages")}
    assert places(streams.quarantine_replay(spark, odd)) == expected(rows)


def test_what_counts_as_a_quoted_number(spark):
    out = work_path(spark, "quoted")
    payloads = [message(battery=v) for v in ("4", "-1.5e3", "0", "NaN", " 4", "4\n", "", "01", "+4", ".5", "img-3", "null", [4], True, None, ...)]
    payloads += [message(drone_id="7", image="8", violation_code=None), message(drone_id="7", time=...), message(note="x", battery="2"),
                 message(battery="0.1", time=1700000000.123456), '["4"]', '"4"', "{", "", None]
    rows = [(i, 0, None, value, None) for i, value in enumerate(payloads)]
    spark.createDataFrame(rows, "offset long, partition int, key string, value string, published_at timestamp").write.parquet(
        f"{out}/drone_messages.parquet")
    assert places(streams.quarantine_replay(spark, out)) == expected(dict(enumerate(payloads)))


def test_stopped_and_repeated_replays_move_each_record_once(spark):
    out = work_path(spark, "replay-restart")
    schema = "offset long, partition int, key string, value string, published_at timestamp"

    def state():
        return sorted((r.offset, r.outcome, r.moved) for r in live.read_replayed(spark, f"{out}/archive", f"{out}/replayed").collect())

    def replay(**changes):
        return live.start_replay(spark, f"{out}/archive", f"{out}/replayed", f"{out}/ck/replay", options={"maxFilesPerTrigger": "1"},
                                 **{"trigger": ONCE} | changes)

    for part in range(4):
        rows = [(10 * part + i, 0, None, message(battery=v), None) for i, v in enumerate((1, "2", "x"))]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/topic")
        live.start_ingest(spark, f"{out}/topic", f"{out}/archive", f"{out}/ck/ingest", trigger=ONCE).awaitTermination()
    first = replay(trigger={"processingTime": "0 seconds"})
    while not first.recentProgress:
        first.awaitTermination(0.1)
    first.stop()
    assert [offset for offset, _, _ in state()] == [10 * part + i for part in range(4) for i in range(3)]
    replay().awaitTermination()
    done = [(10 * part + i, *place) for part in range(4)
            for i, place in enumerate((("valid", False), ("valid", True), ("rejected", False)))]
    assert state() == done
    replay().awaitTermination()
    assert state() == done
