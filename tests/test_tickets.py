"""Ticket drafts against a plain version, with images before and after their messages, and across restarts."""

import hashlib

import pytest
from oracles import FIELDS, table, valid

from fleetwatch.plans import streams
from fleetwatch.session import work_path
from fleetwatch.streaming import tickets


def plain_tickets(messages: dict, images: list) -> set:
    stored = {}
    for row in sorted(images, key=lambda r: r["offset"]):
        if row["key"] and row["value"] is not None and "/" not in row["key"] and "\\" not in row["key"]:
            stored[row["key"]] = (len(row["value"]), hashlib.md5(row["value"]).hexdigest())
    offsets = {}
    for offset, fields in messages.items():
        if fields["violation_code"] is not None:
            offsets.setdefault(tuple(fields[f] for f in FIELDS), []).append(offset)
    drafts = set()
    for values, seen in offsets.items():
        f = dict(zip(FIELDS, values))
        key = str(int(f["image"])) if f["image"] is not None and f["image"] == int(f["image"]) else None
        drafts.add((min(seen), len(seen), f["drone_id"], f["violation_code"], f["time"], f["drone_latitude"],
                    f["drone_longitude"], key, *stored.get(key, (None, None))))
    return drafts


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_drafts_equal_the_plain_version(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = streams.draft_tickets(spark, folder).collect()
    expected = plain_tickets(valid(folder), table(folder, "image_messages"))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_images_and_messages_in_any_order_with_restarts(spark):
    # Made-up messages: 1 and 5 report one violation, 3 has no image, and image 7 is sent again later.
    text = ('{"drone_id":1,"stat_message":2,"drone_latitude":3,"drone_longitude":4,"time":%s,"battery":6,"temperature":7,'
            '"violation_code":4%s}')
    early, late, bare = text % (10, ',"image":7'), text % (11, ',"image":8.0'), text % (12, "")
    messages = [[(1, early), (3, bare)], [(5, early), (1, early), (4, late)], []]
    images = [[(0, "8", b"eight")], [(2, "7", b"seven"), (3, "a/b", b"x")], [(9, "7", b"newer"), (8, "7", b"older"), (10, "7", None)]]
    out = work_path(spark, "tickets")
    for sent, taken in zip(messages, images):
        for name, rows, kind in (("text", sent, "string"), ("images", [(o, k, v and bytearray(v)) for o, k, v in taken], "binary")):
            rows = [(r[0], 0, None if len(r) == 2 else r[1], r[-1], None) for r in rows]
            spark.createDataFrame(rows, f"offset long, partition int, key string, value {kind}, published_at timestamp").coalesce(
                1).write.mode("append").parquet(f"{out}/{name}")
        # Every round starts all queries anew from their checkpoints.
        once = {"trigger": {"availableNow": True}}
        for query in (lambda: tickets.start_violation_reports(spark, f"{out}/text", f"{out}/reports", f"{out}/c1", **once),
                      lambda: tickets.start_evidence(spark, f"{out}/reports", f"{out}/images", f"{out}/evidence", f"{out}/c2", **once),
                      lambda: tickets.start_ticket_table(spark, f"{out}/reports", f"{out}/evidence", f"{out}/tickets", f"{out}/c3",
                                                         **once)):
            query().awaitTermination()
    found = {(r.source_offset, r.n_reports, r.image_key, r.length, r.md5) for r in tickets.read_tickets(spark, f"{out}/tickets").collect()}
    assert found == {(1, 2, "7", 5, hashlib.md5(b"newer").hexdigest()), (4, 1, "8", 5, hashlib.md5(b"eight").hexdigest()),
                     (3, 1, None, None, None)}
