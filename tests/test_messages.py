"""Validation of telemetry payloads: hand-made edge cases and the full tables against a Python decoder."""

import pytest
from pyspark.sql import functions as F

import oracles
from fleetwatch.functions.messages import decode_messages
from fleetwatch.operators import messages as msg
from fleetwatch.plans import telemetry

BASE = ('"drone_id":1,"stat_message":0,"drone_latitude":1.5,"drone_longitude":2,'
        '"time":3,"battery":0,"temperature":10')

# Payloads made up for the test, one per validation rule.
CASES = [
    ("{" + BASE + "}", None),
    (" \n {" + BASE + "}  \r\n", None),
    ("{" + BASE + "} trailing text", None),
    ("{" + BASE + ',"extra":"x","note":[1,{"a":2}]}', None),
    ("{" + BASE + ',"violation_code":null,"image":4.0}', None),
    ('{"drone_id":1.5,' + BASE[13:] + "}", None),
    ('{"drone_id":7,' + BASE + "}", None),
    ('{"drone_id":"1",' + BASE[13:] + "}", "wrong_type"),
    ('{"drone_id":"NaN",' + BASE[13:] + "}", "wrong_type"),
    ('{"drone_id":true,' + BASE[13:] + "}", "wrong_type"),
    ("{" + BASE + ',"violation_code":"4"}', "wrong_type"),
    ("{" + BASE + ',"image":{"id":1}}', "wrong_type"),
    ("{" + BASE + ',"image":{"x":1,"x":2}}', "wrong_type"),
    ("{" + BASE + ',"note":{"x":1,"x":2}}', None),
    ('{"drone_id":"x",' + BASE + "}", None),
    ("{" + BASE + ',"drone_id":"x"}', "wrong_type"),
    ("[{" + BASE + "}]", "wrong_type"),
    ('[{"a":1,"a":2}]', "wrong_type"),
    ("[]", "wrong_type"),
    ("[1,]", "malformed_json"),
    ("5", "wrong_type"),
    ('"text"', "wrong_type"),
    ("null", "wrong_type"),
    ('{"drone_id":1,"stat_message":0,"drone_lat', "malformed_json"),
    ("{'drone_id':1}", "malformed_json"),
    ('{"drone_id":NaN,' + BASE[13:] + "}", "malformed_json"),
    ("{" + BASE + ",}", "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    (None, "malformed_json"),
    ('{"Drone_id":1,' + BASE[13:] + "}", "missing_field"),
    ('{"stat_message":0}', "missing_field"),
    ('{"a":1}', "missing_field"),
    ("{}", "missing_field"),
    ('{"drone_id":null,' + BASE[13:] + "}", "missing_field"),
]


def test_reasons_of_hand_made_payloads(spark):
    rows = [(i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, value string")
    got = {r.offset: r.reason for r in decode_messages(df).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, (value, got[i], expected)
        assert oracles.decode(value)[0] == expected, value


def test_repeated_name_takes_last_value(spark):
    rows = [(1, '{"drone_id":1,"drone_id":2,' + BASE[13:] + "}"),
            (2, '{"drone_id":"x","drone_id":3,' + BASE[13:] + ',"battery":0.5}'),
            (3, '{"drone_id":true,"drone_id":1.25e1,' + BASE[13:] + ',"image":"7","image":null}')]
    got = {r.offset: (r.reason, r.drone_id, r.battery, r.image)
           for r in decode_messages(spark.createDataFrame(rows, "offset long, value string")).collect()}
    assert got == {1: (None, 2.0, 0.0, None), 2: (None, 3.0, 0.5, None), 3: (None, 12.5, 0.0, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reasons_match_python_decoder(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = {o: r for o, (_, (r, _)) in oracles.records(path).items()}
    parsed = telemetry.parse_messages(spark, path).collect()
    assert len(parsed) == len(expected)
    assert {r.offset: r.reason for r in parsed} == expected
    fields = {o: f for o, (_, (r, f)) in oracles.records(path).items() if r is None}
    for r in parsed:
        if r.reason is None:
            assert {k: r[k] for k in oracles.FIELDS} == fields[r.offset]
        else:
            assert all(r[k] is None for k in oracles.FIELDS)


def test_valid_and_rejected_partition_the_offsets(spark, odd):
    valid = telemetry.valid_messages(spark, odd)
    rejected = telemetry.rejected_messages(spark, odd)
    distinct = telemetry.capture(spark, odd).select("offset").distinct().count()
    assert valid.count() + rejected.count() == distinct
    assert valid.join(rejected, "offset").count() == 0


def test_reject_reason_counts_always_three_rows(spark, odd):
    counts = {r.reason: r.n for r in telemetry.reject_reason_counts(spark, odd).collect()}
    assert set(counts) == {"malformed_json", "wrong_type", "missing_field"}
    assert sum(counts.values()) == telemetry.rejected_messages(spark, odd).count()
    empty = spark.createDataFrame([], "offset long, partition int, key string, value string, published_at timestamp")
    assert sorted(r.n for r in msg.reject_reason_counts(empty).collect()) == [0, 0, 0]


def test_encode_round_trips_through_decode(spark, sf001):
    encoded = telemetry.encode_messages(spark, sf001).withColumnRenamed("json", "value")
    again = decode_messages(encoded).where(F.col("reason").isNull())
    assert again.count() == encoded.count()
    original = telemetry.records(spark, sf001)
    cols = list(oracles.FIELDS)
    diff = again.select("offset", *cols).exceptAll(original.select("offset", *cols))
    assert diff.count() == 0


def test_single_parse_in_plan(spark, sf001):
    plan = telemetry.violation_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(StructField(drone_id,DoubleType") == 1
    # The VARIANT parse sits inside a CASE WHEN: it runs only for payloads the typed parse marked corrupt.
    assert plan.count("from_json(StructField(drone_id,VariantType") == 1
    assert "CASE WHEN isnotnull(_typed" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Records are told apart by partition and offset; no other column is read.
    assert "ReadSchema: struct<offset:bigint,partition:int,value:string>" in plan
    # Only violations reach the shuffle that removes repeated records.
    assert "isnotnull(violation_code" in plan[plan.index("Exchange hashpartitioning(partition"):]
