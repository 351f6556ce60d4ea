"""Records of a topic with several partitions: what is previewed and what counts as repeated."""

from fleetwatch.operators.capture import repeated_payloads

# Made-up records: both partitions use offset 1, and offset 1 of partition 0 was delivered twice.
ROWS = [(0, 1, None, "x"), (0, 1, None, "x"), (1, 1, "k", "x"), (1, 0, None, None), (0, 2, None, ""), (1, 5, None, "y")]


def _capture(spark):
    return spark.createDataFrame(ROWS, "partition int, offset long, key string, value string")


def test_a_text_in_two_partitions_is_repeated_and_a_second_delivery_is_not(spark):
    assert [tuple(r) for r in repeated_payloads(_capture(spark)).collect()] == [("x", 2, 1, 1)]
    assert repeated_payloads(_capture(spark).where("partition = 0")).count() == 0
