"""Streaming jobs give the batch results, and a restart neither loses nor repeats records."""

import os

from pyspark.sql import functions as F

from fleetwatch.operators import messages as msg
from fleetwatch.plans import streams, telemetry
from fleetwatch.schemas import TEXT_ENVELOPE
from fleetwatch.session import work_path
from fleetwatch.streaming import telemetry as live


def _sorted(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_equals_batch_validation(spark, odd):
    archive = streams.run_ingest(spark, odd)
    archived = live.read_archive(spark, archive)
    batch = msg.telemetry_rows(telemetry.capture(spark, odd))
    cols = archived.columns
    assert _sorted(archived, *cols) == _sorted(batch.select(*cols), *cols)
    rejected = live.read_quarantine(spark, archive)
    expected = telemetry.rejected_messages(spark, odd)
    assert _sorted(rejected, "offset", "reason") == _sorted(expected, "offset", "reason")


def test_running_counts_equal_batch(spark, odd):
    assert _sorted(streams.stream_violation_counts(spark, odd), "violation_code", "n") == \
        _sorted(telemetry.violation_counts(spark, odd), "violation_code", "n")
    assert _sorted(streams.stream_failures_per_drone(spark, odd), "drone_id", "n_failures") == \
        _sorted(telemetry.failures_per_drone(spark, odd), "drone_id", "n_failures")
    batch = {r.reason: r.n for r in telemetry.reject_reason_counts(spark, odd).collect() if r.n}
    assert {r.reason: r.n for r in streams.stream_reject_reason_counts(spark, odd).collect()} == batch


def test_status_table_equals_batch_latest(spark, odd):
    from fleetwatch.operators.fleet import latest_status
    cols = ["drone_id", "offset", "time", "battery"]
    assert _sorted(streams.latest_drone_status(spark, odd), *cols) == \
        _sorted(latest_status(telemetry.records(spark, odd)), *cols)


def test_alerts_and_notifications(spark, odd):
    alerts = streams.route_alerts(spark, odd)
    expected = telemetry.alert_notifications(spark, odd)
    assert _sorted(alerts, "source_offset") == _sorted(expected, "source_offset")
    parsed = alerts.select("source_offset", F.from_json("value", "map<string,double>").alias("m"))
    body = expected.select("source_offset", F.from_json("body", "map<string,double>").alias("b"))
    assert parsed.join(body, "source_offset").where(F.to_json("m") != F.to_json("b")).count() == 0
    mail = streams.send_alert_notifications(spark, odd)
    assert _sorted(mail, "source_offset", "sender", "subject") == _sorted(expected, "source_offset", "sender",
                                                                          "subject")


def test_restart_adds_no_duplicates(spark, odd):
    topic = work_path(spark, "restart-topic")
    capture = telemetry.capture(spark, odd).select(
        [f.name for f in TEXT_ENVELOPE.fields] + [F.col("_metadata.row_index").alias("pos")])
    n = capture.count()
    envelope = [f.name for f in TEXT_ENVELOPE.fields]
    for i in range(4):
        capture.where((F.col("pos") * 4 >= i * n) & (F.col("pos") * 4 < (i + 1) * n)).select(*envelope) \
            .coalesce(1).write.mode("append").parquet(topic)
    out = work_path(spark, "restart")
    args = (spark, topic, f"{out}/archive", f"{out}/ck")
    once = {"maxFilesPerTrigger": "1"}
    first = live.start_ingest(*args, options=once, trigger={"processingTime": "0 seconds"})
    while len(first.recentProgress) < 2:
        first.awaitTermination(0.2)
    first.stop()
    second = live.start_ingest(*args, options=once, trigger={"availableNow": True})
    second.awaitTermination()
    # Running the finished job again changes nothing.
    third = live.start_ingest(*args, options=once, trigger={"availableNow": True})
    third.awaitTermination()
    archived = live.read_archive(spark, f"{out}/archive")
    batch = msg.telemetry_rows(telemetry.capture(spark, odd))
    assert _sorted(archived, "offset", "value") == _sorted(batch, "offset", "value")
    assert archived.select("offset").distinct().count() == archived.count()
    quarantined = live.read_quarantine(spark, f"{out}/archive")
    assert quarantined.count() == quarantined.select("offset").distinct().count()
    assert archived.count() + quarantined.count() == telemetry.capture(spark, odd).select("offset").distinct().count()


def test_history_stream_archive(spark, odd):
    archived = streams.archive_history(spark, odd)
    from fleetwatch.plans import history
    expected = history.load_history_lines(spark, odd)
    assert sorted(r.value for r in archived.collect()) == sorted(r.value for r in expected.collect())


def test_topic_streams(spark, odd):
    text = streams.read_text_topic(spark, odd)
    assert text.count() == telemetry.capture(spark, odd).select("offset").distinct().count()
    binary = streams.read_binary_topic(spark, odd)
    assert binary.count() == spark.read.parquet(os.path.join(odd, "image_messages.parquet")).count()


def test_foreign_files_in_archive_are_not_read(spark, odd):
    from fleetwatch.streaming.tables import read_version
    archive = streams.run_ingest(spark, odd)
    before = live.read_archive(spark, archive)
    stored = before.inputFiles()[0]
    # Copies of archived rows, named as Spark names its files: beside the archive's own, and in a block of their own.
    for folder in (os.path.dirname(stored), f"{archive}/outcome=other"):
        before.limit(5).coalesce(1).write.mode("append").parquet(folder)
    assert len(spark.read.parquet(os.path.dirname(stored)).inputFiles()) > 1
    assert _sorted(live.read_archive(spark, archive), "offset") == _sorted(telemetry.valid_messages(spark, odd), "offset")
    out = work_path(spark, "foreign")
    live.start_violation_counts(spark, archive, f"{out}/table", f"{out}/ck", trigger={"availableNow": True}).awaitTermination()
    assert _sorted(read_version(spark, f"{out}/table", live.VIOLATION_COUNTS), "violation_code", "n") == \
        _sorted(telemetry.violation_counts(spark, odd), "violation_code", "n")


def test_console_preview_runs(spark, odd):
    from fleetwatch.plans.streams import table_topic
    q = live.start_preview(spark, table_topic(odd, "drone_messages"), trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def test_versions_are_pruned_within_a_run(spark):
    from fleetwatch.streaming.tables import VersionWriter, complete_versions, read_version
    root = work_path(spark, "versions")
    writer = VersionWriter(root)
    for batch_id in range(5):
        writer.write(spark.createDataFrame([(batch_id,)], "n long"), batch_id)
    assert complete_versions(root) == [3, 4]
    assert read_version(spark, root, "n long").first().n == 4
    assert read_version(spark, root, "n long", before=4).first().n == 3
    # A new run keeps what the earlier run left.
    later = VersionWriter(root)
    for batch_id in range(5, 8):
        later.write(spark.createDataFrame([(batch_id,)], "n long"), batch_id)
    assert complete_versions(root) == [3, 4, 6, 7]


def test_batch_appends_equal_the_stream_archive(spark, odd):
    appended = streams.append_telemetry(spark, odd)
    streamed = streams.ingest_telemetry(spark, odd)
    cols = appended.columns
    assert _sorted(appended, *cols) == _sorted(streamed, *cols)


def test_records_are_stored_once_however_late_they_come_again(spark):
    """Every batch repeats records of all earlier ones; equal offsets of two partitions are two records."""
    out = work_path(spark, "late-copies")
    schema = "offset long, partition int, key string, value string, published_at timestamp"
    batches = [[0, 1, 8191, 8192], [1, 1, 2, 8192, 20_000], [20_000, 0, 3, 8191, 9_000_000_000]]
    for offsets in batches:
        rows = [(offset, partition, None, f"é{offset}", None) for offset in offsets for partition in (0, 1)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/topic")
        live.start_ingest(spark, f"{out}/topic", f"{out}/archive", f"{out}/ck", trigger={"availableNow": True}).awaitTermination()
    stored = _sorted(live.read_quarantine(spark, f"{out}/archive"), "partition", "offset", "value")
    assert stored == [(partition, offset, f"é{offset}") for partition in (0, 1) for offset in sorted(set(sum(batches, [])))]


def test_status_table_survives_a_restart(spark, odd):
    from fleetwatch.operators.fleet import latest_status
    from fleetwatch.streaming.tables import read_version
    topic = work_path(spark, "status-topic")
    capture = telemetry.capture(spark, odd).select(
        [f.name for f in TEXT_ENVELOPE.fields] + [F.col("_metadata.row_index").alias("pos")])
    n = capture.count()
    for i in range(3):
        capture.where((F.col("pos") * 3 >= i * n) & (F.col("pos") * 3 < (i + 1) * n)) \
            .select(*[f.name for f in TEXT_ENVELOPE.fields]).coalesce(1).write.mode("append").parquet(topic)
    out = work_path(spark, "status-restart")
    args = (spark, topic, f"{out}/table", f"{out}/ck")
    first = live.start_status_table(*args, options={"maxFilesPerTrigger": "1"}, trigger={"processingTime": "0 seconds"})
    while len(first.recentProgress) < 1:
        first.awaitTermination(0.2)
    first.stop()
    second = live.start_status_table(*args, options={"maxFilesPerTrigger": "1"}, trigger={"availableNow": True})
    second.awaitTermination()
    cols = ["drone_id", "offset", "time", "battery"]
    table = read_version(spark, f"{out}/table", live.STATUS_SCHEMA)
    assert _sorted(table, *cols) == _sorted(latest_status(telemetry.records(spark, odd)), *cols)


def test_running_counts_survive_a_restart(spark, odd):
    from fleetwatch.streaming.tables import read_version
    archive = streams.run_ingest(spark, odd)
    out = work_path(spark, "counts-restart")
    args = (spark, archive, f"{out}/table", f"{out}/ck")
    small = {"maxFilesPerTrigger": "1"}
    first = live.start_violation_counts(*args, trigger={"processingTime": "0 seconds"}, options=small)
    while len(first.recentProgress) < 1:
        first.awaitTermination(0.2)
    first.stop()
    second = live.start_violation_counts(*args, trigger={"availableNow": True}, options=small)
    second.awaitTermination()
    table = read_version(spark, f"{out}/table", "violation_code DOUBLE, n BIGINT")
    assert _sorted(table, "violation_code", "n") == _sorted(telemetry.violation_counts(spark, odd), "violation_code", "n")


def test_topic_stored_as_folder_streams_like_a_file(spark, odd):
    from fleetwatch.plans import streams
    folder = work_path(spark, "parts")
    spark.read.parquet(f"{odd}/drone_messages.parquet").repartition(3).write.parquet(f"{folder}/drone_messages.parquet")
    columns = "offset", "value"
    assert _sorted(streams.read_text_topic(spark, folder), *columns) == _sorted(streams.read_text_topic(spark, odd), *columns)
    assert streams.ingest_telemetry(spark, folder).count() == streams.ingest_telemetry(spark, odd).count() > 0


def test_late_image_record_keeps_the_newer_object(spark):
    from fleetwatch.streaming import archives
    out = work_path(spark, "late-image")
    schema = "offset long, partition int, key string, value binary, published_at timestamp"
    for offset, value in ((10, b"new"), (3, b"old")):  # two batches, with a restart in between
        spark.createDataFrame([(offset, 0, "7", bytearray(value), None), (offset + 1, 0, "a/b", bytearray(b"x"), None)],
                              schema).write.mode("append").parquet(f"{out}/topic")
        q = archives.start_image_archive(spark, f"{out}/topic", f"{out}/ck", f"{out}/refused", root=f"{out}/objects",
                                         trigger={"availableNow": True})
        q.awaitTermination()
    stored = spark.read.format("binaryFile").load(f"{out}/objects").collect()
    assert [bytes(r["content"]) for r in stored] == [b"new"]


def test_no_alerts_give_no_notifications(spark, odd):
    from fleetwatch.plans import streams
    folder = work_path(spark, "quiet")
    spark.read.parquet(f"{odd}/drone_messages.parquet").where("value is null").write.parquet(f"{folder}/drone_messages.parquet")
    assert streams.send_alert_notifications(spark, folder).count() == 0
