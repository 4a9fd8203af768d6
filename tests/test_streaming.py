"""Streaming jobs on small topics written by the tests, one file per micro-batch."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from builders import UTC, landed
from cardwatch.operators import features, prepare
from cardwatch.sources import frames
from cardwatch.streaming import jobs as sj
from cardwatch.streaming import risk, service
from cardwatch.streaming.sinks import read_batches, start_batches, write_batch
from cardwatch.streaming.sources import landed_alert_messages, landed_frames
from test_frames import REGISTRY_ROWS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def schemas(spark):
    reg = spark.createDataFrame([(*r, EPOCH) for r in REGISTRY_ROWS],
                                "schema_id int, subject string, version int, schema_json string, "
                                "registered_at timestamp")
    return reg, frames.load_writer_schemas(reg)


def _deliver(spark, registry, folder, index, events):
    """Write one topic file: events are (transaction id, minute, extra fields)."""
    rows = [dict({"transaction_id": f"t{i}", "time": EPOCH + dt.timedelta(minutes=m)}, **extra)
            for i, m, extra in events]
    clean = prepare.clean_transactions(landed(spark, rows))
    msgs = frames.encode_transactions(clean, registry)
    (msgs.select("msg_key", "msg_value", F.lit("card-payments").alias("topic"),
                 "kafka_partition", F.lit(index).cast("long").alias("kafka_offset"),
                 F.lit(EPOCH).cast("timestamp").alias("broker_ts"))
         .coalesce(1).write.parquet(f"{folder}/f{index:04d}"))
    time.sleep(0.02)


# The late-data case: (id, minute) per file; one user, window 10, slide 1, watermark 10.
LATE_CASE = [[(1, 100, {}), (1, 100, {})], [(2, 115, {})], [(3, 115, {})],
             [(4, 101, {}), (5, 50, {})], [(6, 200, {})]]


def _late_case_files(spark, registry, folder):
    for i, f in enumerate(LATE_CASE):
        _deliver(spark, registry, folder, i,
                 [(tid, m, {"device_fingerprint": f"id{tid}"}) for tid, m, _ in f])


def test_stream_windows_and_watermark(spark, schemas, tmp_dir):
    registry, ws = schemas
    _late_case_files(spark, registry, f"{tmp_dir}/topic")
    events = risk.topic_events(landed_frames(spark, f"{tmp_dir}/topic"), ws)
    feats = features.user_window_features(events.withWatermark("event_time", "10 minutes"))
    late = risk.LateRows()
    spark.streams.addListener(late)
    q = (feats.writeStream.outputMode("append").format("memory").queryName("late_case")
         .option("checkpointLocation", f"{tmp_dir}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = {int((r.window_start.replace(tzinfo=UTC) - EPOCH).total_seconds() // 60): r.distinct_devices
           for r in spark.sql("SELECT * FROM late_case").collect()}
    expected = {**{s: 1 for s in range(91, 96)}, **{s: 2 for s in range(96, 101)}, 101: 1,
                **{s: 2 for s in range(106, 116)}}
    assert got == expected
    assert late.total() == 14
    spark.streams.removeListener(late)


def test_late_event_report(spark, schemas, tmp_dir):
    registry, ws = schemas
    _late_case_files(spark, registry, f"{tmp_dir}/topic")
    events = risk.topic_events(landed_frames(spark, f"{tmp_dir}/topic"), ws)
    q = start_batches(events, sj.late_event_handler(spark, f"{tmp_dir}/report"), f"{tmp_dir}/ck")
    q.awaitTermination()
    late = {r.transaction_id: (r.windows_dropped, r.dropped_entirely)
            for r in sj.read_late_events(spark, f"{tmp_dir}/report").collect()}
    assert late == {"t4": (4, False), "t5": (10, True)}
    assert sum(v[0] for v in late.values()) == 14


def _alert_files(spark, registry, folder, start):
    # A burst of large payments: one alerting window per minute it spans.
    for i in range(6):
        _deliver(spark, registry, folder, start + i,
                 [(100 * (start + i) + j, 60 * (start + i) + j, {"amount": 3000.0})
                  for j in range(3)])


def test_restart_neither_loses_nor_repeats(spark, schemas, tmp_dir):
    registry, ws = schemas

    def run(topic, sink, ckpt):
        alerts = risk.risk_alert_stream(landed_frames(spark, topic), ws)
        risk.start_risk_alerts(alerts, sink, ckpt).awaitTermination()

    _alert_files(spark, registry, f"{tmp_dir}/a", 0)
    _alert_files(spark, registry, f"{tmp_dir}/a", 6)
    run(f"{tmp_dir}/a", f"{tmp_dir}/sink_a", f"{tmp_dir}/ck_a")

    _alert_files(spark, registry, f"{tmp_dir}/b", 0)
    run(f"{tmp_dir}/b", f"{tmp_dir}/sink_b", f"{tmp_dir}/ck_b")
    run(f"{tmp_dir}/b", f"{tmp_dir}/sink_b", f"{tmp_dir}/ck_b")  # nothing new: no change
    _alert_files(spark, registry, f"{tmp_dir}/b", 6)
    run(f"{tmp_dir}/b", f"{tmp_dir}/sink_b", f"{tmp_dir}/ck_b")

    a = risk.read_alert_sink(spark, f"{tmp_dir}/sink_a")
    b = risk.read_alert_sink(spark, f"{tmp_dir}/sink_b")
    assert a.count() > 0
    assert sorted(a.collect()) == sorted(b.collect())
    assert b.groupBy("user_id", "window_start").count().where("count > 1").count() == 0


def test_alert_history_stream_keeps_first_copy(spark, tmp_dir):
    base = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    good = {"user_id": "user_1", "window_start": "2026-03-02 10:01:00",
            "window_end": "2026-03-02 10:11:00", "total_amount_60s": 1.0,
            "transaction_count_60s": 5, "distinct_devices_60s": 1, "geo_spread_km": 0.0,
            "risk_score": 1.0, "reason": "high_transaction_velocity"}
    # Alert messages made up for the test, one deliberately cut off.
    batches = [[dict(good, risk_score=1.0)], [dict(good, risk_score=2.0), "{broken"],
               [dict(good, risk_score=3.0, window_start="2026-03-02 10:02:00")]]
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for p in batch:
            payload = p if isinstance(p, str) else json.dumps(p)
            rows.append(("user_1", payload, 0, offset, base + dt.timedelta(minutes=offset)))
            offset += 1
        (spark.createDataFrame(rows, "msg_key string, payload string, kafka_partition int, "
                                     "kafka_offset bigint, received_at timestamp")
              .coalesce(1).write.parquet(f"{tmp_dir}/topic/f{i}"))
        time.sleep(0.02)
        q = start_batches(landed_alert_messages(spark, f"{tmp_dir}/topic"),
                          sj.alert_history_handler(spark, f"{tmp_dir}/history",
                                                   f"{tmp_dir}/rejects"),
                          f"{tmp_dir}/ck")
        q.awaitTermination()
    hist = {r.window_start.minute: r.risk_score
            for r in sj.read_history(spark, f"{tmp_dir}/history").collect()}
    assert hist == {1: 1.0, 2: 3.0}
    assert spark.read.parquet(f"{tmp_dir}/rejects").count() == 1


def test_dedup_within_watermark_counts_a_redelivery_once(spark, schemas, tmp_dir):
    registry, ws = schemas
    burst = [(i, 100, {"amount": 3000.0}) for i in range(3)]
    _deliver(spark, registry, f"{tmp_dir}/topic", 0, burst)
    _deliver(spark, registry, f"{tmp_dir}/topic", 1, burst[:1])   # the same payment again
    _deliver(spark, registry, f"{tmp_dir}/topic", 2, [(9, 200, {})])  # moves the watermark on
    counts = {}
    for dedup in (False, True):
        alerts = risk.risk_alert_stream(landed_frames(spark, f"{tmp_dir}/topic"), ws,
                                        dedup_within_watermark=dedup)
        sink, ck = f"{tmp_dir}/sink-{dedup}", f"{tmp_dir}/ck-{dedup}"
        risk.start_risk_alerts(alerts, sink, ck).awaitTermination()
        counts[dedup] = {r.transaction_count for r in risk.read_alert_sink(spark, sink).collect()}
    assert counts == {False: {4}, True: {3}}


def test_stream_with_approximate_devices(spark, schemas, tmp_dir):
    registry, ws = schemas
    _alert_files(spark, registry, f"{tmp_dir}/topic", 0)
    _deliver(spark, registry, f"{tmp_dir}/topic", 99, [(9, 24 * 60, {})])  # moves the watermark on
    results = {}
    for devices in ("exact", "approx"):
        alerts = risk.risk_alert_stream(landed_frames(spark, f"{tmp_dir}/topic"), ws,
                                        devices=devices)
        sink, ck = f"{tmp_dir}/sink-{devices}", f"{tmp_dir}/ck-{devices}"
        risk.start_risk_alerts(alerts, sink, ck).awaitTermination()
        results[devices] = sorted(risk.read_alert_sink(spark, sink).collect())
    assert results["exact"] and results["exact"] == results["approx"]


def test_only_one_attempt_at_a_batch_counts(spark, tmp_dir):
    table, ddl = f"{tmp_dir}/table", "id long, batch_id bigint"
    assert read_batches(spark, table, ddl).count() == 0
    for batch in (0, 1, 1):  # the second batch ran again after a restart
        write_batch(spark.range(3), table, batch)
    assert sorted(map(tuple, read_batches(spark, table, ddl).collect())) == [(i, b) for i in range(3) for b in (0, 1)]


def test_service_learns_new_schemas_between_passes(spark, schemas, tmp_dir):
    registry, _ = schemas
    topic, out, table = f"{tmp_dir}/topic", f"{tmp_dir}/out", f"{tmp_dir}/schema_registry.parquet"
    registry.where("schema_id <> 1").write.parquet(table)
    burst = [(i, 100, {"amount": 3000.0}) for i in range(3)]
    _deliver(spark, registry, topic, 0, burst)
    frames_in = lambda: landed_frames(spark, topic, None)
    assert service.run_pass(spark, frames_in, tmp_dir, out) == 0
    assert {r.reason for r in service.read_rejects(spark, out).collect()} == {"unknown_schema"}

    registry.where("schema_id = 1").write.mode("append").parquet(table)
    _deliver(spark, registry, topic, 1, burst)
    _deliver(spark, registry, topic, 2, [(9, 200, {})])  # moves the watermark on
    service.run_pass(spark, frames_in, tmp_dir, out)
    assert service.read_rejects(spark, out).count() == 3
    assert {r.transaction_count for r in risk.read_alert_sink(spark, f"{out}/alerts").collect()} == {3}
