"""Payment frames: hand-encoded bytes, every reject reason, and encode/decode round trips."""

import datetime as dt
import json
import struct

import pytest

from builders import UTC, landed
from cardwatch.operators import prepare
from cardwatch.sources import avro_records as ar
from cardwatch.sources import frames

SCHEMA_V1 = {"type": "record", "name": "Tx", "fields": [
    {"name": "transaction_id", "type": "string"}, {"name": "user_id", "type": "string"},
    {"name": "amount", "type": "double"}, {"name": "currency", "type": "string"},
    {"name": "merchant_id", "type": "string"}, {"name": "location", "type": "string"},
    {"name": "latitude", "type": "double"}, {"name": "longitude", "type": "double"},
    {"name": "device_fingerprint", "type": "string"},
    {"name": "timestamp_ms", "type": "long", "logicalType": "timestamp-millis"}]}
SCHEMA_V2 = dict(SCHEMA_V1, fields=SCHEMA_V1["fields"] + [
    {"name": "channel", "type": ["null", "string"], "default": None}])
REGISTRY_ROWS = [
    (1, "card-payments-value", 1, json.dumps(SCHEMA_V1)),
    (2, "card-payments-key", 1, '"string"'),
    (4, "card-payments-value", 2, json.dumps(SCHEMA_V2)),
]


def _s(text: str) -> bytes:
    raw = text.encode("utf-8")
    assert len(raw) < 64
    return bytes([len(raw) * 2]) + raw


def hand_body(amount=12.5, ts=1000, location="Ñandúbay") -> bytes:
    """Avro body written out by hand: strings as zigzag length + UTF-8, doubles LE, long zigzag."""
    ts_zigzag = ts * 2
    varint = bytearray()
    while ts_zigzag >= 0x80:
        varint.append((ts_zigzag & 0x7F) | 0x80)
        ts_zigzag >>= 7
    varint.append(ts_zigzag)
    return (_s("t1") + _s("user_1") + struct.pack("<d", amount) + _s("USD") + _s("m_1")
            + _s(location) + struct.pack("<d", 1.5) + struct.pack("<d", -2.25) + _s("abcd")
            + bytes(varint))


def test_hand_bytes_match_encoder():
    fields = ar.record_fields(json.dumps(SCHEMA_V1))
    rec = {"transaction_id": "t1", "user_id": "user_1", "amount": 12.5, "currency": "USD",
           "merchant_id": "m_1", "location": "Ñandúbay", "latitude": 1.5, "longitude": -2.25,
           "device_fingerprint": "abcd", "timestamp_ms": 1000}
    assert ar.encode_record(fields, rec) == hand_body()
    assert ar.decode_record(fields, hand_body()) == rec


def test_varint_edges():
    fields = ar.record_fields(json.dumps({"type": "record", "name": "r", "fields": [
        {"name": "v", "type": "long"}]}))
    for v in (0, -1, 1, 63, -64, 64, 2**31, -(2**63), 2**63 - 1):
        assert ar.decode_record(fields, ar.encode_record(fields, {"v": v})) == {"v": v}


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(*r, dt.datetime(2026, 1, 1, tzinfo=UTC)) for r in REGISTRY_ROWS],
                                 "schema_id int, subject string, version int, schema_json string, "
                                 "registered_at timestamp")


def _frames(spark, values):
    rows = [(b"user_1", v, "card-payments", 0, i, dt.datetime(2026, 3, 2, tzinfo=UTC))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, frames.FRAME_SCHEMA)


def test_every_reject_reason(spark, registry):
    # Frames made up for the test; most are deliberately corrupted.
    body = hand_body()
    v2_body = body + b"\x02" + _s("web")
    values = [
        b"\x00" + (1).to_bytes(4, "big") + body,           # valid, schema 1
        b"\x00" + (4).to_bytes(4, "big") + v2_body,        # valid, schema 4 with channel
        None,                                               # null_value
        b"\x00\x00\x01",                                    # too_short
        b"\x01" + (1).to_bytes(4, "big") + body,           # bad_magic
        b"\x00" + (9).to_bytes(4, "big") + body,           # unknown_schema
        b"\x00" + (2).to_bytes(4, "big") + body,           # wrong_subject
        b"\x00" + (1).to_bytes(4, "big") + body[:-3],      # bad_body: truncated
        b"\x00" + (1).to_bytes(4, "big") + body + b"\x00",  # bad_body: bytes left over
        b"\x00" + (1).to_bytes(4, "big") + _s("t1")[:1] + b"\xff\xfe" + body[3:],  # bad UTF-8
    ]
    decoded = frames.decode_frames(_frames(spark, values), frames.load_writer_schemas(registry))
    got = {r.kafka_offset: (r.reason, r.schema_id, r.channel) for r in decoded.collect()}
    assert got[0] == (None, 1, None)
    assert got[1] == (None, 4, "web")
    assert [got[i][0] for i in range(2, 10)] == [
        "null_value", "too_short", "bad_magic", "unknown_schema", "wrong_subject",
        "bad_body", "bad_body", "bad_body"]
    assert got[2][1] is None and got[3][1] is None and got[5][1] == 9
    ok = frames.decoded_transactions(decoded).where("kafka_offset = 0").first()
    assert ok.location == "Ñandúbay" and ok.amount == 12.5 and ok.timestamp_ms == 1000


def test_narrower_writer_types_fit_the_columns(spark):
    narrow = {"amount": "float", "latitude": "int", "timestamp_ms": "int"}
    schema = dict(SCHEMA_V1, fields=[dict(f, type=narrow.get(f["name"], f["type"])) for f in SCHEMA_V1["fields"]])
    fields = ar.record_fields(json.dumps(schema))
    record = {"transaction_id": "t1", "user_id": "user_1", "amount": 12.5, "currency": "USD",
              "merchant_id": "m_1", "location": "", "latitude": 3, "longitude": -2.25,
              "device_fingerprint": "abcd", "timestamp_ms": 1000}
    schemas = frames.load_writer_schemas(spark.createDataFrame(
        [(11, frames.PAYMENT_SUBJECT, json.dumps(schema))], "schema_id int, subject string, schema_json string"))
    value = ar.frame(11, ar.encode_record(fields, record))
    row = frames.decode_frames(_frames(spark, [value]), schemas).first()
    assert (row.reason, row.amount, row.latitude, row.timestamp_ms) == (None, 12.5, 3.0, 1000)


def test_publish_then_ingest_round_trip(spark, registry):
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    clean = prepare.clean_transactions(landed(spark, [
        {"transaction_id": "a", "user_id": "u_1", "location": "São Paulo", "amount": 0.1,
         "time": base},
        {"transaction_id": "b", "user_id": "u_2", "location": "", "amount": -5.25,
         "latitude": -33.5, "time": base + dt.timedelta(milliseconds=1500)},
    ]))
    messages = frames.encode_transactions(clean, registry, schema_id=1)
    rows = messages.collect()
    assert all(0 <= r.kafka_partition < 12 for r in rows)
    assert {r.msg_key for r in rows} == {b"u_1", b"u_2"}
    as_frames = messages.selectExpr("msg_key", "msg_value", "'card-payments' AS topic",
                                    "kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset",
                                    "current_timestamp() AS broker_ts")
    back = frames.avro_ingest(as_frames, registry).select(*prepare.TRANSACTION_FIELDS)
    assert sorted(back.collect()) == sorted(clean.select(*prepare.TRANSACTION_FIELDS).collect())


def test_unframe_splits_header(spark):
    values = [b"\x00\xff\xff\xff\xfe" + b"xy", b"\x07\x00\x00\x00\x01", b"\x00\x00"]
    out = {r.kafka_offset: r for r in frames.unframe_messages(_frames(spark, values)).collect()}
    assert set(out) == {0, 1}
    assert (out[0].magic, out[0].schema_id, bytes(out[0].body)) == (0, 4294967294, b"xy")
    assert (out[1].magic, out[1].schema_id, bytes(out[1].body)) == (7, 1, b"")


def test_reject_counts_match_a_plain_count(spark):
    import collections

    import pyarrow.parquet as pq

    from cardwatch.plans import jobs
    from frames import data_dir

    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/transaction_frames.parquet").to_pylist()
    registry = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    subjects = {r["schema_id"]: r["subject"] for r in registry}
    payment = {sid: ar.record_fields(r["schema_json"]) for r in registry
               for sid in [r["schema_id"]] if r["subject"] == frames.PAYMENT_SUBJECT}
    expected = collections.Counter()
    for row in table:
        v = row["msg_value"]
        if v is None:
            outcome = "null_value"
        elif len(v) < 5:
            outcome = "too_short"
        elif v[0] != 0:
            outcome = "bad_magic"
        else:
            sid = int.from_bytes(v[1:5], "big", signed=True)
            if sid not in subjects:
                outcome = "unknown_schema"
            elif sid not in payment:
                outcome = "wrong_subject"
            else:
                try:
                    ar.decode_record(payment[sid], v, 5)
                    outcome = "ok"
                except ar.BodyError:
                    outcome = "bad_body"
        hour = row["broker_ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        expected[(hour, outcome)] += 1
    got = {(r.hour, r.outcome): r.frames for r in jobs.frame_reject_counts(spark, folder).collect()}
    assert got == dict(expected)


def test_published_topic_decodes_to_the_clean_table(spark):
    from cardwatch.operators import prepare
    from cardwatch.plans import jobs
    from cardwatch.sources.tables import read_table
    from frames import data_dir

    folder = data_dir("odd")
    published = jobs.publish_transactions(spark, folder)
    framed = published.selectExpr("msg_key", "msg_value", "'card-payments' AS topic",
                                  "kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset",
                                  "current_timestamp() AS broker_ts")
    decoded = frames.avro_ingest(framed, read_table(spark, folder, "schema_registry"))
    fields = prepare.TRANSACTION_FIELDS
    assert sorted(decoded.select(*fields).collect()) == sorted(
        jobs.clean(spark, folder).select(*fields).collect())
    from pyspark.sql import functions as F

    per_key = published.groupBy("msg_key").agg(F.count_distinct("kafka_partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
