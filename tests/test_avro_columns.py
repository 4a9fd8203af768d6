"""The column decoder agrees with the message-at-a-time decoder, message by message."""

import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch.sources import avro_columns, avro_records, frames
from frames import data_dir
from test_frames import SCHEMA_V1, SCHEMA_V2

COLUMNS = [(f.name, frames._ARROW_KIND[f.dataType]) for f in frames.DECODED_FIELDS]


def _compare(values: list, sids: list, schemas: dict) -> int:
    arr = pa.array(values, pa.binary())
    ok, arrays = avro_columns.decode_batch(arr, np.array(sids), schemas, COLUMNS)
    decoded = 0
    for i, (v, sid) in enumerate(zip(values, sids)):
        if sid < 0:
            assert not ok[i]
            continue
        try:
            rec = avro_records.decode_record(schemas[sid], v, 5)
        except avro_records.BodyError:
            rec = None
        assert bool(ok[i]) == (rec is not None), (i, v)
        for name, _ in COLUMNS:
            got = arrays[name][i].as_py()
            want = rec.get(name) if rec else None
            assert got == want or (got != got and want != want), (i, name, got, want)
        decoded += rec is not None
    return decoded


def test_agrees_on_all_frames_of_the_data():
    folder = data_dir("odd")
    table = pq.read_table(f"{folder}/transaction_frames.parquet")
    registry = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    schemas = {r["schema_id"]: avro_records.record_fields(r["schema_json"])
               for r in registry if r["subject"] == frames.PAYMENT_SUBJECT}
    values = table.column("msg_value").to_pylist()
    sids = []
    for v in values:
        sid = int.from_bytes(v[1:5], "big") if v is not None and len(v) >= 5 and v[0] == 0 else -1
        sids.append(sid if sid in schemas else -1)
    assert _compare(values, sids, schemas) > 900


def test_agrees_on_corrupted_bodies():
    rng = random.Random(11)
    schemas = {1: avro_records.record_fields(json.dumps(SCHEMA_V1)),
               4: avro_records.record_fields(json.dumps(SCHEMA_V2))}
    values, sids = [], []
    for i in range(3000):
        sid = rng.choice([1, 4])
        rec = {"transaction_id": f"t{i}", "user_id": rng.choice(["u", "user_13", "ü" * 30]),
               "amount": rng.uniform(-1e6, 1e6), "currency": "USD", "merchant_id": "m",
               "location": "x" * rng.randrange(0, 200), "latitude": rng.random(),
               "longitude": -rng.random(), "device_fingerprint": "abcdef0123456789",
               "timestamp_ms": rng.randrange(-2**62, 2**62),
               "channel": rng.choice([None, "web", "pos"])}
        body = bytearray(b"\x00" + sid.to_bytes(4, "big") + avro_records.encode_record(schemas[sid], rec))
        cut = rng.random()
        if cut < 0.2:
            body = body[:rng.randrange(5, len(body))]
        elif cut < 0.4:
            body[rng.randrange(5, len(body))] = rng.randrange(256)
        elif cut < 0.5:
            body += bytes([rng.randrange(256)])
        values.append(bytes(body))
        sids.append(sid)
    # Messages made up for the test; many are deliberately corrupted.
    assert _compare(values, sids, schemas) > 1000


def test_column_encoder_matches_row_encoder():
    rng = random.Random(5)
    for schema, sid in ((SCHEMA_V1, 1), (SCHEMA_V2, 4)):
        fields = avro_records.record_fields(json.dumps(schema))
        recs = [{"transaction_id": f"t{i}", "user_id": rng.choice(["u", "ü" * rng.randrange(70), ""]),
                 "amount": rng.uniform(-1e9, 1e9), "currency": "USD",
                 "merchant_id": "m" * rng.randrange(1, 100), "location": "x" * rng.randrange(300),
                 "latitude": rng.random(), "longitude": float("nan") if i % 97 == 0 else -rng.random(),
                 "device_fingerprint": "abcdef0123456789",
                 "timestamp_ms": rng.choice([0, -1, 63, 64, -65, 2**62, -(2**63), 2**63 - 1]),
                 "channel": rng.choice([None, "web", "pós"])} for i in range(1000)]
        cols = {f.name: pa.array([r.get(f.name) for r in recs]) for f in fields}
        got = avro_columns.encode_batch(cols, fields, sid).to_pylist()
        assert got == [avro_records.frame(sid, avro_records.encode_record(fields, r)) for r in recs]
