"""The topic backfill against a brute-force recomputation in plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cardwatch.plans import jobs
from cardwatch.sources import avro_records, frames
from frames import data_dir

REASONS = ["impossible_travel", "structuring_burst", "device_fanout",
           "high_amount_and_velocity", "high_amount", "high_transaction_velocity"]


def _decoded_rows(folder):
    registry = pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()
    schemas = {r["schema_id"]: avro_records.record_fields(r["schema_json"])
               for r in registry if r["subject"] == frames.PAYMENT_SUBJECT}
    out = []
    for v in pq.read_table(f"{folder}/transaction_frames.parquet").column("msg_value").to_pylist():
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in schemas:
            continue
        try:
            out.append(avro_records.decode_record(schemas[sid], v, 5))
        except avro_records.BodyError:
            continue
    return out


def _brute_force_alerts(rows):
    groups = defaultdict(list)
    for r in rows:
        sec = r["timestamp_ms"] // 1000
        minute = sec - sec % 60
        for k in range(10):
            groups[(r["user_id"], minute - 60 * k)].append((sec, r))
    alerts = {}
    for (user, start), evs in groups.items():
        total = sum(round(r["amount"] * 10000) for _, r in evs) / 10000
        n = len(evs)
        devices = len({r["device_fingerprint"] for _, r in evs})
        peak = max(r["amount"] for _, r in evs)
        lats = [r["latitude"] for _, r in evs]
        lons = [r["longitude"] for _, r in evs]
        km = 111 * math.sqrt((max(lats) - min(lats)) ** 2 + (max(lons) - min(lons)) ** 2)
        span = max(s for s, _ in evs) - min(s for s, _ in evs)
        speed = km * 3600 / span if span > 0 else (9999.0 if km > 10 else 0.0)
        structuring = 1 if n >= 3 and total >= 9000 and peak < 10000 else 0
        flags = [speed >= 1000, structuring == 1, devices >= 3, total >= 8000 and n >= 5,
                 total >= 8000, n >= 5]
        if not any(flags):
            continue
        score = min(100.0, 30 * total / 8000 + 15 * n / 5 + 15 * devices / 3 + 80 * structuring
                    + 80 * speed / 1000)
        alerts[(user, start)] = (total, n, devices, km, score, REASONS[flags.index(True)])
    return alerts


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_backfill_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    expected = _brute_force_alerts(_decoded_rows(folder))
    epoch = dt.datetime(1970, 1, 1)
    got = {}
    for r in jobs.backfill_risk_alerts(spark, folder).collect():
        start = int((r.window_start - epoch).total_seconds())
        got[(r.user_id, start)] = (r.total_amount, r.transaction_count, r.distinct_devices,
                                   r.geo_spread_km, r.risk_score, r.reason)
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        have = got[key]
        assert have[1:3] == want[1:3] and have[5] == want[5], key
        for a, b in zip((have[0], have[3], have[4]), (want[0], want[3], want[4])):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9), key
