"""Alert JSON: outgoing payloads, parsing rules and the alert history."""

import datetime as dt
import json

from builders import UTC
from cardwatch.sources import alerts

GOOD = {"user_id": "user_1", "window_start": "2026-03-02T10:01:00.000Z",
        "window_end": "2026-03-02 10:11:00", "total_amount_60s": 12.5,
        "transaction_count_60s": 3, "distinct_devices_60s": 1, "geo_spread_km": 0,
        "risk_score": 40.25, "reason": "high_amount"}


def _messages(spark, payloads, received=None):
    t0 = dt.datetime(2026, 3, 2, 11, tzinfo=UTC)
    rows = [("k", p, i % 3, i, received[i] if received else t0 + dt.timedelta(seconds=i))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_key string, payload string, kafka_partition int, "
                                       "kafka_offset bigint, received_at timestamp")


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def test_errors_in_order(spark):
    # Payloads made up for the test; most are deliberately broken.
    payloads = [
        json.dumps(GOOD),
        json.dumps(dict(GOOD, extra_field=[1, 2])),
        '{"user_id": "user_1", "window_start": "2026-03-02T10:01',   # cut-off JSON
        "[1, 2]",
        _with(risk_score=...),
        _with(transaction_count_60s=3.5),
        _with(total_amount_60s="12.5"),
        _with(user_id="user 1"),
        _with(window_start="2026/03/02 10:01"),
        _with(reason="HIGH_AMOUNT"),
        _with(reason="nothing", risk_score=...),
        json.dumps(GOOD) + " {}",
        json.dumps(GOOD) + ", {}",
        " " + json.dumps(GOOD) + "\n",
    ]
    parsed = alerts.parse_alert_messages(_messages(spark, payloads))
    got = [r.error for r in parsed.orderBy("kafka_offset").collect()]
    assert got == [None, None, "malformed_json", "malformed_json", "missing_field", "bad_value",
                   "bad_value", "bad_value", "bad_value", "unknown_reason", "missing_field",
                   "malformed_json", "malformed_json", None]
    first = parsed.orderBy("kafka_offset").first()
    assert first.window_start == dt.datetime(2026, 3, 2, 10, 1)
    assert first.window_end == dt.datetime(2026, 3, 2, 10, 11)
    assert first.transaction_count == 3 and first.geo_spread_km == 0.0


def test_payload_round_trip(spark):
    alert = spark.createDataFrame(
        [("user_9", dt.datetime(2026, 3, 2, 10, 1, tzinfo=UTC),
          dt.datetime(2026, 3, 2, 10, 11, tzinfo=UTC), 9000.0, 3, 2, 111.0000001, 100.0,
          "structuring_burst")],
        "user_id string, window_start timestamp, window_end timestamp, total_amount double, "
        "transaction_count bigint, distinct_devices bigint, geo_spread_km double, "
        "risk_score double, reason string")
    msg = alerts.alert_payload(alert).first()
    body = json.loads(msg.msg_value)
    assert msg.msg_key == "user_9" and body["window_start"] == "2026-03-02T10:01:00.000Z"
    assert set(body) == {"user_id", "window_start", "window_end", "total_amount_60s",
                         "transaction_count_60s", "distinct_devices_60s", "geo_spread_km",
                         "risk_score", "reason"}
    parsed = alerts.parse_alert_messages(_messages(spark, [msg.msg_value])).first()
    assert parsed.error is None
    assert (parsed.user_id, parsed.total_amount, parsed.transaction_count, parsed.geo_spread_km,
            parsed.reason) == ("user_9", 9000.0, 3, 111.0000001, "structuring_burst")


def test_history_keeps_earliest_copy(spark):
    t = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    received = [t + dt.timedelta(minutes=5), t, t + dt.timedelta(minutes=1)]
    payloads = [_with(risk_score=1.0), _with(risk_score=2.0), _with(risk_score=3.0)]
    hist = alerts.alert_history(alerts.parse_alert_messages(_messages(spark, payloads, received)))
    rows = hist.collect()
    assert len(rows) == 1
    assert rows[0].risk_score == 2.0 and rows[0].calculated_at == dt.datetime(2026, 3, 2, 12)
    assert rows[0].window_date == dt.date(2026, 3, 2)
