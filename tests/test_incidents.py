"""Incidents of several days, and exposure with payments at the edges of windows."""

import datetime as dt

from builders import UTC, landed
from cardwatch.operators import incidents, prepare, rules

START = dt.datetime(2024, 1, 1, 22, 55, tzinfo=UTC)
MINUTE = dt.timedelta(minutes=1)


def alerts(spark, windows):
    rows = [(user, START + a * MINUTE, START + b * MINUTE, score, reason) for user, a, b, score, reason in windows]
    return spark.createDataFrame(rows, "user_id string, window_start timestamp, window_end timestamp, "
                                       "risk_score double, reason string")


def found_at(rows, *columns):
    return sorted(tuple(r[c] for c in columns) for r in rows.collect())


def test_windows_that_touch_join_and_a_long_one_is_kept(spark):
    merged = incidents.merge_alerts(alerts(spark, [
        ("u", 0, 10, 5.0, "high_amount"), ("u", 10, 20, 9.0, "device_fanout"), ("u", 21, 31, 1.0, "high_amount"),
        ("v", 0, 5000, 1.0, "high_amount"), ("v", 3, 13, 2.0, "high_amount"), ("v", 4999, 5009, 1.0, "high_amount")]))
    assert found_at(merged, "user_id", "alerts", "top_risk_score", "reason", "incident_end") == [
        ("u", 1, 1.0, "high_amount", naive(31)), ("u", 2, 9.0, "device_fanout", naive(20)),
        ("v", 3, 2.0, "high_amount", naive(5009))]


def naive(minutes):
    return (START + minutes * MINUTE).astimezone().replace(tzinfo=None)


def test_payments_of_an_incident_of_several_days(spark):
    merged = incidents.merge_alerts(alerts(spark, [("u", 0, 6000, 1.0, "high_amount")]))
    times = [-1, 0, 1, 700, 700, 2900, 5999, 6000]
    payments = prepare.clean_transactions(landed(spark, [
        {"user_id": user, "time": START + t * MINUTE, "amount": 0.1, "merchant_id": f"m{t}", "transaction_id": f"{k}"}
        for user in ("u", "w") for k, t in enumerate(times)]))
    evidence = incidents.payments_behind(merged, payments)
    assert found_at(evidence, "user_id", "merchant_id") == sorted(("u", f"m{t}") for t in times[1:-1])
    total = incidents.alert_incidents(merged, evidence)
    assert found_at(total, "payments", "total_amount", "merchants", "devices") == [(6, 0.6, 5, 1)]
    exposure = incidents.merchant_alert_exposure(merged, payments)
    assert sum(r.payments for r in exposure.collect()) == 16
    assert sum(r.flagged_payments for r in exposure.collect()) == 6


def test_every_alert_lies_in_one_incident(spark):
    payments = prepare.clean_transactions(landed(spark, [
        {"time": START + k * k % 900 * MINUTE, "amount": 4500.0, "transaction_id": str(k)} for k in range(120)]))
    found = rules.risk_alerts(payments)
    merged = incidents.merge_alerts(found)
    assert sum(r.alerts for r in merged.collect()) == found.count() > 0
    spans = sorted((r.incident_start, r.incident_end) for r in merged.collect())
    assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))
