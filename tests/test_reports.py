"""Reports on a few rows each, against values worked out by hand."""

import datetime as dt

from builders import UTC, landed
from cardwatch.operators import metrics, prepare, reports, rules, serving

DAY = dt.datetime(2026, 3, 2, tzinfo=UTC)
ALERTS = ("user_id string, window_start timestamp, window_end timestamp, total_amount double, "
          "transaction_count long, distinct_devices long, geo_spread_km double, risk_score double, reason string")


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def alert(user, hours, score, reason, total=9000.0):
    return user, at(hours), at(hours) + dt.timedelta(minutes=10), total, 3, 1, 0.0, score, reason


def rows(df, *columns):
    """Rows as tuples, times in UTC."""
    plain = lambda v: v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v
    return sorted((tuple(map(plain, r)) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_alerts_by_day_and_reason(spark):
    df = spark.createDataFrame([alert("a", 1, 2.0, "high_amount"), alert("a", 23.9, 4.0, "high_amount"),
                                alert("b", 2, 6.0, "high_amount"), alert("b", 24, 1.0, "device_fanout")], ALERTS)
    assert rows(reports.alert_reason_daily(df)) == [
        (DAY.date(), "high_amount", 3, 2, 4.0, 6.0),
        (at(24).date(), "device_fanout", 1, 1, 1.0, 1.0)]


def test_account_profile_breaks_ties_by_precedence(spark):
    df = spark.createDataFrame([alert("a", 5, 2.0, "high_amount"), alert("a", 1, 3.0, "device_fanout"),
                                alert("b", 1, 1.0, "device_fanout"), alert("b", 2, 1.0, "high_amount"),
                                alert("b", 3, 1.0, "high_amount")], ALERTS)
    assert rows(reports.user_risk_summary(df)) == [
        ("a", 2, at(1), at(5), 3.0, "device_fanout"),
        ("b", 3, at(1), at(3), 1.0, "high_amount")]


def test_reconciliation_names_every_difference(spark):
    same = alert("same", 1, 2.0, "high_amount")
    recomputed = [same, alert("new", 1, 2.0, "high_amount"), alert("moved", 1, 2.0, "high_amount")]
    stored = [same, alert("old", 1, 3.0, "high_amount"), alert("moved", 1, 2.5, "high_amount")]
    found = reports.alert_reconciliation(spark.createDataFrame(recomputed, ALERTS), spark.createDataFrame(stored, ALERTS))
    assert rows(found, "user_id", "status", "recomputed_score", "stored_score") == [
        ("moved", "changed", 2.0, 2.5), ("new", "missing", 2.0, None), ("old", "unexpected", None, 3.0)]


def test_alert_delay_by_hour_of_arrival(spark):
    df = spark.createDataFrame([(at(1), at(1.5)), (at(1), at(1.75)), (at(1), at(2))],
                               "window_end timestamp, calculated_at timestamp")
    assert rows(reports.alert_delay(df)) == [(at(1), 2, 2250.0, 2700.0, 1800.0), (at(2), 1, 3600.0, 3600.0, 3600.0)]


def test_late_arrivals_count_beyond_the_watermark(spark):
    late = [dt.timedelta(minutes=10), dt.timedelta(minutes=10, milliseconds=1), dt.timedelta(hours=24, milliseconds=1)]
    df = landed(spark, [{"time": at(30) - x, "ingested_at": at(30)} for x in late])
    assert rows(reports.late_arrivals(df)) == [(at(30), 3, 2, 1, 86_400_001)]


def test_dedup_audit_separates_copies_from_corrections(spark):
    first = {"transaction_id": "t", "time": at(1), "ingest_seq": 1}
    df = landed(spark, [first, first, dict(first, amount=5.0, ingest_seq=2), {"transaction_id": "u", "time": at(25)}])
    assert rows(reports.dedup_audit(df)) == [(DAY.date(), 3, 2, 1), (at(25).date(), 1, 1, 1)]


def test_rejects_by_day_and_first_reason(spark):
    df = landed(spark, [{"time": at(1), "user_id": "a b", "amount": float("nan")}, {"time": at(2), "user_id": "a b"},
                        {"time": at(3)}, {"timestamp_ms": None, "time": at(1)}])
    # A row without a time has no day; timestamp_ms=None stands for a producer's fault made up here.
    assert rows(reports.clean_reject_counts(df)) == [
        (None, "null_timestamp_ms", 1), (DAY.date(), "bad_user_id", 1), (DAY.date(), "non_finite_amount", 1)]


def test_accounts_per_device(spark):
    tx = prepare.clean_transactions(landed(spark, [
        {"user_id": "a", "time": at(1), "amount": 0.1}, {"user_id": "b", "time": at(2), "amount": 0.2},
        {"user_id": "b", "time": at(3), "amount": 0.3}, {"user_id": "b", "time": at(24), "amount": 1.0}]))
    assert rows(reports.device_accounts(tx)) == [("a", DAY.date(), 2, 3, 0.6), ("a", at(24).date(), 1, 1, 1.0)]


def test_account_lookup_and_recent_rows(spark):
    tx = prepare.clean_transactions(landed(spark, [{"user_id": "a", "time": at(1), "currency": None},
                                                   {"user_id": "b", "time": at(2)}, {"user_id": "a", "time": at(3)}]))
    assert rows(serving.entity_lookup(tx, "user_id", "a")) == [
        (t, "a", "m1", 10.0, "USD", "here", 0.0, 0.0, at(h)) for t, h in (("t0", 1), ("t2", 3))]
    recent = serving.recent_rows(tx, "event_time", at(3), dt.timedelta(hours=1))
    assert rows(recent, "transaction_id") == [("t1",), ("t2",)]


def test_requests_and_error_share(spark):
    log = spark.createDataFrame(
        [(at(1), "GET", "/a", s) for s in ("200", "200", "404", "503", "x")] + [(at(2), "POST", "/a", "200")],
        "ts timestamp, method string, path string, status string")
    assert rows(metrics.request_counts(log)) == [
        ("GET", "/a", "200", 2), ("GET", "/a", "404", 1), ("GET", "/a", "503", 1), ("GET", "/a", "x", 1),
        ("POST", "/a", "200", 1)]
    assert rows(metrics.route_error_ratio(log)) == [("/a", at(1), 5, 1, 1, 0.4), ("/a", at(2), 1, 0, 0, 0.0)]


def test_backtest_counts_windows_under_each_setting(spark):
    features = spark.createDataFrame(
        [("a", 7000.0, 1, 1, 7000.0), ("a", 9000.0, 1, 1, 9000.0), ("b", 100.0, 5, 3, 50.0)],
        "user_id string, total_amount double, transaction_count long, distinct_devices long, max_amount double")
    still = features.selectExpr("*", "0D AS lat_spread", "0D AS lon_spread", "0L AS time_span_s")
    found = {(r.amount_threshold, r.count_threshold, r.device_threshold, r.reason): (r.windows, r.users)
             for r in rules.rule_backtest(still).collect()}
    assert len(found) == 27 * 7
    assert found[6000.0, 5, 3, "high_amount"] == (2, 1)
    assert found[8000.0, 5, 3, "high_amount"] == (1, 1)
    assert found[8000.0, 5, 3, "device_fanout"] == (1, 1)
    assert found[8000.0, 5, 4, "high_transaction_velocity"] == (1, 1)
    assert found[10000.0, 6, 4, "any"] == (0, 0)
    assert found[6000.0, 4, 2, "any"] == (3, 2)
