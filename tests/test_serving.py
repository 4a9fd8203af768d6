"""Serving queries: limits, ties, empty inputs and per-entity requests."""

import datetime as dt

import pytest

from builders import UTC, landed
from cardwatch.operators import prepare, serving

NOW = dt.datetime(2026, 3, 9, tzinfo=UTC)
HIST_DDL = ("user_id string, window_start timestamp, window_end timestamp, total_amount double, "
            "transaction_count bigint, distinct_devices bigint, geo_spread_km double, "
            "risk_score double, reason string, calculated_at timestamp, window_date date")


def _history(spark, rows):
    return spark.createDataFrame(rows, HIST_DDL)


def test_empty_inputs_give_zeros_and_null_time(spark):
    tx = prepare.clean_transactions(landed(spark, []))
    row = serving.throughput_summary(tx, _history(spark, []), NOW).first()
    assert tuple(row) == (0, 0, 0, None)
    assert tuple(serving.freshness_lag(tx, NOW).first()) == (None, None)


def test_summary_counts_without_upper_bound(spark):
    tx = prepare.clean_transactions(landed(spark, [
        {"transaction_id": "a", "time": NOW - dt.timedelta(seconds=60)},
        {"transaction_id": "b", "time": NOW + dt.timedelta(hours=1)},
        {"transaction_id": "c", "time": NOW - dt.timedelta(seconds=61)},
    ]))
    row = serving.throughput_summary(tx, _history(spark, []), NOW).first()
    assert row.transactions_total == 3 and row.transactions_last_minute == 2
    assert row.latest_event_time == "2026-03-09 01:00:00"
    assert serving.freshness_lag(tx, NOW).first().lag_ms == -3_600_000


def test_limits_are_checked(spark):
    h = _history(spark, [])
    for bad in (0, 101, "5", True):
        with pytest.raises(ValueError):
            serving.user_risk_history(h, bad)
    with pytest.raises(ValueError):
        serving.merchant_stats(h, 169)
    with pytest.raises(ValueError):
        serving.entity_lookup(prepare.clean_transactions(landed(spark, [])), "user_id", "bad id")


def test_history_order_and_timelines(spark):
    t = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    rows = []
    for i in range(5):
        ws = t + dt.timedelta(minutes=i)
        rows.append(("u1", ws, ws + dt.timedelta(minutes=10), 1.0, 1, 1, 0.0, float(i),
                     "high_amount", t + dt.timedelta(hours=1), ws.date()))
    top = serving.user_risk_history(_history(spark, rows), 3)
    got = [(r.rank, r.window_start.minute) for r in top.orderBy("rank").collect()]
    assert got == [(1, 4), (2, 3), (3, 2)]  # equal stamps: later window first
    merchant = spark.createDataFrame([], "merchant_id string, hour timestamp, "
                                         "total_amount double, transaction_count bigint, rank int")
    series = serving.timelines(merchant, top).orderBy("position").collect()
    assert [(r.position, r.value) for r in series] == [(1, 2.0), (2, 3.0), (3, 4.0)]


def test_one_entity_of_a_ranked_result(spark):
    t = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    rollup = spark.createDataFrame(
        [(m, t + dt.timedelta(hours=h), float(h), 1) for m in ("m1", "M1") for h in range(3)],
        "merchant_id string, hour timestamp, total_amount double, transaction_count bigint")
    top = serving.merchant_stats(rollup, 2)
    rows = serving.for_entity(top, "merchant_id", "m1").collect()
    assert {(r.merchant_id, r.rank) for r in rows} == {("m1", 1), ("m1", 2)}  # case kept
    with pytest.raises(ValueError):
        serving.for_entity(top, "merchant_id", "m1 ")
