"""Defaults, id checks, event time, deduplication and the clean table."""

import datetime as dt

from builders import UTC, landed
from cardwatch.operators import prepare
from cardwatch.plans.jobs import store_clean_transactions
from cardwatch.sources.tables import read_latest

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)


def test_event_time_floors_toward_the_past(spark):
    df = landed(spark, [{"timestamp_ms": 1772409608508}, {"timestamp_ms": -1},
                        {"timestamp_ms": -1000}, {"timestamp_ms": 999}])
    got = [r.event_time for r in prepare.event_times(df).orderBy("transaction_id").collect()]
    assert got == [dt.datetime(2026, 3, 2, 0, 0, 8), dt.datetime(1969, 12, 31, 23, 59, 59),
                   dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1)]


def test_valid_ids(spark):
    ids = ["user_1", "a" * 80, "a" * 81, "", "user 1", "user_1\n", "usér", "x-Y_9", None]
    df = landed(spark, [{"transaction_id": f"t{i}", "user_id": u} for i, u in enumerate(ids)])
    got = {r.user_id: (r.valid, r.bad_column) for r in prepare.flag_valid_ids(df).collect()}
    assert got["user_1"] == (True, None) and got["a" * 80] == (True, None)
    assert got["x-Y_9"] == (True, None)
    for bad in ["a" * 81, "", "user 1", "user_1\n", "usér", None]:
        assert got[bad] == (False, "user_id")
    merchant_bad = landed(spark, [{"merchant_id": "m!"}])
    assert prepare.flag_valid_ids(merchant_bad).first().bad_column == "merchant_id"


def test_defaults_only_fill_nulls(spark):
    df = landed(spark, [{"currency": None, "latitude": None, "longitude": 3.0},
                        {"currency": " usd", "latitude": 1.0, "longitude": None}])
    rows = prepare.apply_defaults(df).orderBy("transaction_id").collect()
    assert (rows[0].currency, rows[0].latitude, rows[0].longitude) == ("USD", 0.0, 3.0)
    assert (rows[1].currency, rows[1].latitude, rows[1].longitude) == (" usd", 1.0, 0.0)


def _copies(spark):
    return landed(spark, [
        {"transaction_id": "a", "amount": 1.0, "ingest_seq": 5, "ingested_at": T0},
        {"transaction_id": "a", "amount": 2.0, "ingest_seq": 9, "ingested_at": T0},
        {"transaction_id": "a", "amount": 3.0, "ingest_seq": 1,
         "ingested_at": T0 + dt.timedelta(minutes=1)},
        {"transaction_id": "a", "amount": 4.0, "ingest_seq": 2,
         "time": T0 + dt.timedelta(seconds=5)},
        {"transaction_id": "b", "amount": 5.0, "ingest_seq": 3},
        {"transaction_id": "b", "amount": 5.0, "ingest_seq": 3},
    ])


def test_dedup_keeps_last_inserted_per_second(spark):
    out = prepare.dedup_transactions(_copies(spark))
    got = sorted((r.transaction_id, r.amount) for r in out.collect())
    assert got == [("a", 3.0), ("a", 4.0), ("b", 5.0)]


def test_dedup_is_idempotent_and_order_free(spark):
    df = _copies(spark)
    once = prepare.dedup_transactions(df)
    twice = prepare.dedup_transactions(once.drop("event_time"))
    shuffled = prepare.dedup_transactions(df.repartition(3).orderBy("amount"))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_clean_rejects_and_store(spark, tmp_dir):
    df = landed(spark, [
        {"transaction_id": "ok"},
        {"transaction_id": "nan", "amount": float("nan")},
        {"transaction_id": "inf", "amount": float("-inf")},
        {"transaction_id": "badid", "user_id": "user!"},
        {"transaction_id": "nolocation", "location": None},
    ])
    clean, rejects = prepare.split_clean(df)
    assert [r.transaction_id for r in clean.collect()] == ["ok"]
    assert {r.transaction_id: r.reject_reason for r in rejects.collect()} == {
        "nan": "non_finite_amount", "inf": "non_finite_amount", "badid": "bad_user_id",
        "nolocation": "null_location"}
    table, quarantine = f"{tmp_dir}/t", f"{tmp_dir}/q"
    for _ in range(2):  # a rerun replaces the output for readers
        store_clean_transactions(df, table, quarantine)
    stored = read_latest(spark, table)
    assert stored.count() == 1 and read_latest(spark, quarantine).count() == 4
    assert "event_date" in stored.columns


def test_split_valid_ids(spark):
    df = landed(spark, [{"transaction_id": "a"}, {"transaction_id": "b", "user_id": "x y"},
                        {"transaction_id": "c", "merchant_id": None}])
    ok, bad = prepare.split_valid_ids(df)
    assert [r.transaction_id for r in ok.collect()] == ["a"]
    assert {r.transaction_id: r.bad_column for r in bad.collect()} == {
        "b": "user_id", "c": "merchant_id"}
