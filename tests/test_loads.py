"""Daily loads: the table equals one clean pass, repeats change nothing, a stopped run goes on."""

import datetime as dt

import pytest

from builders import UTC, landed
from cardwatch.operators import prepare, rollups
from cardwatch.plans.loads import LoadedTable
from cardwatch.sources.tables import read_table
from frames import data_dir

DAY = dt.timedelta(days=1)
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def same_as_clean(table, rows):
    clean = prepare.clean_transactions(rows)
    assert rows_of(table.transactions()) == rows_of(clean)
    assert rows_of(table.merchant_hours()) == rows_of(rollups.merchant_hourly(clean))


def test_given_payments(spark, tmp_dir):
    rows = read_table(spark, data_dir("odd"), "card_transactions")
    table = LoadedTable(spark, tmp_dir)
    table.load_new(rows)
    same_as_clean(table, rows)
    report = table.report().collect()
    assert sum(r.landed_rows for r in report) == rows.count()
    assert sum(r.inserted_rows for r in report) == table.transactions().count() == report[-1].table_rows


def test_what_each_load_changes(spark, tmp_dir):
    rows = landed(spark, [
        {"transaction_id": "a", "amount": 10.0, "time": NOON},
        {"transaction_id": "a", "amount": 11.0, "time": NOON, "ingested_at": NOON + 2 * DAY},   # corrected later
        {"transaction_id": "b", "amount": 0.1, "time": NOON, "ingested_at": NOON + 2 * DAY},    # late
        {"transaction_id": "c", "amount": 0.2, "time": NOON + 2 * DAY},
        {"transaction_id": "c", "amount": 0.2, "time": NOON + 2 * DAY, "ingest_seq": 3},        # a replayed row
        {"transaction_id": "d", "user_id": "no good!", "time": NOON + 2 * DAY},
        {"transaction_id": "e", "user_id": None, "time": NOON + 3 * DAY},                       # a day of rejects only
    ])
    table = LoadedTable(spark, tmp_dir)
    table.load_new(rows)
    day = lambda k: (NOON + k * DAY).date()
    expected = [(day(0), 1, 0, 1, 0, 1, 1, 10.0), (day(2), 5, 1, 2, 1, 2, 3, 11.3), (day(3), 1, 1, 0, 0, 0, 3, 11.3)]
    assert rows_of(table.report()) == expected
    same_as_clean(table, rows)
    # Loading days again, in any order, changes neither the table nor the report.
    for k in (2, 0):
        table.load(rows, day(k))
    same_as_clean(table, rows)
    assert rows_of(table.report()) == expected


def test_a_stopped_run_goes_on_after_its_last_complete_load(spark, tmp_dir, monkeypatch):
    from cardwatch.plans import loads

    rows = landed(spark, [{"transaction_id": str(k), "time": NOON + k % 3 * DAY} for k in range(9)])
    table = LoadedTable(spark, tmp_dir)
    table.load(rows, NOON.date())
    with monkeypatch.context() as m:
        def stop(*args, **fields):
            raise RuntimeError("stopped before the load was recorded")
        m.setattr(loads, "commit", stop)
        with pytest.raises(RuntimeError):
            table.load_new(rows)
    assert table.transactions().count() == 3
    table.load_new(rows)
    same_as_clean(table, rows)
    assert [r.landed_rows for r in table.report().collect()] == [3, 3, 3]


def test_nothing_landed(spark, tmp_dir):
    table = LoadedTable(spark, tmp_dir)
    table.load_new(landed(spark, [{}]).where("false"))
    assert table.report().count() == 0
    with pytest.raises(FileNotFoundError):
        table.transactions()
