"""Archive exports and reads of a folder of mixed exports."""

import datetime as dt
import decimal

import pytest

from builders import UTC, landed
from cardwatch.operators import prepare
from cardwatch.sources import archive

NOW = dt.datetime(2026, 3, 9, tzinfo=UTC)


def test_folder_of_mixed_exports(spark, tmp_dir):
    t = dt.datetime(2026, 3, 8, 23, 30, tzinfo=UTC)
    doubles = spark.createDataFrame(
        [("u1", "m1", 1.25, "USD", "A", 1.0, 2.0, t)],
        "user_id string, merchant_id string, amount double, currency string, location string, "
        "latitude double, longitude double, event_time timestamp")
    doubles.write.parquet(f"{tmp_dir}/a.parquet")
    # Reordered columns, decimals instead of doubles and no currency column.
    decimals = spark.createDataFrame(
        [(t, "B", decimal.Decimal("1.25"), decimal.Decimal("-3.500000"),
          decimal.Decimal("4.000000"), "m2", "u1")],
        "event_time timestamp, location string, amount decimal(10,2), latitude decimal(9,6), "
        "longitude decimal(9,6), merchant_id string, user_id string")
    decimals.write.parquet(f"{tmp_dir}/b.parquet")
    doubles.limit(0).write.parquet(f"{tmp_dir}/empty.parquet")
    doubles.write.parquet(f"{tmp_dir}/overlap.parquet")
    rows = archive.read_archive_folder(spark, tmp_dir).collect()
    assert len(rows) == 3
    by_file = {r.export_file: r for r in rows}
    assert by_file["b.parquet"].amount == 1.25 and by_file["b.parquet"].currency is None
    assert by_file["b.parquet"].latitude == -3.5
    assert by_file["a.parquet"].currency == "USD"
    audit = archive.user_audit(archive.read_archive_folder(spark, tmp_dir), "u1").collect()
    assert len(audit) == 3  # overlapping exports keep every copy
    with pytest.raises(ValueError):
        archive.user_audit(archive.read_archive_folder(spark, tmp_dir), "u1;drop")


def test_export_names_ranges_and_writes_empty(spark, tmp_dir):
    tx = prepare.clean_transactions(landed(spark, [
        {"transaction_id": "in", "time": NOW - dt.timedelta(minutes=30)},
        {"transaction_id": "late", "time": NOW + dt.timedelta(minutes=5)},
        {"transaction_id": "old", "time": NOW - dt.timedelta(minutes=61)},
    ]))
    res = archive.export_recent(tx, tmp_dir, NOW, 60)
    assert res.records == 2 and res.path.endswith(
        "transactions_20260308T230000Z_20260309T000000Z.parquet")
    written = spark.read.parquet(res.path)
    assert written.columns == archive.ARCHIVE_COLUMNS and written.count() == 2
    again = archive.export_recent(tx, tmp_dir, NOW, 60)
    assert again.path.rsplit("/", 1)[1] == res.path.rsplit("/", 1)[1]
    assert spark.read.parquet(res.path).count() == 2  # the earlier export stays as it was
    assert archive.read_archive_folder(spark, tmp_dir).count() == 2  # but only the later one counts
    empty = archive.export_recent(tx, tmp_dir, NOW + dt.timedelta(days=30), 1)
    assert empty.records == 0
    assert spark.read.parquet(empty.path).columns == archive.ARCHIVE_COLUMNS
    for bad in (0, 1441):
        with pytest.raises(ValueError):
            archive.export_recent(tx, tmp_dir, NOW, bad)


def test_one_footer_is_read_for_each_write(spark, tmp_dir):
    forms = ["1 AS amount", "1.5D AS amount, 'u' AS user_id", "2.5D AS amount", "CAST(3 AS DECIMAL(9,2)) AS amount"]
    for k, form in enumerate(forms * 2):
        spark.sql(f"SELECT {form}").write.parquet(f"{tmp_dir}/{k}.parquet")
    spark.range(8, numPartitions=8).selectExpr("4D AS amount").write.parquet(f"{tmp_dir}/many.parquet")
    found = archive.read_archive_folder(spark, tmp_dir)
    assert sorted(r.amount for r in found.collect()) == [1.0, 1.0, 1.5, 1.5, 2.5, 2.5, 3.0, 3.0, *[4.0] * 8]
    assert found.where("user_id = 'u'").count() == 2
    groups = archive.schema_groups(spark, found.inputFiles())
    assert sorted(len(files) for _, files in groups) == [2, 2, 2, 10]


def test_empty_archive_folder(spark, tmp_dir):
    out = archive.read_archive_folder(spark, tmp_dir)
    assert out.count() == 0 and out.columns == ["export_file", *archive.ARCHIVE_COLUMNS]


def test_consolidation_keeps_one_exports_copies(spark, tmp_dir):
    import datetime as dt
    from cardwatch.sources.tables import latest_version

    t = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    row = lambda file, day, amount=5.0, currency="USD", user="u", lat=0.0: (
        file, t + dt.timedelta(days=day), user, "m", amount, currency, f"from {file} {day}", lat, 1.0, t)
    nan = float("nan")
    rows = [row("a", 1), row("a", 1), row("b", 2),                                   # most copies
            row("a", 1, 7.0, None), row("b", 1, 7.0), row("c", 0, 7.0),              # fewest absent, then latest
            row("a", 1, nan, lat=0.0), row("b", 2, nan, lat=-0.0),                   # copies of each other
            row("a", 1, user=None), row("b", 1, user=None)]                          # a tie up to the file name
    archived = spark.createDataFrame(rows, "export_file string, exported_at timestamp, user_id string, merchant_id "
                                           "string, amount double, currency string, location string, latitude double, "
                                           "longitude double, event_time timestamp")
    for _ in range(2):  # a rerun replaces the archive
        archive.write_consolidated(archived, tmp_dir)
    found = archive.read_archive_folder(spark, latest_version(spark, tmp_dir)).collect()
    assert sorted(r.location for r in found) == ["from a 1", "from a 1", "from b 1", "from b 1", "from b 2"]
    assert sorted(r.exports for r in archive.consolidate(archived).collect()) == [2, 2, 2, 2, 3]
