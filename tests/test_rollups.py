"""Merchant rollups: partial merges, replays and reconciliation."""

import datetime as dt

from pyspark.sql import functions as F

from builders import UTC, landed
from cardwatch.operators import prepare, reports, rollups
from cardwatch.sources import tables

H = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)


def _tx(spark):
    rows = [{"transaction_id": f"t{i}", "merchant_id": f"m{i % 3}", "amount": 0.1 * (i + 1),
             "time": H + dt.timedelta(minutes=7 * i)} for i in range(40)]
    return prepare.clean_transactions(landed(spark, rows))


def _partials_of(tx, batch_mod):
    with_batch = tx.withColumn("batch_id", F.abs(F.hash("transaction_id")) % batch_mod)
    parts = []
    for b in range(batch_mod):
        p = rollups.merchant_hourly(with_batch.where(F.col("batch_id") == b))
        parts.append(p.withColumn("batch_id", F.lit(b).cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_merged_partials_equal_full_rollup(spark):
    tx = _tx(spark)
    full = sorted(rollups.merchant_hourly(tx).collect())
    partials = _partials_of(tx, 4)
    replayed = partials.unionByName(partials.where("batch_id = 2"))  # a replayed batch
    assert sorted(rollups.merge_hourly_partials(replayed).collect()) == full


def test_merging_a_split_then_the_results(spark):
    partials = _partials_of(_tx(spark), 4)
    first = rollups.merge_hourly_partials(partials.where("batch_id < 2")).withColumn(
        "batch_id", F.lit(100).cast("long"))
    second = rollups.merge_hourly_partials(partials.where("batch_id >= 2")).withColumn(
        "batch_id", F.lit(101).cast("long"))
    again = rollups.merge_hourly_partials(first.unionByName(second))
    assert sorted(again.collect()) == sorted(rollups.merge_hourly_partials(partials).collect())


def test_reconciliation_statuses(spark):
    tx = _tx(spark)
    recomputed = rollups.merchant_hourly(tx)
    stored = recomputed.where("merchant_id != 'm0'").withColumn(
        "transaction_count",
        F.when(F.col("merchant_id") == "m1", F.col("transaction_count") + 1)
         .otherwise(F.col("transaction_count")))
    extra = spark.createDataFrame([("zz", H, 1.0, 1)], stored.schema)
    out = reports.rollup_reconciliation(recomputed, stored.unionByName(extra)).collect()
    statuses = {(r.merchant_id, r.status) for r in out}
    assert ("zz", "unexpected") in statuses
    assert {s for m, s in statuses if m == "m0"} == {"missing"}
    assert {s for m, s in statuses if m == "m1"} == {"changed"}
    assert not any(m == "m2" for m, _ in statuses)


def test_new_version_replaces_whole(spark, tmp_dir):
    tx = _tx(spark)
    first = rollups.merchant_hourly(tx)
    v1 = tables.write_version(first, tmp_dir, rollups.ROLLUP_KEY)
    v2 = tables.write_version(first.where("merchant_id = 'm1'"), tmp_dir, rollups.ROLLUP_KEY)
    assert v1 != v2 and tables.latest_version(spark, tmp_dir) == v2
    latest = tables.read_latest(spark, tmp_dir)
    assert {r.merchant_id for r in latest.collect()} == {"m1"}
    assert spark.read.parquet(v1).count() == first.count()  # nothing was deleted
