"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
TX_DDL = ("transaction_id string, user_id string, amount double, currency string, "
          "merchant_id string, location string, latitude double, longitude double, "
          "device_fingerprint string, timestamp_ms bigint, ingest_seq bigint, ingested_at timestamp")


def ms(t: dt.datetime) -> int:
    return int(round(t.timestamp() * 1000))


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed transaction rows; unspecified fields get ordinary values."""
    base = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
    out = []
    for i, r in enumerate(rows):
        t = r.get("time", base)
        out.append((
            r.get("transaction_id", f"t{i}"), r.get("user_id", "u1"), r.get("amount", 10.0),
            r.get("currency", "USD"), r.get("merchant_id", "m1"), r.get("location", "here"),
            r.get("latitude", 0.0), r.get("longitude", 0.0), r.get("device_fingerprint", "a"),
            r.get("timestamp_ms", ms(t)), r.get("ingest_seq", i),
            r.get("ingested_at", t + dt.timedelta(seconds=1)),
        ))
    return spark.createDataFrame(out, TX_DDL)
