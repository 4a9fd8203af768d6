"""Queries the dashboards and the API serve: summaries, top-k per entity, lookups.

Every query takes the instant ``now`` as an argument rather than reading the
wall clock, so results repeat. Top-k per entity is a ``row_number`` window
filtered by rank, which Spark plans as a partial group limit before the
shuffle; a request for one entity is the same query filtered on its id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.ids import check_id_param, check_range_param
from cardwatch.functions.timecols import UTC_TEXT

ARCHIVE_COLUMNS = ["user_id", "merchant_id", "amount", "currency", "location", "latitude",
                   "longitude", "event_time"]


def _ts(now: dt.datetime) -> F.Column:
    if now.tzinfo is None:
        raise ValueError("now must be timezone-aware")
    return F.lit(now.astimezone(dt.timezone.utc)).cast("timestamp")


def recent_rows(df: DataFrame, column: str, now: dt.datetime, interval: dt.timedelta) -> DataFrame:
    """Rows with ``column >= now - interval``; inclusive and with no upper bound."""
    return df.where(F.col(column) >= _ts(now - interval))


def throughput_summary(tx: DataFrame, history: DataFrame, now: dt.datetime) -> DataFrame:
    """One row: all transactions, those of the last minute, alerts of the last hour, latest time.

    Both inputs are scanned once into a single global aggregate.
    """
    rows = (tx.select(F.lit(True).alias("_is_tx"), F.col("event_time").alias("_t"))
              .unionByName(history.select(F.lit(False).alias("_is_tx"),
                                          F.col("calculated_at").alias("_t"))))
    return rows.agg(
        F.count_if(F.col("_is_tx")).cast("long").alias("transactions_total"),
        F.count_if(F.col("_is_tx") & (F.col("_t") >= _ts(now - dt.timedelta(minutes=1))))
         .cast("long").alias("transactions_last_minute"),
        F.count_if(~F.col("_is_tx") & (F.col("_t") >= _ts(now - dt.timedelta(hours=1))))
         .cast("long").alias("anomalies_last_hour"),
        F.date_format(F.max(F.when(F.col("_is_tx"), F.col("_t"))), UTC_TEXT)
         .alias("latest_event_time"),
    )


def freshness_lag(tx: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest event time and how many milliseconds it trails ``now`` (null when empty)."""
    latest = F.max("event_time")
    return tx.agg(latest.alias("latest_event_time"),
                  (F.unix_millis(_ts(now)) - F.unix_millis(latest)).alias("lag_ms"))


def top_k_per(df: DataFrame, key: str, order: list[F.Column], k: int) -> DataFrame:
    """The ``k`` first rows of each ``key`` by ``order``, with their ``rank`` (1 = first)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def merchant_stats(rollup: DataFrame, limit: int = 24) -> DataFrame:
    """Each merchant's ``limit`` latest hours, newest first."""
    check_range_param(limit, 1, 168, "limit")
    return top_k_per(rollup, "merchant_id", [F.col("hour").desc()], limit).select(
        "merchant_id", "hour", "total_amount", "transaction_count", "rank")


def user_risk_history(history: DataFrame, limit: int = 20) -> DataFrame:
    """Each user's ``limit`` latest stored alerts by calculated_at, then window_start."""
    check_range_param(limit, 1, 100, "limit")
    order = [F.col("calculated_at").desc(), F.col("window_start").desc()]
    return top_k_per(history, "user_id", order, limit).select(
        "user_id", "window_start", "window_end", "total_amount", "transaction_count",
        "distinct_devices", "geo_spread_km", "risk_score", "reason", "calculated_at", "rank")


def for_entity(df: DataFrame, key: str, value: str) -> DataFrame:
    """One entity's rows of a per-entity result; the id is checked first."""
    check_id_param(value, key)
    return df.where(F.col(key) == F.lit(value))


def timelines(merchant_top: DataFrame, user_top: DataFrame) -> DataFrame:
    """Latest rows per entity put back in ascending time order, numbered from the oldest.

    The top-k rows are already ordered newest first by rank, so the ascending
    position is ``count - rank + 1``; the count is a window over the same
    partitioning, so no new shuffle is needed.
    """
    def series(df: DataFrame, name: str, key: str, ts: str, value: str) -> DataFrame:
        n = F.count(F.lit(1)).over(Window.partitionBy(key))
        return df.select(F.lit(name).alias("series"), F.col(key).alias("entity_id"),
                         F.col(ts).alias("ts"), F.col(value).cast("double").alias("value"),
                         (n - F.col("rank") + 1).cast("int").alias("position"))

    return (series(merchant_top, "merchant_amount", "merchant_id", "hour", "total_amount")
            .unionByName(series(user_top, "user_risk", "user_id", "calculated_at", "risk_score")))


def entity_lookup(tx: DataFrame, key: str, value: str) -> DataFrame:
    """One account's (or merchant's) clean rows with the id and the archive columns."""
    check_id_param(value, key)
    return tx.where(F.col(key) == F.lit(value)).select("transaction_id", *ARCHIVE_COLUMNS)
