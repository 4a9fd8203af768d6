"""Serving from stored tables.

:func:`refresh` lands a folder's payments and alerts once, as tables below a
root folder. The other functions answer from those tables, as often as asked,
without checking or deduplicating anything again; they return what the jobs
of the same names compute from the landed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import accounts, metrics, rollups, serving
from cardwatch.plans.jobs import store_alert_history, store_clean_transactions
from cardwatch.session import fresh_dir, use_utc
from cardwatch.sources.alerts import parse_alert_messages
from cardwatch.sources.tables import read_latest, read_table, write_version


def refresh(spark: SparkSession, folder: str, root: str) -> None:
    """Store new versions of the clean table, the alert history and the merchant rollup."""
    use_utc(spark)
    store_clean_transactions(read_table(spark, folder, "card_transactions"), f"{root}/transactions",
                             f"{root}/rejected_transactions")
    store_alert_history(parse_alert_messages(read_table(spark, folder, "alert_messages")), f"{root}/alerts",
                        f"{root}/rejected_alerts")
    write_version(rollups.merchant_hourly(transactions(spark, root)), f"{root}/merchant_hours", rollups.ROLLUP_KEY)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean transactions."""
    return read_latest(spark, f"{root}/transactions")


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """The stored alert history."""
    return read_latest(spark, f"{root}/alerts")


def merchant_hours(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly merchant totals."""
    return read_latest(spark, f"{root}/merchant_hours").select(*rollups.ROLLUP_COLUMNS)


def throughput_summary(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    """Transactions, those of the last minute, alerts of the last hour, latest time."""
    return serving.throughput_summary(transactions(spark, root), alerts(spark, root), now)


def freshness_lag(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    """Lag of the newest stored payment."""
    return serving.freshness_lag(transactions(spark, root), now)


def entity_lookup(spark: SparkSession, root: str, user_id: str) -> DataFrame:
    """One account's payments; the table's sort order skips most of each file."""
    return serving.entity_lookup(transactions(spark, root), "user_id", user_id)


def user_risk_history(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Each account's latest alerts, newest first, ranked."""
    return serving.user_risk_history(alerts(spark, root), limit)


def merchant_stats(spark: SparkSession, root: str, limit: int = 24) -> DataFrame:
    """Each merchant's latest hours, newest first, ranked."""
    return serving.merchant_stats(merchant_hours(spark, root), limit)


def throughput_gauge_series(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The three throughput gauges every 10 seconds over the range."""
    return metrics.throughput_gauge_series(spark, transactions(spark, root), alerts(spark, root), start, end)


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each account's payments and alerts in one row."""
    return accounts.account_overview(transactions(spark, root), alerts(spark, root))


def overview_of_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the landed payments and alerts of ``folder``, then answer the account overview from the stored tables."""
    root = fresh_dir(spark, "account_overview")
    refresh(spark, folder, root)
    return account_overview(spark, root)
