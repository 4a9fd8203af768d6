"""Views of whole accounts: groups linked by shared devices, and the dashboard's overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.money import money_parts, money_total
from cardwatch.operators.components import components
from cardwatch.operators.hot_keys import join_table
from cardwatch.sources.tables import staged


def linked_accounts(payments: DataFrame) -> DataFrame:
    """The group of every account, connected through shared devices over any number of steps.

    Columns: ``user_id``, ``group_id`` (the smallest account id in the group),
    ``group_accounts`` and ``group_devices``. An account that shares no device is a
    group of one.

    A device ties all its accounts to the smallest of them, so one that serves a
    million accounts gives a million links and not their pairs.
    """
    used = staged(payments.select("user_id", "device_fingerprint").distinct(), "account-devices")
    devices = staged(used.groupBy("device_fingerprint").agg(F.min("user_id").alias("user_id")), "devices")
    owners = devices.select("device_fingerprint", F.col("user_id").alias("b"))
    links = join_table(used, owners, "device_fingerprint").select(F.col("user_id").alias("a"), "b")
    found = components(links).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    accounts = staged(used.select("user_id").distinct().join(found, "user_id", "left")
                      .select("user_id", F.coalesce("group_id", "user_id").alias("group_id")), "account-groups")
    device_groups = join_table(devices, accounts, "user_id").groupBy("group_id").agg(
        F.count("*").alias("group_devices"))
    sizes = (accounts.groupBy("group_id").agg(F.count("*").alias("group_accounts"))
             .join(device_groups, "group_id"))
    return join_table(accounts, sizes, "group_id").select("user_id", "group_id", "group_accounts", "group_devices")


def account_overview(payments: DataFrame, history: DataFrame) -> DataFrame:
    """One row per account found among the payments or in the alert history.

    Payments are combined per account, merchant and device where they are read;
    only those rows are shuffled, so an account with a large share of all payments
    costs no more than others. An account without payments has zeros and null
    times, one without alerts a zero and nulls.
    """
    combined = payments.groupBy("user_id", "merchant_id", "device_fingerprint").agg(
        F.count("*").alias("n"), *money_parts("amount"), F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    paid = combined.groupBy("user_id").agg(
        F.sum("n").alias("payments"), money_total().alias("total_amount"),
        F.count_distinct("merchant_id").alias("merchants"), F.count_distinct("device_fingerprint").alias("devices"),
        F.min("first").alias("first_payment"), F.max("last").alias("last_payment"))
    alerted = history.groupBy("user_id").agg(
        F.count("*").alias("alerts"), F.max("risk_score").alias("top_risk_score"),
        F.max(F.struct("window_start", "reason")).alias("latest"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return paid.join(alerted, "user_id", "full").select(
        "user_id", none("payments"), F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        none("merchants"), none("devices"), "first_payment", "last_payment", none("alerts"), "top_risk_score",
        F.col("latest.window_start").alias("last_alert_start"), F.col("latest.reason").alias("last_reason"))
