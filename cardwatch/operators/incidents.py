"""Incidents: overlapping alerts of one account as one case, and the payments behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.money import exact_sum
from cardwatch.functions.timecols import utc_hour
from cardwatch.operators.rules import REASONS

EVIDENCE_KEY = ["user_id", "incident_start"]


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """One row per longest run of an account's alert windows that overlap or touch.

    An account has at most one alert for each minute, however many payments it
    makes, so its alerts fit one task.
    """
    in_order = Window.partitionBy("user_id").orderBy("window_start")
    latest_end = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("window_start") <= latest_end, 0).otherwise(1)
    rank = F.array_position(F.array(*map(F.lit, REASONS)), F.col("reason"))
    return (alerts.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
            .groupBy("user_id", "_run")
            .agg(F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"),
                 F.count("*").alias("alerts"), F.max("risk_score").alias("top_risk_score"),
                 F.min_by("reason", rank).alias("reason"))
            .drop("_run"))


def payments_behind(incidents: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment made during an incident of its account, with ``incident_start``.

    Incidents are listed under each clock hour they touch and meet the payments
    of that account and hour, so long incidents and busy accounts spread over tasks.
    """
    last = F.col("incident_end") - F.expr("INTERVAL 1 MICROSECOND")
    hours = incidents.select("user_id", "incident_start", "incident_end", F.explode(F.sequence(
        utc_hour("incident_start"), utc_hour(last), F.expr("INTERVAL 1 HOUR"))).alias("_hour"))
    return (payments.withColumn("_hour", utc_hour("event_time")).join(hours, ["user_id", "_hour"])
            .where("incident_start <= event_time AND event_time < incident_end").drop("_hour", "incident_end"))


def alert_incidents(incidents: DataFrame, evidence: DataFrame) -> DataFrame:
    """Incidents with what their payments add up to."""
    totals = evidence.groupBy(*EVIDENCE_KEY).agg(
        F.count("*").alias("payments"), exact_sum("amount").alias("total_amount"),
        F.count_distinct("merchant_id").alias("merchants"), F.count_distinct("device_fingerprint").alias("devices"))
    return incidents.join(totals, EVIDENCE_KEY).select(
        "user_id", "incident_start", "incident_end", "alerts", "top_risk_score", "reason", "payments",
        "total_amount", "merchants", "devices")


def merchant_alert_exposure(incidents: DataFrame, payments: DataFrame) -> DataFrame:
    """Per merchant and day: all payments, and those made while their account was alerting.

    Alert windows begin and end on whole minutes, and incidents of an account do
    not overlap; a payment is therefore flagged if its minute is one of theirs, and
    meets at most one.
    """
    minute = lambda t: F.floor(F.unix_seconds(t) / 60)
    covered = incidents.select("user_id", F.explode(F.sequence(
        minute("incident_start"), minute("incident_end") - 1)).alias("_minute"), F.lit(True).alias("_flagged"))
    flagged = F.col("_flagged").isNotNull()
    return (payments.select("user_id", "merchant_id", "event_date", "amount", minute("event_time").alias("_minute"))
            .join(covered, ["user_id", "_minute"], "left")
            .groupBy("merchant_id", "event_date")
            .agg(F.count("*").alias("payments"), exact_sum("amount").alias("total_amount"),
                 F.count_if(flagged).alias("flagged_payments"),
                 exact_sum(F.when(flagged, F.col("amount"))).alias("flagged_amount"),
                 F.count_distinct(F.when(flagged, F.col("user_id"))).alias("flagged_users"))
            .withColumn("flagged_share", F.col("flagged_payments") / F.col("payments")))
