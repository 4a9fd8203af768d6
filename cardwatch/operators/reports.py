"""Reports over alerts, landed rows and stored tables.

Each report is one or two aggregations. Where a per-entity pick is needed
(the most frequent reason of a user) it is folded into the same aggregate as
conditional counts rather than a second grouping, and reconciliations are a
single full outer join on the table key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.money import exact_sum
from cardwatch.functions.timecols import event_time_from_ms, utc_date, utc_hour
from cardwatch.operators.prepare import CLEAN_KEY, LANDED_ORDER, reject_reason
from cardwatch.operators.rules import REASONS

WATERMARK_MS = 600_000
DAY_MS = 86_400_000


def alert_reason_daily(alerts: DataFrame) -> DataFrame:
    """Per UTC day of window start and reason: alerts, users, mean and largest score."""
    return (alerts.groupBy(utc_date(F.col("window_start")).alias("day"), "reason")
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.count_distinct("user_id").alias("users"),
                       F.avg("risk_score").alias("avg_score"),
                       F.max("risk_score").alias("max_score")))


def user_risk_summary(alerts: DataFrame) -> DataFrame:
    """Per user: alerts, first and last window, top score and most frequent reason.

    Reason counts are six conditional counts in the same aggregate; the top
    reason is the first (in precedence order) whose count equals the largest.
    """
    counts = [F.count_if(F.col("reason") == r).alias(f"_n{i}") for i, r in enumerate(REASONS)]
    agg = alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"),
        F.max("risk_score").alias("max_score"),
        *counts)
    top_n = F.greatest(*[F.col(f"_n{i}") for i in range(len(REASONS))])
    top = F.when(F.col("_n0") == top_n, F.lit(REASONS[0]))
    for i, r in enumerate(REASONS[1:], start=1):
        top = top.when(F.col(f"_n{i}") == top_n, F.lit(r))
    return agg.select("user_id", "alerts", "first_window_start", "last_window_start",
                      "max_score", top.alias("top_reason"))


def late_arrivals(landed: DataFrame, watermark_ms: int = WATERMARK_MS) -> DataFrame:
    """Per landing hour: rows, rows later than the watermark delay, rows a day late, worst lag."""
    lateness = F.unix_millis(F.col("ingested_at")) - F.col("timestamp_ms")
    return (landed.select(utc_hour(F.col("ingested_at")).alias("ingest_hour"),
                          lateness.alias("_late"))
                  .groupBy("ingest_hour")
                  .agg(F.count(F.lit(1)).alias("landed_rows"),
                       F.count_if(F.col("_late") > watermark_ms).cast("long").alias("late_rows"),
                       F.count_if(F.col("_late") > DAY_MS).cast("long").alias("very_late_rows"),
                       F.max("_late").alias("max_lateness_ms")))


def dedup_audit(landed: DataFrame) -> DataFrame:
    """Per event day: landed rows, distinct rows, and rows kept by deduplication.

    Rows are hash-partitioned once on the dedup key (user, event second, id).
    That partitioning already clusters both the grouping by every column,
    which gives the distinct rows with their copy count, and the dedup
    window over those distinct rows, so neither adds an exchange. Ranking
    distinct rows keeps the same keys as ranking all rows, because tied
    copies are identical.
    """
    cols = landed.columns
    timed = landed.withColumn("_event_time", event_time_from_ms(F.col("timestamp_ms")))
    key = [c if c != "event_time" else "_event_time" for c in CLEAN_KEY]
    distinct = (timed.repartition(*key)
                     .groupBy(*cols, "_event_time")
                     .agg(F.count(F.lit(1)).alias("_copies")))
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in LANDED_ORDER])
    ranked = distinct.withColumn("_rank", F.row_number().over(w))
    return (ranked.groupBy(utc_date(F.col("_event_time")).alias("event_date"))
                  .agg(F.sum("_copies").cast("long").alias("landed_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"),
                       F.count_if(F.col("_rank") == 1).cast("long").alias("kept_rows")))


def _differs(a: Column, b: Column, rel: float) -> Column:
    return F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))


def alert_reconciliation(recomputed: DataFrame, stored: DataFrame, rel: float = 1e-6) -> DataFrame:
    """Missing, unexpected and changed alerts between recomputed and stored alerts."""
    key = ["user_id", "window_start"]
    cols = ["reason", "transaction_count", "distinct_devices", "total_amount", "geo_spread_km",
            "risk_score"]
    r = recomputed.select(*key, *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    s = stored.select(*key, *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_s"))
    j = r.join(s, key, "full_outer")
    changed = ((~F.col("r_reason").eqNullSafe(F.col("s_reason")))
               | (~F.col("r_transaction_count").eqNullSafe(F.col("s_transaction_count")))
               | (~F.col("r_distinct_devices").eqNullSafe(F.col("s_distinct_devices")))
               | _differs(F.col("r_total_amount"), F.col("s_total_amount"), rel)
               | _differs(F.col("r_geo_spread_km"), F.col("s_geo_spread_km"), rel)
               | _differs(F.col("r_risk_score"), F.col("s_risk_score"), rel))
    status = (F.when(F.col("_s").isNull(), F.lit("missing"))
               .when(F.col("_r").isNull(), F.lit("unexpected"))
               .when(F.coalesce(changed, F.lit(True)), F.lit("changed")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select(*key, "status", F.col("r_reason").alias("recomputed_reason"),
                     F.col("s_reason").alias("stored_reason"),
                     F.col("r_risk_score").alias("recomputed_score"),
                     F.col("s_risk_score").alias("stored_score")))


def rollup_reconciliation(recomputed: DataFrame, stored: DataFrame, tolerance: float = 0.005
                          ) -> DataFrame:
    """Missing, unexpected and changed merchant hours between two rollups."""
    key = ["merchant_id", "hour"]
    r = recomputed.select(*key, F.col("total_amount").alias("recomputed_total"),
                          F.col("transaction_count").alias("recomputed_count"),
                          F.lit(True).alias("_r"))
    s = stored.select(*key, F.col("total_amount").alias("stored_total"),
                      F.col("transaction_count").alias("stored_count"), F.lit(True).alias("_s"))
    j = r.join(s, key, "full_outer")
    changed = ((F.col("recomputed_count") != F.col("stored_count"))
               | (F.abs(F.col("recomputed_total") - F.col("stored_total")) > F.lit(tolerance)))
    status = (F.when(F.col("_s").isNull(), F.lit("missing"))
               .when(F.col("_r").isNull(), F.lit("unexpected"))
               .when(F.coalesce(changed, F.lit(True)), F.lit("changed")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select(*key, "status", "recomputed_total", "stored_total", "recomputed_count",
                     "stored_count"))


def alert_delay(history: DataFrame) -> DataFrame:
    """Per hour of arrival: alerts and the mean, least and largest delay after window end."""
    delay = (F.unix_micros(F.col("calculated_at")) - F.unix_micros(F.col("window_end"))) / 1e6
    return (history.select(utc_hour(F.col("calculated_at")).alias("hour"), delay.alias("_d"))
                   .groupBy("hour")
                   .agg(F.count(F.lit(1)).alias("alerts"),
                        F.avg("_d").alias("avg_delay_s"),
                        F.max("_d").alias("max_delay_s"),
                        F.min("_d").alias("min_delay_s")))


def clean_reject_counts(landed: DataFrame) -> DataFrame:
    """Per event day and reason: landed rows the clean step rejects (null day when no time)."""
    checked = landed.select(
        utc_date(event_time_from_ms(F.col("timestamp_ms"))).alias("event_date"),
        reject_reason().alias("reason"))
    return (checked.where(F.col("reason").isNotNull())
                   .groupBy("event_date", "reason")
                   .agg(F.count(F.lit(1)).alias("rows")))


def device_accounts(tx: DataFrame) -> DataFrame:
    """Per device fingerprint and UTC day: accounts using it, payments and their exact total.

    The reverse of device fan-out: one device paying for many accounts. The
    distinct count is planned per (device, day, account) first, so a busy
    device is combined map-side rather than gathered as a set.
    """
    return (tx.groupBy("device_fingerprint", F.col("event_date").alias("day"))
              .agg(F.count_distinct("user_id").alias("accounts"),
                   F.count(F.lit(1)).alias("payments"),
                   exact_sum("amount").alias("total_amount")))
