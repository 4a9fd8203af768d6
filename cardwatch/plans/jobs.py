"""Whole jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables, reads
what it needs and returns a DataFrame. Jobs that must store something (a
table, a quarantine, an export) write it under the session's shared folder
and return the stored rows, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, RiskConfig
from cardwatch.functions.timecols import utc_date, utc_hour
from cardwatch.operators import features as feat
from cardwatch.operators import accounts, incidents, metrics, prepare, reports, rollups, rules, serving
from cardwatch.plans.loads import LoadedTable
from cardwatch.session import fresh_dir, use_utc
from cardwatch.sources import alerts, archive, frames
from cardwatch.sources.tables import read_latest, read_table, staged, write_plain_version, write_version

# Report instant and series range of the job defaults: the end of the data
# week and the week itself.
REPORT_NOW = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
SERIES_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SERIES_END = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "card_transactions")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions of the landed table (not stored)."""
    return prepare.clean_transactions(_transactions(spark, folder))


def _features(spark: SparkSession, folder: str, config: RiskConfig,
              devices: str = "exact") -> DataFrame:
    return feat.user_window_features(clean(spark, folder), config, devices)


# --- landing and preparation -------------------------------------------------

def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every landed row: epoch milliseconds floored to whole seconds."""
    return prepare.event_times(_transactions(spark, folder))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with USD for an absent currency and 0.0 for absent coordinates."""
    return prepare.apply_defaults(_transactions(spark, folder))


def valid_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows flagged by whether their account and merchant ids are well formed."""
    return prepare.flag_valid_ids(_transactions(spark, folder))


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The last landed copy of every (account, event second, id), without validation."""
    return prepare.dedup_transactions(_transactions(spark, folder))


def store_clean_transactions(landed: DataFrame, table_root: str, rejects_root: str,
                             order: list[str] | None = None) -> str:
    """Write a new version of the clean table (by event day, sorted by key) and its quarantine.

    One range shuffle on (day, user, event time, id) serves both the dedup
    window and the sorted, day-partitioned write. Returns the version path.
    """
    clean_rows, rejects = prepare.split_clean(landed, order or prepare.LANDED_ORDER,
                                              partition_by_day=True)
    path = write_version(clean_rows, table_root, prepare.CLEAN_KEY, "event_date", presorted=True)
    write_plain_version(rejects, rejects_root)
    return path


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Land card transactions as the clean table; rejected rows go to a quarantine."""
    landed = _transactions(spark, folder)
    out = fresh_dir(spark, "clean_transactions")
    store_clean_transactions(landed, f"{out}/transactions", f"{out}/rejects")
    return read_latest(spark, f"{out}/transactions").select(*prepare.CLEAN_COLUMNS)


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing day into a stored table and its merchant totals; report what each load changed."""
    landed = _transactions(spark, folder)
    table = LoadedTable(spark, fresh_dir(spark, "daily_load"))
    table.load_new(landed)
    return table.report()


# --- features and rules --------------------------------------------------------

def user_window_features(spark: SparkSession, folder: str,
                         config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-account features of every 10-minute window sliding by one minute."""
    return _features(spark, folder, config)


def approx_distinct_devices(spark: SparkSession, folder: str,
                            config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct devices per window with a bounded sketch per group (HyperLogLog++)."""
    f = _features(spark, folder, config, "approx")
    return f.select("user_id", "window_start",
                    F.col("distinct_devices").alias("distinct_devices_approx"))


def _features_geo(spark: SparkSession, folder: str, config: RiskConfig) -> DataFrame:
    return rules.with_geo_speed(_features(spark, folder, config), config)


def geo_spread(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bounding-box diagonal in km of each account window's positions."""
    return _features_geo(spark, folder, config).select("user_id", "window_start", "geo_spread_km")


def travel_speed(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Implied travel speed of each account window: spread over first-to-last time."""
    return _features_geo(spark, folder, config).select(
        "user_id", "window_start", "geo_spread_km", "time_span_s", "speed_kmh")


def impossible_travel(spark: SparkSession, folder: str,
                      config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows whose implied speed reaches the impossible-travel limit."""
    return _features_geo(spark, folder, config).select(
        "user_id", "window_start", "speed_kmh",
        rules.impossible_travel(config).alias("impossible_travel"))


def structuring(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with several payments reaching the structuring total, each under the ceiling."""
    f = _features(spark, folder, config)
    return f.select("user_id", "window_start", rules.structuring_flag(config).alias("structuring"))


def device_fanout(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows using at least the device threshold of distinct devices."""
    f = _features(spark, folder, config)
    return f.select("user_id", "window_start", "distinct_devices",
                    rules.device_fanout(config).alias("device_fanout"))


def high_amount(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows whose exact amount total reaches the amount threshold."""
    f = _features(spark, folder, config)
    return f.select("user_id", "window_start", "total_amount",
                    rules.high_amount(config).alias("high_amount"))


def high_velocity(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with at least the count threshold of payments."""
    f = _features(spark, folder, config)
    return f.select("user_id", "window_start", "transaction_count",
                    rules.high_velocity(config).alias("high_velocity"))


def anomaly_filter(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows where at least one trigger holds, with their features."""
    f = _features(spark, folder, config)
    return rules.anomaly_filter(f, config).select(
        "user_id", "window_start", "window_end", "total_amount", "transaction_count",
        "distinct_devices", "max_amount", "geo_spread_km", "speed_kmh", "structuring")


def risk_score(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Risk score of every account window."""
    f = _features(spark, folder, config)
    return rules.scored_windows(f, config).select("user_id", "window_start", "risk_score")


def alert_reason(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reason of every alerting window, by trigger precedence."""
    f = _features(spark, folder, config)
    return rules.alerts_from_features(f, config).select("user_id", "window_start", "reason")


def _alerts(spark: SparkSession, folder: str, config: RiskConfig | None) -> DataFrame:
    """Alerts under ``config``, else under the session's thresholds."""
    config = config or RiskConfig.from_session(spark)
    return rules.alerts_from_features(_features(spark, folder, config), config)


def risk_alerts(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Flagship: scored, explained alerts of every user's sliding windows.

    Thresholds come from ``config``, else from the session's settings.
    """
    return _alerts(spark, folder, config)


def risk_alerts_approx_devices(spark: SparkSession, folder: str,
                               config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Risk alerts with devices counted by a bounded sketch, as a stream would keep them."""
    return rules.alerts_from_features(_features(spark, folder, config, "approx"), config)


def rule_backtest(spark: SparkSession, folder: str, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert windows and accounts per reason for every setting of a threshold grid."""
    return rules.rule_backtest(_features(spark, folder, config), config)


# --- payment topic frames -------------------------------------------------------

def _frames(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "transaction_frames")


def _decoded_frames(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "schema_registry")
    return frames.decode_frames(_frames(spark, folder), frames.load_writer_schemas(registry))


def unframe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Magic byte, schema id and body of every payment message of at least 5 bytes."""
    return frames.unframe_messages(_frames(spark, folder))


def avro_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Payments decoded from the topic with each message's writer schema, redeliveries included."""
    return frames.decoded_transactions(_decoded_frames(spark, folder))


def frame_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Payment messages that do not decode, with the first check they fail."""
    return frames.rejected_frames(_decoded_frames(spark, folder))


def frame_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of payment messages by decode outcome, to watch producers."""
    decoded = _decoded_frames(spark, folder)
    return (decoded.groupBy(utc_hour(F.col("broker_ts")).alias("hour"),
                            frames.frame_outcomes(decoded).alias("outcome"))
                   .agg(F.count(F.lit(1)).alias("frames")))


def store_clean_frames(decoded: DataFrame, table_root: str, rejects_root: str) -> str:
    """New clean-table version from decoded frames (last arrival wins) plus all rejects."""
    tx = frames.decoded_transactions(decoded)
    clean_rows, bad_rows = prepare.split_clean(tx, frames.ARRIVAL_ORDER, partition_by_day=True)
    path = write_version(clean_rows, table_root, prepare.CLEAN_KEY, "event_date", presorted=True)
    frame_rejects_ = frames.rejected_frames(decoded).select(
        *frames.FRAME_KEY, "schema_id", F.col("reason").alias("reject_reason"))
    row_rejects = bad_rows.select(*frames.FRAME_KEY, "schema_id", "reject_reason")
    write_plain_version(frame_rejects_.unionByName(row_rejects), rejects_root)
    return path


def ingest_transaction_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Payment topic into the clean transactions table; rejects kept beside it.

    Decoded frames are stored first: the table's range partitioning, the table
    and the rejects each read them, and every frame is decoded once.
    """
    out = fresh_dir(spark, "ingest_transaction_frames")
    write_plain_version(_decoded_frames(spark, folder), f"{out}/decoded")
    store_clean_frames(read_latest(spark, f"{out}/decoded"), f"{out}/transactions", f"{out}/rejects")
    return read_latest(spark, f"{out}/transactions").select(*prepare.CLEAN_COLUMNS)


def topic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded payment with its event time: no rejection, no dedup."""
    return prepare.with_event_time(avro_ingest(spark, folder))


def backfill_risk_alerts(spark: SparkSession, folder: str,
                         config: RiskConfig | None = None) -> DataFrame:
    """Risk alerts over the whole topic history as the stream counts events, no watermark.

    Written partitioned by window day as a new version of the backfill table,
    which replaces the earlier output for readers.
    """
    alerts = rules.risk_alerts(topic_events(spark, folder), config or RiskConfig.from_session(spark))
    out = fresh_dir(spark, "backfill_risk_alerts")
    write_version(alerts.withColumn("window_date", utc_date(F.col("window_start"))), out,
                  ["user_id", "window_start"], "window_date")
    return read_latest(spark, out).select(*rules.ALERT_COLUMNS)


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions encoded as framed Avro (schema 1), keyed by user, written to a topic folder."""
    registry = read_table(spark, folder, "schema_registry")
    messages = frames.encode_transactions(clean(spark, folder), registry, schema_id=1)
    out = fresh_dir(spark, "payments_topic")
    frames.write_messages(messages, out)
    return read_latest(spark, out).select("msg_key", "msg_value", "kafka_partition")


# --- alert messages and history ---------------------------------------------------

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "alert_messages")


def parse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every alert message and its first parse or validation error."""
    parsed = alerts.parse_alert_messages(_messages(spark, folder))
    return parsed.select("kafka_partition", "kafka_offset", "received_at",
                         *alerts.PARSED_COLUMNS, "error")


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The alert history as ingest builds it (not stored)."""
    return alerts.alert_history(alerts.parse_alert_messages(_messages(spark, folder)))


def store_alert_history(parsed: DataFrame, table_root: str, rejects_root: str) -> str:
    """New history version partitioned by window day, sorted by key and stamp; rejects beside it."""
    path = write_version(alerts.alert_history(parsed), table_root,
                         ["user_id", "window_start", "calculated_at"], "window_date")
    write_plain_version(alerts.rejected_messages(parsed), rejects_root)
    return path


def ingest_alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate, stamp and store each alert once; invalid messages go to rejects."""
    out = fresh_dir(spark, "ingest_alert_messages")
    parsed = alerts.parse_alert_messages(_messages(spark, folder))
    store_alert_history(parsed, f"{out}/history", f"{out}/rejects")
    return read_latest(spark, f"{out}/history").select(*alerts.HISTORY_COLUMNS)


def alert_payload(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Outgoing keyed JSON message of every risk alert."""
    return alerts.alert_payload(_alerts(spark, folder, config))


def alert_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delay from window end to arrival in the history, to watch alert lag."""
    return reports.alert_delay(history(spark, folder))


def recent_rows(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW,
                interval: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """History rows stamped within the interval before ``now`` (no upper bound)."""
    return serving.recent_rows(history(spark, folder), "calculated_at", now, interval)


def user_risk_history(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Each account's latest stored alerts, newest first, ranked."""
    return serving.user_risk_history(history(spark, folder), limit)


def _incidents(spark: SparkSession, folder: str, config: RiskConfig | None) -> tuple[DataFrame, DataFrame]:
    """The incidents of the risk alerts, and the clean payments, both stored for several uses."""
    payments = staged(clean(spark, folder), "payments")
    alerts_ = rules.risk_alerts(payments, config or RiskConfig.from_session(spark))
    return staged(incidents.merge_alerts(alerts_), "incidents"), payments


def alert_incidents(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Overlapping alerts merged into incidents; their payments are stored as an evidence table."""
    found, payments = _incidents(spark, folder, config)
    root = fresh_dir(spark, "incident_evidence")
    write_version(incidents.payments_behind(found, payments), root, [*incidents.EVIDENCE_KEY, "event_time"])
    return incidents.alert_incidents(found, read_latest(spark, root))


def merchant_alert_exposure(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Share of each merchant's daily payments that fall into risk alerts."""
    return incidents.merchant_alert_exposure(*_incidents(spark, folder, config))


# --- alert reports -------------------------------------------------------------------

def alert_reason_daily(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Daily mix of alerts by reason: alerts, accounts, mean and top score."""
    return reports.alert_reason_daily(_alerts(spark, folder, config))


def user_risk_summary(spark: SparkSession, folder: str, config: RiskConfig | None = None) -> DataFrame:
    """Per-account alert profile: count, first and last window, top score and reason."""
    return reports.user_risk_summary(_alerts(spark, folder, config))


def alert_reconciliation(spark: SparkSession, folder: str,
                         config: RiskConfig | None = None) -> DataFrame:
    """Alerts missing from, unexpected in or different in the stored history."""
    return reports.alert_reconciliation(_alerts(spark, folder, config), history(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly lateness of landed rows against the watermark delay."""
    return reports.late_arrivals(_transactions(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: landed, distinct and deduplicated rows."""
    return reports.dedup_audit(_transactions(spark, folder))


def device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, payments and total per device and day, to spot one device paying for many."""
    return reports.device_accounts(clean(spark, folder))


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts connected through shared devices, on cards and on terminals, as groups."""
    terminal = prepare.clean_transactions(read_table(spark, folder, "terminal_transactions"))
    return accounts.linked_accounts(clean(spark, folder).union(terminal))


def clean_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of the landing: rejected rows per event day and reason."""
    return reports.clean_reject_counts(_transactions(spark, folder))


# --- merchant rollups -----------------------------------------------------------------

def _partials(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "merchant_hour_partials")


def merchant_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly merchant totals of the clean transactions, stored sorted by merchant and hour."""
    out = fresh_dir(spark, "merchant_hourly_rollup")
    write_version(rollups.merchant_hourly(clean(spark, folder)), out, rollups.ROLLUP_KEY)
    return read_latest(spark, out).select(*rollups.ROLLUP_COLUMNS)


def merge_hourly_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Merged partial rollups, written as a new version that replaces the table whole."""
    root = fresh_dir(spark, "merchant_hourly_stats")
    merged = rollups.merge_hourly_partials(_partials(spark, folder))
    write_version(merged, root, rollups.ROLLUP_KEY)
    return read_latest(spark, root).select(*rollups.ROLLUP_COLUMNS)


def rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant hours whose stored totals differ from a recompute."""
    recomputed = rollups.merchant_hourly(clean(spark, folder))
    stored = rollups.merge_hourly_partials(_partials(spark, folder))
    return reports.rollup_reconciliation(recomputed, stored)


def merchant_stats(spark: SparkSession, folder: str, limit: int = 24) -> DataFrame:
    """Each merchant's latest merged hours, newest first, ranked."""
    return serving.merchant_stats(rollups.merge_hourly_partials(_partials(spark, folder)), limit)


def timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard series: latest merchant totals and account scores in time order."""
    return serving.timelines(merchant_stats(spark, folder, 24), user_risk_history(spark, folder, 20))


# --- serving ----------------------------------------------------------------------------

def throughput_summary(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Live summary at ``now``: transactions, last minute, alerts of the last hour, latest time."""
    return serving.throughput_summary(clean(spark, folder), history(spark, folder), now)


def freshness_lag(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Lag of the newest clean event; copies share their event time, so no dedup is needed."""
    checked, _ = prepare.check_rows(_transactions(spark, folder))
    return serving.freshness_lag(checked, now)


def entity_lookup(spark: SparkSession, folder: str, user_id: str = "user_13") -> DataFrame:
    """One account's clean transactions with the archive columns."""
    return serving.entity_lookup(clean(spark, folder), "user_id", user_id)


def throughput_gauge_series(spark: SparkSession, folder: str, start: dt.datetime = SERIES_START,
                            end: dt.datetime = SERIES_END) -> DataFrame:
    """The three throughput gauges every 10 seconds over the range, from the tables."""
    return metrics.throughput_gauge_series(spark, clean(spark, folder), history(spark, folder),
                                           start, end)


# --- archive ------------------------------------------------------------------------------

def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The archive table: every export's rows, columns matched by name."""
    use_utc(spark)
    rows = read_table(spark, folder, "archive_rows")
    return archive.conform_archive(rows, ["export_file"])


def archive_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    """All exports merged into one archive that holds each payment once."""
    use_utc(spark)
    root = fresh_dir(spark, "consolidated_archive")
    exports = archive.conform_archive(read_table(spark, folder, "archive_rows"), ["export_file", "exported_at"])
    archive.write_consolidated(exports, root)
    return read_latest(spark, root)


def user_audit(spark: SparkSession, folder: str, user_id: str = "user_13") -> DataFrame:
    """Every archived row of one account, newest first."""
    return archive.user_audit(archive_scan(spark, folder), user_id)


def archive_recent_export(spark: SparkSession, folder: str, now: dt.datetime = REPORT_NOW,
                          minutes: int = 60) -> DataFrame:
    """Export the last ``minutes`` of clean transactions; return the exported rows.

    The time bound is applied to the landed scan, so only recent rows are
    read past Parquet's row-group statistics and deduplicated.
    """
    since_ms = int((now - dt.timedelta(minutes=minutes)).timestamp()) * 1000
    recent = prepare.landed_since(_transactions(spark, folder), since_ms)
    result = archive.export_recent(prepare.clean_transactions(recent),
                                   fresh_dir(spark, "archive"), now, minutes)
    return spark.read.parquet(result.path).select(*archive.ARCHIVE_COLUMNS)


# --- request log and gauges ------------------------------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "api_requests")


def request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per method, route and status."""
    return metrics.request_counts(_requests(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative latency buckets, sum and count per method and route."""
    return metrics.latency_histogram(_requests(spark, folder))


def request_rate(spark: SparkSession, folder: str, start: dt.datetime = SERIES_START,
                 end: dt.datetime = SERIES_END) -> DataFrame:
    """Requests per second over the trailing minute, per minute, route and status."""
    return metrics.request_rate(_requests(spark, folder), start, end)


def latency_quantile(spark: SparkSession, folder: str, start: dt.datetime = SERIES_START,
                     end: dt.datetime = SERIES_END) -> DataFrame:
    """Histogram-estimated p95 latency per route over the trailing five minutes."""
    return metrics.latency_quantile(_requests(spark, folder), start, end)


def route_error_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly requests and client and server error share per route."""
    return metrics.route_error_ratio(_requests(spark, folder))


def latest_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null value of every gauge series."""
    use_utc(spark)
    return metrics.latest_gauge(read_table(spark, folder, "gauge_samples"))
