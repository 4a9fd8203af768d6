"""Micro-batch jobs on the topics: late-event report, merchant partials, table ingest.

Each job is a ``foreachBatch`` handler that writes only under its own batch id
(see :mod:`cardwatch.streaming.sinks`), so replaying a batch after a restart
replaces its output. State that a batch needs from earlier batches (the
watermark, the keys already stored) is read from the job's own output
folders, restricted to what the batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, RiskConfig
from cardwatch.operators.prepare import CLEAN_COLUMNS, CLEAN_KEY, check_rows, keep_latest
from cardwatch.operators.rollups import merchant_hourly
from cardwatch.sources.alerts import (
    ALERT_KEY,
    HISTORY_COLUMNS,
    alert_history,
    parse_alert_messages,
    rejected_messages,
)
from cardwatch.sources.frames import (
    ARRIVAL_ORDER,
    FRAME_KEY,
    WriterSchemas,
    decode_frames,
    decoded_transactions,
    rejected_frames,
)
from cardwatch.streaming.segments import SegmentedTable
from cardwatch.streaming.sinks import batch_path, read_batches, write_batch


HISTORY_DDL = ("user_id string, window_start timestamp, window_end timestamp, total_amount double, "
               "transaction_count bigint, distinct_devices bigint, geo_spread_km double, "
               "risk_score double, reason string, calculated_at timestamp, window_date date")


LANDED_DDL = ("transaction_id string, user_id string, amount double, currency string, merchant_id string, "
              "location string, latitude double, longitude double, device_fingerprint string, "
              "timestamp_ms bigint, event_time timestamp, event_date date, kafka_partition int, "
              "kafka_offset bigint, broker_ts timestamp")


# --- late events ------------------------------------------------------------------------

def late_event_handler(spark: SparkSession, report: str, config: RiskConfig = DEFAULT_CONFIG):
    """Handler reporting, per batch, the events whose windows the watermark has closed.

    The watermark a batch runs under is the largest event time of all earlier
    batches minus the delay, as in the streaming risk job. An event is left
    out of a window when that window ends at or before the watermark; the
    report lists every event that loses at least one window.
    """
    maxima = f"{report.rstrip('/')}/_maxima"
    rows = f"{report.rstrip('/')}/events"
    slide_us = config.slide_minutes * 60_000_000
    size_us = config.window_minutes * 60_000_000
    delay_us = config.watermark_minutes * 60_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice: late rows and the batch maximum
        try:
            _report_late(batch, batch_id)
        finally:
            batch.unpersist()

    def _report_late(batch: DataFrame, batch_id: int) -> None:
        # Each batch keeps the largest event time so far, so the one before it says all.
        top = None
        if batch_id:
            top = (spark.read.schema("max_us bigint").option("recursiveFileLookup", "true")
                   .parquet(batch_path(maxima, batch_id - 1)).agg(F.max("max_us")).first()[0])
        wm_us = 0 if top is None else max(0, int(top) - delay_us)
        us = F.unix_micros(F.col("event_time"))
        last_start = us - F.pmod(us, F.lit(slide_us))
        first_start = last_start - F.lit(size_us - slide_us)
        # Windows of the event that end at or before the watermark.
        closed = F.floor((F.lit(wm_us - size_us) - first_start) / F.lit(slide_us)) + 1
        n_closed = F.least(F.greatest(closed, F.lit(0)), F.lit(config.windows_per_event))
        late = (batch.select(*FRAME_KEY, "transaction_id", "user_id", "event_time",
                             n_closed.cast("int").alias("windows_dropped"))
                     .where(F.col("windows_dropped") > 0)
                     .withColumn("watermark", F.timestamp_micros(F.lit(wm_us)))
                     .withColumn("dropped_entirely",
                                 F.col("windows_dropped") == config.windows_per_event))
        write_batch(late, rows, batch_id)
        so_far = F.greatest(F.max(F.unix_micros("event_time")), F.lit(top).cast("bigint"))
        write_batch(batch.agg(so_far.alias("max_us")), maxima, batch_id)

    return handle


def read_late_events(spark: SparkSession, report: str) -> DataFrame:
    """All late events the report has written."""
    ddl = ("topic string, kafka_partition int, kafka_offset bigint, transaction_id string, "
           "user_id string, event_time timestamp, windows_dropped int, watermark timestamp, "
           "dropped_entirely boolean, batch_id bigint")
    return read_batches(spark, f"{report.rstrip('/')}/events", ddl)


# --- merchant hourly partials -------------------------------------------------------------

def merchant_partials_handler(partials: str):
    """Handler writing the batch's hourly merchant totals as partial rows under its batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(merchant_hourly(batch).withColumn("written_at", F.current_timestamp()),
                    partials, batch_id)
    return handle


def read_partials(spark: SparkSession, partials: str) -> DataFrame:
    """All partial hourly merchant rows written by the stream, with their batch ids."""
    ddl = ("merchant_id string, hour timestamp, total_amount double, transaction_count bigint, "
           "written_at timestamp, batch_id bigint")
    return read_batches(spark, partials, ddl)


# --- payment topic into the clean table ------------------------------------------------------

def landed_payments(spark: SparkSession, landed: str) -> SegmentedTable:
    """The clean payments of the topic: of a payment's copies, the last to arrive counts."""
    key = ["event_date", *CLEAN_KEY]
    return SegmentedTable(spark, landed, LANDED_DDL, "event_date", CLEAN_KEY,
                          lambda rows: keep_latest(rows, key, ARRIVAL_ORDER))


def frame_ingest_handler(schemas: Callable[[], WriterSchemas], landed: str, rejects: str):
    """Handler landing a batch of frames: decoded valid rows and every reject with its reason.

    ``schemas`` reads the registry; it is asked for every batch, so frames of
    a schema registered since the start decode too. Rows keep their arrival
    coordinates, so the last arrival wins across batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch, schemas()).persist()  # decoded once, written twice
        try:
            kept, bad = check_rows(decoded_transactions(decoded))
            frame_bad = rejected_frames(decoded).select(*FRAME_KEY, "schema_id",
                                                        F.col("reason").alias("reject_reason"))
            row_bad = bad.select(*FRAME_KEY, "schema_id", "reject_reason")
            write_batch(frame_bad.unionByName(row_bad), rejects, batch_id)
            landed_payments(batch.sparkSession, landed).append(
                kept.select(*CLEAN_COLUMNS, *ARRIVAL_ORDER), batch_id)
        finally:
            decoded.unpersist()
    return handle


def read_clean_payments(spark: SparkSession, landed: str) -> DataFrame:
    """The clean transactions table as the stream has built it so far."""
    return landed_payments(spark, landed).read().select(*CLEAN_COLUMNS)


# --- alert topic into the history ----------------------------------------------------------

def alert_segments(spark: SparkSession, history: str) -> SegmentedTable:
    """The stored alert history."""
    return SegmentedTable(spark, history, HISTORY_DDL, "window_date", [*ALERT_KEY, "calculated_at"])


def alert_history_handler(spark: SparkSession, history: str, rejects: str):
    """Handler appending a batch's new alerts to the history; stored keys are never replaced.

    Within the batch the earliest copy per key wins; keys already stored by
    an earlier batch are dropped with an anti-join against the window days
    that the batch touches.
    """
    table = alert_segments(spark, history)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_alert_messages(batch).persist()  # parsed once, read three times
        try:
            fresh = alert_history(parsed)
            days = [day.isoformat() for (day,) in fresh.select("window_date").distinct().collect()]
            seen = table.before(batch_id, days).select(*ALERT_KEY)
            write_batch(rejected_messages(parsed), rejects, batch_id)
            table.append(fresh.join(seen, ALERT_KEY, "left_anti").select(*HISTORY_COLUMNS), batch_id)
        finally:
            parsed.unpersist()
    return handle


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The alert history written by the stream."""
    return alert_segments(spark, history).read().select(*HISTORY_COLUMNS)
