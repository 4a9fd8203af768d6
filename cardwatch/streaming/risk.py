"""Streaming risk alerts from the payment topic.

Frames are decoded as in batch, event time is derived once and the watermark
is set on it, then the same feature, rule and score expressions as the batch
job run as a stateful sliding-window aggregation in append mode: a window is
emitted once, when the watermark passes its end, and never revised. State holds
one row per account, device and window; ``devices="approx"`` holds one sketch
per account and window instead.

Each micro-batch writes its alerts, with their keyed JSON payloads, under its
own batch id, so a replayed batch replaces its output and a restart from the
checkpoint neither loses nor repeats alerts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cardwatch.config import DEFAULT_CONFIG, RiskConfig
from cardwatch.operators.features import user_window_features
from cardwatch.operators.prepare import TRANSACTION_FIELDS, with_event_time
from cardwatch.operators.rules import ALERT_COLUMNS, alerts_from_features
from cardwatch.sources.alerts import alert_payload, with_payload
from cardwatch.sources.frames import WriterSchemas, decode_frames, decoded_transactions
from cardwatch.streaming.sinks import read_batches, start_batches, write_batch

ALERT_SINK_COLUMNS = ALERT_COLUMNS + ["msg_key", "msg_value"]


def topic_events(frames: DataFrame, schemas: WriterSchemas) -> DataFrame:
    """Decoded payments with event time; nothing rejected or deduplicated."""
    return with_event_time(decoded_transactions(decode_frames(frames, schemas)))


def risk_alert_stream(frames: DataFrame, schemas: WriterSchemas,
                      config: RiskConfig = DEFAULT_CONFIG, devices: str = "exact",
                      dedup_within_watermark: bool = False) -> DataFrame:
    """Alerts of the windows the watermark has closed, as an append-mode stream.

    With ``dedup_within_watermark`` a redelivered payment (same decoded
    fields) is dropped before windowing while its first copy is inside the
    watermark; the first copy is kept.
    """
    events = topic_events(frames, schemas).withWatermark("event_time", config.watermark_delay)
    if dedup_within_watermark:
        events = events.dropDuplicatesWithinWatermark([*TRANSACTION_FIELDS, "event_time"])
    features = user_window_features(events, config, devices)
    return alerts_from_features(features, config)


def _alert_handler(sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_payload(batch).select(*ALERT_SINK_COLUMNS), sink, batch_id)
    return handle


def start_risk_alerts(alerts: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Run the alert stream into an idempotent Parquet sink of alerts and payloads."""
    return start_batches(alerts, _alert_handler(sink), checkpoint, available_now=available_now)


def start_risk_alerts_to_kafka(alerts: DataFrame, servers: str, topic: str, checkpoint: str
                               ) -> StreamingQuery:
    """Publish alerts as keyed JSON messages (needs the Spark Kafka connector)."""
    messages = alert_payload(alerts).select(F.col("msg_key").alias("key"),
                                            F.col("msg_value").alias("value"))
    return (messages.writeStream.format("kafka").outputMode("append")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def read_alert_sink(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts the stream has written, without the batch id."""
    ddl = ("user_id string, window_start timestamp, window_end timestamp, total_amount double, "
           "transaction_count bigint, distinct_devices bigint, geo_spread_km double, "
           "risk_score double, reason string, msg_key string, msg_value string, batch_id bigint")
    return read_batches(spark, sink, ddl).select(*ALERT_COLUMNS)


class LateRows(StreamingQueryListener):
    """Counts the rows that streams drop as late, over every micro-batch.

    Register it with ``spark.streams.addListener`` before the start. Spark
    counts a row once for each window it misses.
    """

    def __init__(self) -> None:
        self.rows = 0
        self.running = 0

    def onQueryStarted(self, event) -> None:
        self.running += 1

    def onQueryProgress(self, event) -> None:
        self.rows += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.running -= 1

    def total(self, seconds: float = 30) -> int:
        """The count once all events of ended streams have arrived; an error if they don't in ``seconds``."""
        end = time.monotonic() + seconds
        while self.running:
            if time.monotonic() > end:
                raise TimeoutError(f"{self.running} streams have not reported their end in {seconds} s")
            time.sleep(0.05)
        return self.rows
