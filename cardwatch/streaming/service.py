"""The risk-alert stream as a service that runs in passes.

A pass takes all messages that have arrived since the last one, from the same
checkpoints. It reads the schema registry anew, so a schema registered while
the service runs is known from the next pass on, without a restart. Messages
that do not decode are kept with the reason.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwatch.config import RiskConfig
from cardwatch.sources.frames import decode_frames, load_writer_schemas, rejected_frames
from cardwatch.sources.tables import read_table
from cardwatch.streaming import risk
from cardwatch.streaming.sinks import read_batches, start_batches, write_batch

log = logging.getLogger(__name__)

REJECTS_DDL = ("topic string, kafka_partition int, kafka_offset bigint, msg_key binary, msg_value binary, "
               "schema_id int, reason string, batch_id bigint")


def run_pass(spark: SparkSession, frames: Callable[[], DataFrame], tables: str, out: str) -> int:
    """Score what has arrived; returns how many rows came too late, once per window missed.

    ``frames`` opens the payment topic as a stream, ``tables`` is the folder
    of the schema registry. Alerts go to ``<out>/alerts``, messages that do
    not decode to ``<out>/rejects``. Thresholds come from the session.
    """
    schemas = load_writer_schemas(read_table(spark, tables, "schema_registry"))
    late = risk.LateRows()
    spark.streams.addListener(late)
    try:
        alerts = risk.risk_alert_stream(frames(), schemas, RiskConfig.from_session(spark))
        bad = rejected_frames(decode_frames(frames(), schemas))
        running = [
            risk.start_risk_alerts(alerts, f"{out}/alerts", f"{out}/checkpoints/alerts"),
            start_batches(bad, lambda batch, n: write_batch(batch, f"{out}/rejects", n), f"{out}/checkpoints/rejects"),
        ]
        for query in running:
            query.awaitTermination()
        return late.total()
    finally:
        spark.streams.removeListener(late)


def run(spark: SparkSession, frames: Callable[[], DataFrame], tables: str, out: str, every: float) -> None:
    """Run passes, ``every`` so many seconds, until stopped."""
    while True:
        began = time.monotonic()
        log.warning("rows too late for a window: %d", run_pass(spark, frames, tables, out))
        time.sleep(max(0.0, every - (time.monotonic() - began)))


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Messages that did not decode, with the first check they failed."""
    return read_batches(spark, f"{out}/rejects", REJECTS_DDL).drop("batch_id")
