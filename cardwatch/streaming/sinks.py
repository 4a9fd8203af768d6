"""Idempotent micro-batch sinks on plain Parquet.

``foreachBatch`` runs a batch again only after a restart: the first batch of
a restarted query may be one whose output was already written. Each attempt
at a batch writes to a new folder below ``batch_id=<n>`` and then records
itself in the table's commits; readers take one recorded attempt per batch,
so a replay never adds rows and nothing is ever deleted. After all its
outputs, the batch itself is recorded too, and on the first batch after a
start a recorded one is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.sources.tables import commit, committed

Handler = Callable[[DataFrame, int], None]


def batch_path(table: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None
                ) -> None:
    """Write batch ``batch_id`` of ``table``; earlier attempts at it no longer add rows."""
    attempt = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{batch_path(table, batch_id)}/attempt={attempt}")
    commit(df.sparkSession, f"{table.rstrip('/')}/_commits", batch=batch_id, attempt=attempt)


def batch_committed(spark: SparkSession, commits: str, batch_id: int) -> bool:
    """True when a commit row exists for the batch."""
    rows = committed(spark, commits, "batch long")
    return rows is not None and rows.where(F.col("batch") == batch_id).limit(1).count() > 0


def exactly_once(handler: Handler, commits: str) -> Handler:
    """Wrap a batch handler so a replayed, already committed batch is skipped."""
    state = {"started": False}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not state["started"]:
            state["started"] = True
            if batch_committed(spark, commits, batch_id):
                return
        handler(batch, batch_id)
        commit(spark, commits, batch=batch_id)

    return run


def read_batches(spark: SparkSession, table: str, schema_ddl: str) -> DataFrame:
    """All batches of a table, with ``batch_id`` as a column; none if nothing was written yet.

    ``schema_ddl`` names the table's columns, ``batch_id`` among them.
    """
    attempts = committed(spark, f"{table.rstrip('/')}/_commits", "batch bigint, attempt string")
    if attempts is None:
        return spark.createDataFrame([], schema_ddl)
    # One row per micro-batch: replays of a batch hold the same rows, so any one attempt will do.
    chosen = attempts.groupBy(F.col("batch").alias("batch_id")).agg(F.min("attempt").alias("attempt"))
    rows = spark.read.option("basePath", table).schema(f"{schema_ddl}, attempt string").parquet(table)
    return (rows.join(chosen, ["batch_id", "attempt"], "left_semi")
            .select([c for c in rows.columns if c != "attempt"]))


def start_batches(stream: DataFrame, handler: Handler, checkpoint: str,
                  commits: str | None = None, available_now: bool = True,
                  output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with an exactly-once batch handler and a checkpoint of offsets and state.

    ``commits`` is the folder of the handler's commit records (by default
    beside the checkpoint).
    """
    commits = commits or f"{checkpoint.rstrip('/')}-commits"
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(exactly_once(handler, commits)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
