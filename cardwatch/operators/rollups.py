"""Hourly merchant totals: the rollup, merging partial rollups, publishing a snapshot.

Totals are additive, so partial rows written by separate load batches merge
by summing. A replayed batch writes the same (batch, merchant, hour) row
again; such copies count once. Amount sums are exact (see
:mod:`cardwatch.functions.money`), so merging any split of the partials gives
the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.money import exact_sum
from cardwatch.functions.timecols import utc_hour

ROLLUP_COLUMNS = ["merchant_id", "hour", "total_amount", "transaction_count"]
ROLLUP_KEY = ["merchant_id", "hour"]


def merchant_hourly(tx: DataFrame) -> DataFrame:
    """Amount sum and row count per merchant and UTC clock hour; idle hours have no row."""
    return (tx.groupBy("merchant_id", utc_hour(F.col("event_time")).alias("hour"))
              .agg(exact_sum("amount").alias("total_amount"),
                   F.count(F.lit(1)).alias("transaction_count")))


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """One total per (merchant, hour); a replayed batch's repeated row counts once.

    One hash partitioning on (merchant, hour) clusters both the removal of
    replayed rows and the sum, so the merge shuffles the partials once.
    """
    once = (partials.repartition(*ROLLUP_KEY)
                    .dropDuplicates(["batch_id", "merchant_id", "hour"]))
    return (once.groupBy(*ROLLUP_KEY)
                .agg(exact_sum("total_amount").alias("total_amount"),
                     F.sum("transaction_count").cast("long").alias("transaction_count")))
