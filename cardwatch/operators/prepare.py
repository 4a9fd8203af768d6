"""Preparing landed transactions: event time, defaults, id checks, dedup, clean.

Landed rows are dirty: redelivered payments, replayed loads, null optional
fields, malformed ids and non-finite amounts. These operators turn them into
the clean transactions table that every other job reads. All of them are
narrow projections except deduplication, which shuffles once on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.ids import is_valid_id
from cardwatch.functions.timecols import event_time_from_ms, utc_date

TRANSACTION_FIELDS = [
    "transaction_id", "user_id", "amount", "currency", "merchant_id", "location",
    "latitude", "longitude", "device_fingerprint", "timestamp_ms",
]
CLEAN_COLUMNS = TRANSACTION_FIELDS + ["event_time", "event_date"]
CLEAN_KEY = ["user_id", "event_time", "transaction_id"]
LANDED_ORDER = ["ingested_at", "ingest_seq"]
REQUIRED_FIELDS = ["transaction_id", "user_id", "merchant_id", "location",
                   "device_fingerprint", "amount", "timestamp_ms"]
DEFAULT_CURRENCY = "USD"


def with_event_time(df: DataFrame, ms_col: str = "timestamp_ms") -> DataFrame:
    """Add ``event_time``: epoch milliseconds floored to a whole UTC second."""
    return df.withColumn("event_time", event_time_from_ms(F.col(ms_col)))


def event_times(df: DataFrame) -> DataFrame:
    """One row per input row: id, epoch milliseconds and derived event time."""
    return df.select("transaction_id", "timestamp_ms",
                     event_time_from_ms(F.col("timestamp_ms")).alias("event_time"))


def apply_defaults(df: DataFrame) -> DataFrame:
    """Null currency becomes USD and null coordinates 0.0; a missing column is added."""
    fills = {"currency": F.lit(DEFAULT_CURRENCY), "latitude": F.lit(0.0), "longitude": F.lit(0.0)}
    out = df
    for name, default in fills.items():
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), default))
        else:
            out = out.withColumn(name, default)
    return out


def bad_id_column(columns: Sequence[str] = ("user_id", "merchant_id")) -> Column:
    """Name of the first column holding a malformed id, or null when all are valid."""
    expr = F.lit(None).cast("string")
    for name in reversed(columns):
        expr = F.when(~is_valid_id(F.col(name)), F.lit(name)).otherwise(expr)
    return expr


def flag_valid_ids(df: DataFrame, columns: Sequence[str] = ("user_id", "merchant_id")) -> DataFrame:
    """Add ``bad_column`` (first malformed id column, or null) and ``valid``."""
    return (df.withColumn("bad_column", bad_id_column(columns))
              .withColumn("valid", F.col("bad_column").isNull())
              .select(*df.columns, "valid", "bad_column"))


def split_valid_ids(df: DataFrame, columns: Sequence[str] = ("user_id", "merchant_id")
                    ) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (both ids valid) and rejected rows with the failing column."""
    flagged = flag_valid_ids(df, columns)
    return flagged.where("valid"), flagged.where("NOT valid")


def keep_latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``order`` per ``key``.

    A per-key ``row_number`` over a window: one hash shuffle on the key, and
    Spark pushes a partial group limit below the exchange, so repeated copies
    are dropped map-side. No key gathers more rows than its own copies, so a
    hot account spreads over many tasks.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .where(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))


def dedup_transactions(df: DataFrame, order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """One row per (user_id, event_time, transaction_id): the last one inserted.

    No validation; rows tied on ``order`` are identical copies. Idempotent and
    independent of row order.
    """
    return keep_latest(with_event_time(df), CLEAN_KEY, order)


def reject_reason(amount: str = "amount") -> Column:
    """First failing check of a landed row, or null when it is acceptable."""
    expr = F.lit(None).cast("string")
    checks: list[tuple[str, Column]] = [
        *[(f"null_{c}", F.col(c).isNull()) for c in REQUIRED_FIELDS],
        ("non_finite_amount",
         F.isnan(F.col(amount)) | (F.abs(F.col(amount)) == F.lit(float("inf")))),
        ("bad_user_id", ~is_valid_id(F.col("user_id"))),
        ("bad_merchant_id", ~is_valid_id(F.col("merchant_id"))),
    ]
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def check_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acceptable rows with defaults, event time and day; rejected rows with a reason."""
    checked = df.withColumn("reject_reason", reject_reason())
    rejects = checked.where(F.col("reject_reason").isNotNull())
    kept = apply_defaults(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    kept = with_event_time(kept).withColumn("event_date", utc_date(F.col("event_time")))
    return kept, rejects


def split_clean(df: DataFrame, order: Sequence[str] = LANDED_ORDER,
                partition_by_day: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean transactions and rejected rows (with ``reject_reason``).

    Rows are checked first, then defaults are applied, event time and day are
    derived, and the latest copy per key is kept. ``order`` names the columns
    deciding which copy is latest (landing time or broker arrival).
    ``partition_by_day`` range-partitions by (day, key) and adds the day to the
    dedup window's keys: that one shuffle then serves both the dedup and a
    day-partitioned, key-sorted write. Without it the dedup hash-shuffles.
    """
    kept, rejects = check_rows(df)
    key = (["event_date"] if partition_by_day else []) + CLEAN_KEY
    if partition_by_day:
        kept = kept.repartitionByRange(*key)
    clean = keep_latest(kept, key, order).select(*CLEAN_COLUMNS)
    return clean, rejects


def landed_since(df: DataFrame, instant_ms: int) -> DataFrame:
    """Landed rows whose event time is at or after a whole-second instant (epoch ms).

    Equivalent to filtering ``event_time`` after cleaning, because event time
    floors to whole seconds and every copy of a deduplication key shares its
    second; but it is a plain comparison on a stored column, so Parquet
    skips row groups before anything is shuffled.
    """
    if instant_ms % 1000:
        raise ValueError("the instant must be a whole second")
    return df.where(F.col("timestamp_ms") >= F.lit(instant_ms))


def clean_transactions(df: DataFrame, order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """Validated, defaulted, deduplicated transactions with event time and day."""
    return split_clean(df, order)[0]
