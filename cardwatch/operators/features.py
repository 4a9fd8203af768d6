"""Per-user features over sliding event-time windows.

Windows are ``[start, start + size)`` for every start on a whole multiple of
the slide, epoch-aligned, so with the defaults each event lies in ten
windows. Events of one slide step lie in the same windows, so they are first
combined per (account, device, step), map-side and then across tasks; an
account's busiest minute becomes one row per device.

* Batch frames send these rows once to (account, hour), those near an hour
  boundary to two hours. Each task sorts them by time and forms the windows
  while reading on, so its memory holds events and never their windows, of
  which a sparse account has ten for each event.
* Streams combine per (account, device, window) and then per (account,
  window), both under the watermark, so no state row holds a set of devices.

Distinct devices are counted exactly, or with ``devices="approx"`` by a
HyperLogLog++ sketch of bounded size per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, RiskConfig
from cardwatch.functions.money import exact_total, exact_units, inexact_part

FEATURE_COLUMNS = [
    "user_id", "window_start", "window_end", "total_amount", "transaction_count",
    "distinct_devices", "max_amount", "lat_spread", "lon_spread", "time_span_s",
]
DEVICE_COUNTS = ("exact", "approx")
CHUNK_MINUTES = 60


def _event_aggregates() -> list[Column]:
    """What a group of events contributes to its windows."""
    secs = F.unix_seconds(F.col("event_time"))
    return [
        F.sum(exact_units("amount")).alias("_units"),
        F.sum(inexact_part("amount")).alias("_rest"),
        F.count(F.lit(1)).alias("_events"),
        F.max("amount").alias("max_amount"),
        F.min("latitude").alias("_lat_min"), F.max("latitude").alias("_lat_max"),
        F.min("longitude").alias("_lon_min"), F.max("longitude").alias("_lon_max"),
        F.min(secs).alias("_t_min"), F.max(secs).alias("_t_max"),
    ]


def _merged_aggregates() -> dict[str, Column]:
    """The same for a window, from the groups in it; devices are counted apart."""
    return {
        "_units": F.sum("_units"), "_rest": F.sum("_rest"), "transaction_count": F.sum("_events"),
        "max_amount": F.max("max_amount"),
        "_lat_min": F.min("_lat_min"), "_lat_max": F.max("_lat_max"),
        "_lon_min": F.min("_lon_min"), "_lon_max": F.max("_lon_max"),
        "_t_min": F.min("_t_min"), "_t_max": F.max("_t_max"),
    }


def _finish(agg: DataFrame) -> DataFrame:
    """Turn the raw window aggregates into the feature columns."""
    return agg.select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        exact_total("_units", "_rest").alias("total_amount"),
        F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("distinct_devices").cast("long").alias("distinct_devices"),
        "max_amount",
        (F.col("_lat_max") - F.col("_lat_min")).alias("lat_spread"),
        (F.col("_lon_max") - F.col("_lon_min")).alias("lon_spread"),
        (F.col("_t_max") - F.col("_t_min")).cast("long").alias("time_span_s"),
    )


def _stream_features(tx: DataFrame, config: RiskConfig, devices: str) -> DataFrame:
    window = F.window("event_time", config.window_duration, config.slide_duration).alias("window")
    if devices == "approx":
        sketch = F.approx_count_distinct("device_fingerprint", config.approx_device_rsd)
        return _finish(tx.groupBy("user_id", window)
                       .agg(*_event_aggregates(), sketch.alias("distinct_devices"))
                       .withColumnRenamed("_events", "transaction_count"))
    by_device = tx.groupBy("user_id", "device_fingerprint", window).agg(*_event_aggregates())
    return _finish(by_device.groupBy("user_id", "window")
                   .agg(F.count("device_fingerprint").alias("distinct_devices"),
                        *[value.alias(name) for name, value in _merged_aggregates().items()]))


def _batch_features(tx: DataFrame, config: RiskConfig, devices: str) -> DataFrame:
    """Combine events per (account, device, step), then build windows per (account, hour).

    A window belongs to the hour holding its start. A step whose windows
    start in two hours is sent to both, so every hour has all it needs and no
    other shuffle follows.

    As the window start moves on, a window's content changes only where a step
    enters it or has left it. Each step is put at these two points of time and,
    with its values, at its own. A point's features come from the steps within
    one window from it, and hold for every start up to the next point.
    """
    if CHUNK_MINUTES % config.slide_minutes or CHUNK_MINUTES < config.window_minutes:
        raise ValueError("an hour must be a multiple of the slide and at least one window long")
    slide = config.slide_minutes * 60_000_000
    size = config.window_minutes * 60_000_000
    chunk = CHUNK_MINUTES * 60_000_000
    us = F.unix_micros(F.col("event_time"))
    steps = (tx.groupBy("user_id", "device_fingerprint", (us - F.pmod(us, F.lit(slide))).alias("_last"))
             .agg(*_event_aggregates()))
    last = F.col("_last")
    first = last - F.lit(size - slide)
    home = last - F.pmod(last, F.lit(chunk))
    prev = first - F.pmod(first, F.lit(chunk))
    chunks = F.when(prev == home, F.array(home)).otherwise(F.array(prev, home))
    rows = steps.withColumn("_chunk", F.explode(chunks)).repartition("user_id", "_chunk")
    by_time = Window.partitionBy("user_id", "_chunk").orderBy("_at")
    in_window = by_time.rangeBetween(0, size - slide)
    if devices == "exact":
        # A device is in every window from where it comes to where it goes: one more, then one less.
        visits = Window.partitionBy("user_id", "_chunk", "device_fingerprint").orderBy("_last")
        known = F.col("device_fingerprint").isNotNull()
        stayed = F.coalesce(last - F.lag("_last").over(visits) <= F.lit(size), F.lit(False))
        stays = F.coalesce(F.lead("_last").over(visits) - last <= F.lit(size), F.lit(False))
        rows = (rows.withColumn("_comes", (known & ~stayed).cast("long"))
                    .withColumn("_goes", -(known & ~stays).cast("long")))
        count = F.sum("_change").over(by_time)
    else:
        rows = rows.withColumn("_comes", F.lit(0)).withColumn("_goes", F.lit(0))
        count = F.approx_count_distinct("device_fingerprint", config.approx_device_rsd).over(in_window)

    def point(at: Column, change: Column, own: bool) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), F.lit(own).alias("own"))

    points = F.explode(F.array(point(F.greatest(first, F.col("_chunk")), F.col("_comes"), False),
                               point(last, F.lit(0).cast("long"), True),
                               point(last + F.lit(slide), F.col("_goes"), False)))
    unused = ["user_id", "_last"] + (["device_fingerprint"] if devices == "exact" else [])
    values = F.struct(*[c for c in steps.columns if c not in unused])
    # Sorted before the values are unpacked: two of three points have none and stay small.
    placed = rows.withColumn("_point", points).select(
        "user_id", "_chunk", F.col("_point.at").alias("_at"), F.col("_point.change").alias("_change"),
        F.when(F.col("_point.own"), values).alias("_values"),
    ).sortWithinPartitions("user_id", "_chunk", "_at").select("*", "_values.*").drop("_values")
    end = F.col("_chunk") + F.lit(chunk)
    agg = placed.select(
        "user_id", "_at", F.least(F.lead("_at").over(by_time), end).alias("_next"),
        count.alias("distinct_devices"),
        *[value.over(in_window).alias(name) for name, value in _merged_aggregates().items()])
    starts = F.sequence(F.col("_at"), F.col("_next") - F.lit(slide), F.lit(slide))
    agg = (agg.where((F.col("transaction_count") > 0) & (F.col("_at") < F.col("_next")))
              .withColumn("_start", F.explode(starts)))
    window = F.struct(F.timestamp_micros(F.col("_start")).alias("start"),
                      F.timestamp_micros(F.col("_start") + F.lit(size)).alias("end"))
    return _finish(agg.withColumn("window", window))


def user_window_features(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG,
                         devices: str = "exact") -> DataFrame:
    """One feature row per (user_id, window) holding at least one event.

    ``tx`` needs user_id, event_time, amount, latitude, longitude and
    device_fingerprint; it may be a batch or a streaming frame with a
    watermark on ``event_time``.
    """
    if devices not in DEVICE_COUNTS:
        raise ValueError(f"devices must be one of {DEVICE_COUNTS}")
    return (_stream_features if tx.isStreaming else _batch_features)(tx, config, devices)


def approx_distinct_devices(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct devices per (user, window) with a bounded sketch per group."""
    return user_window_features(tx, config, "approx").select(
        "user_id", "window_start", F.col("distinct_devices").alias("distinct_devices_approx"))
