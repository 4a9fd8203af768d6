"""Operational metrics computed from the request log, gauges and stored tables.

Counters and histograms are aggregates over the request log. Per-instant
series assign each request to the instants whose trailing range contains it
(one instant for a one-minute rate, five for a five-minute quantile), so a
series is one grouping with no join against a grid of instants. The gauge
series works on per-tick counts, whose number is bounded by the time range,
not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Default latency histogram bucket bounds in seconds (the last is +Inf).
DEFAULT_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                  float("inf")]


def _ts(t: dt.datetime) -> Column:
    if t.tzinfo is None:
        raise ValueError("instants must be timezone-aware")
    return F.lit(t.astimezone(dt.timezone.utc)).cast("timestamp")


def request_counts(log: DataFrame) -> DataFrame:
    """Requests per (method, path, status) as stored."""
    return log.groupBy("method", "path", "status").agg(F.count(F.lit(1)).alias("requests"))


def _bucket_counts(bounds: list[float]) -> list[Column]:
    d = F.col("duration_s")
    return [(F.count(F.lit(1)) if b == float("inf") else F.count_if(d <= F.lit(b)))
            .cast("long").alias(f"_le{i}") for i, b in enumerate(bounds)]


def latency_histogram(log: DataFrame, bounds: list[float] = DEFAULT_BOUNDS) -> DataFrame:
    """Cumulative bucket counts, sum and count per (method, path); null durations left out."""
    agg = (log.where(F.col("duration_s").isNotNull())
              .groupBy("method", "path")
              .agg(*_bucket_counts(bounds),
                   F.sum("duration_s").alias("duration_sum"),
                   F.count(F.lit(1)).alias("duration_count")))
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
                     for i, b in enumerate(bounds)])
    return agg.select("method", "path", F.inline(rows), "duration_sum", "duration_count")


def _ceil_minute(ts: Column) -> Column:
    """The first whole minute at or after ``ts`` (as epoch microseconds)."""
    us = F.unix_micros(ts)
    rem = F.pmod(us, F.lit(60_000_000))
    return F.when(rem == 0, us).otherwise(us - rem + F.lit(60_000_000))


def _at_instants(df: DataFrame, range_minutes: int) -> DataFrame:
    """Each row once per minute instant ``_t`` (epoch microseconds) whose range holds it."""
    first = _ceil_minute(F.col("ts"))
    keep = [c for c in df.columns if c != "ts"]
    if range_minutes == 1:
        return df.select(*keep, first.alias("_t"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(range_minutes - 1))).alias("_k")
    return (df.select(*keep, first.alias("_first"), steps)
              .select(*keep, (F.col("_first") + F.col("_k") * F.lit(60_000_000)).alias("_t")))


def request_rate(log: DataFrame, start: dt.datetime, end: dt.datetime,
                 range_minutes: int = 1) -> DataFrame:
    """Requests per second over the trailing range, per minute instant, path and status.

    A request at ``ts`` lies in ``(t - range, t]`` for the ``range_minutes``
    whole-minute instants from the first minute at or after ``ts``.
    """
    rows = _at_instants(log.select("path", "status", "ts"), range_minutes)
    t = F.timestamp_micros(F.col("_t"))
    return (rows.where((t >= _ts(start)) & (t <= _ts(end)))
                .groupBy(t.alias("ts"), "path", "status")
                .agg((F.count(F.lit(1)) / F.lit(60.0 * range_minutes)).alias("rate")))


def latency_quantile(log: DataFrame, start: dt.datetime, end: dt.datetime, q: float = 0.95,
                     range_minutes: int = 5, bounds: list[float] = DEFAULT_BOUNDS) -> DataFrame:
    """Histogram-estimated quantile per path over the trailing range, per minute instant.

    The rank ``q * count`` falls in the first bucket whose cumulative count
    reaches it; the value interpolates linearly inside that bucket, from 0 for
    the first one. In the +Inf bucket it is the largest finite bound.
    """
    rows = _at_instants(log.where(F.col("duration_s").isNotNull())
                           .select("path", "duration_s", "ts"), range_minutes)
    t = F.timestamp_micros(F.col("_t"))
    agg = (rows.where((t >= _ts(start)) & (t <= _ts(end)))
               .groupBy(t.alias("ts"), "path")
               .agg(F.count(F.lit(1)).alias("_n"), *_bucket_counts(bounds)))
    cum = F.array(*[F.col(f"_le{i}") for i in range(len(bounds))])
    finite = [b for b in bounds if b != float("inf")]
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds])
    rank = F.lit(q) * F.col("_n")
    idx = F.array_position(F.transform(F.col("_cum"), lambda c: c >= F.col("_rank")), True)
    upper = F.element_at(F.col("_bounds"), F.col("_idx").cast("int"))
    lower = F.when(F.col("_idx") == 1, F.lit(0.0)).otherwise(
        F.element_at(F.col("_bounds"), (F.col("_idx") - 1).cast("int")))
    below = F.when(F.col("_idx") == 1, F.lit(0)).otherwise(
        F.element_at(F.col("_cum"), (F.col("_idx") - 1).cast("int")))
    inside = F.element_at(F.col("_cum"), F.col("_idx").cast("int")) - below
    value = F.when(upper == F.lit(float("inf")), F.lit(float(max(finite)))).otherwise(
        lower + (upper - lower) * (F.col("_rank") - below) / inside)
    return (agg.select("ts", "path", cum.alias("_cum"), rank.alias("_rank"),
                       bound_arr.alias("_bounds"))
               .withColumn("_idx", idx)
               .select("ts", "path", value.alias("p95_s")))


def route_error_ratio(log: DataFrame) -> DataFrame:
    """Per path and UTC hour: requests, 4xx and 5xx counts and the error share."""
    code = F.expr("try_cast(status AS INT)")
    hour_us = F.unix_micros(F.col("ts"))
    hour = F.timestamp_micros(hour_us - F.pmod(hour_us, F.lit(3_600_000_000)))
    agg = (log.select("path", hour.alias("hour"), code.alias("_code"))
              .groupBy("path", "hour")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.col("_code").between(400, 499)).cast("long").alias("client_errors"),
                   F.count_if(F.col("_code").between(500, 599)).cast("long").alias("server_errors")))
    return agg.withColumn("error_ratio",
                          (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def latest_gauge(samples: DataFrame) -> DataFrame:
    """Last non-null value per (metric, instance); equal times take the larger value."""
    w = Window.partitionBy("metric", "instance").orderBy(F.col("ts").desc(), F.col("value").desc())
    return (samples.where(F.col("value").isNotNull())
                   .withColumn("_r", F.row_number().over(w))
                   .where(F.col("_r") == 1)
                   .select("metric", "instance", "ts", "value"))


def _first_tick_after(times: Column, start_us: int, step_us: int) -> Column:
    """Index of the first tick strictly after each time (tick 0 is ``start``)."""
    us = F.unix_micros(times)
    return F.floor((us - F.lit(start_us)) / F.lit(step_us)).cast("long") + 1


def throughput_gauge_series(spark: SparkSession, tx: DataFrame, history: DataFrame,
                            start: dt.datetime, end: dt.datetime, step_s: int = 10) -> DataFrame:
    """The three throughput gauges at every tick from start to end.

    Each row counts at the first tick after its time, so the per-tick counts
    (one map-side combined aggregate, bounded by the number of ticks) hold
    everything. A grid of zero rows makes every tick present. Ticks are then
    cut into days, each day also holding the previous day's last hour, so one
    window pass per day gives the running total and both trailing sums; a
    day's offset is the total of the earlier days (a few rows). No task holds
    more than a day and an hour of ticks.
    """
    step = step_s * 1_000_000
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    if minute % step or hour % step or day % step:
        raise ValueError("the tick step must divide one minute")
    s_us = int(start.timestamp() * 1_000_000)
    e_us = int(end.timestamp() * 1_000_000)
    n_ticks = (e_us - s_us) // step + 1
    per_minute, per_hour, per_day = minute // step, hour // step, day // step
    lo = -per_hour  # earlier rows fold into the first tick of the halo

    def counts(times: Column, df: DataFrame, name: str) -> DataFrame:
        k = F.greatest(_first_tick_after(times, s_us, step), F.lit(lo))
        return (df.select(k.alias("k")).where(F.col("k") < n_ticks)
                  .groupBy("k").agg(F.count(F.lit(1)).alias(name)))

    grid = spark.range(lo, n_ticks).select(F.col("id").alias("k"), F.lit(0).alias("tx"),
                                           F.lit(0).alias("al"))
    ticks = (grid.unionByName(counts(F.col("event_time"), tx, "tx"), allowMissingColumns=True)
                 .unionByName(counts(F.col("calculated_at"), history, "al"),
                              allowMissingColumns=True)
                 .groupBy("k").agg(F.sum(F.coalesce("tx", F.lit(0))).alias("tx"),
                                   F.sum(F.coalesce("al", F.lit(0))).alias("al")))
    pos = F.col("k") - F.lit(lo)
    chunk = F.floor(pos / F.lit(per_day)).cast("long")
    in_last_hour = F.pmod(pos, F.lit(per_day)) >= F.lit(per_day - per_hour)
    homes = F.when(in_last_hour, F.array(F.struct(chunk.alias("c"), F.lit(False).alias("halo")),
                                         F.struct((chunk + 1).alias("c"), F.lit(True).alias("halo"))))
    homes = homes.otherwise(F.array(F.struct(chunk.alias("c"), F.lit(False).alias("halo"))))
    placed = ticks.select("k", "tx", "al", F.explode(homes).alias("h")).select(
        "k", "tx", "al", "h.c", "h.halo")
    # Running sums are computed incrementally; a trailing sum is the running sum minus
    # its value the window's length earlier, which the day's halo always holds.
    w = Window.partitionBy("c").orderBy("k")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    own_tx = F.when(F.col("halo"), F.lit(0)).otherwise(F.col("tx"))
    running = placed.select(
        "k", "c", "halo",
        F.sum(own_tx).over(upto).alias("run"),
        F.sum("tx").over(upto).alias("tx_all"),
        F.sum("al").over(upto).alias("al_all"))
    series = running.select(
        "k", "c", "halo", "run",
        (F.col("tx_all") - F.coalesce(F.lag("tx_all", per_minute).over(w), F.lit(0)))
        .alias("last_minute"),
        (F.col("al_all") - F.coalesce(F.lag("al_all", per_hour).over(w), F.lit(0)))
        .alias("last_hour"))
    day_totals = (placed.where(~F.col("halo")).groupBy("c").agg(F.sum("tx").alias("t"))
                        .select("c", F.coalesce(F.sum("t").over(
                            Window.orderBy("c").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("offset")))
    # One row per day of the range: a bounded broadcast.
    out = (series.where(~F.col("halo") & (F.col("k") >= 0))
                 .join(F.broadcast(day_totals), "c"))
    return out.select(
        F.timestamp_micros(F.lit(s_us) + F.col("k") * F.lit(step)).alias("tick"),
        (F.col("offset") + F.col("run")).cast("long").alias("transactions_total"),
        F.col("last_minute").cast("long").alias("transactions_last_minute"),
        F.col("last_hour").cast("long").alias("anomalies_last_hour"))
