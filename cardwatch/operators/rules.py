"""Risk rules over user window features.

Triggers, filter, score and reason are plain column expressions, so Catalyst
folds the thresholds in as literals and the whole rule set runs inside one
whole-stage-codegen span right after the window aggregate. The reasons are an
ordered list of (name, predicate) pairs: the alert filter is their OR and the
reason is the first one that holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, RiskConfig
from cardwatch.functions.geo import geo_spread_km, travel_speed_kmh
from cardwatch.operators.features import user_window_features

# Alert reasons in precedence order: the first that holds names the alert.
REASONS = [
    "impossible_travel",
    "structuring_burst",
    "device_fanout",
    "high_amount_and_velocity",
    "high_amount",
    "high_transaction_velocity",
]
ALERT_COLUMNS = [
    "user_id", "window_start", "window_end", "total_amount", "transaction_count",
    "distinct_devices", "geo_spread_km", "risk_score", "reason",
]


def with_geo_speed(features: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``geo_spread_km`` and ``speed_kmh`` to feature rows."""
    return (features
            .withColumn("geo_spread_km", geo_spread_km("lat_spread", "lon_spread", config))
            .withColumn("speed_kmh", travel_speed_kmh("geo_spread_km", "time_span_s", config)))


def structuring_flag(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """1 when enough payments reach the total floor while each stays under the ceiling."""
    hit = ((F.col("transaction_count") >= config.structuring_min_count)
           & (F.col("total_amount") >= F.lit(config.structuring_total_floor))
           & (F.col("max_amount") < F.lit(config.structuring_peak_ceiling)))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def with_structuring(df: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the ``structuring`` flag (0 or 1)."""
    return df.withColumn("structuring", structuring_flag(config))


def impossible_travel(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Trigger: implied speed at or above the impossible-travel limit."""
    return F.col("speed_kmh") >= F.lit(config.impossible_speed_kmh)


def device_fanout(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Trigger: at least the device threshold of distinct devices."""
    return F.col("distinct_devices") >= F.lit(config.device_threshold)


def high_amount(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Trigger: exact amount total at or above the amount threshold."""
    return F.col("total_amount") >= F.lit(config.amount_threshold)


def high_velocity(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Trigger: at least the count threshold of payments (a count, not a speed)."""
    return F.col("transaction_count") >= F.lit(config.count_threshold)


def reason_rules(config: RiskConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """(reason, predicate) pairs in precedence order."""
    return [
        ("impossible_travel", impossible_travel(config)),
        ("structuring_burst", F.col("structuring") == 1),
        ("device_fanout", device_fanout(config)),
        ("high_amount_and_velocity", high_amount(config) & high_velocity(config)),
        ("high_amount", high_amount(config)),
        ("high_transaction_velocity", high_velocity(config)),
    ]


def any_trigger(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """True when at least one trigger holds; the score plays no part."""
    rules = reason_rules(config)
    expr = rules[0][1]
    for _, pred in rules[1:]:
        expr = expr | pred
    return expr


def reason_of(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """The first reason that holds, or null for a quiet window."""
    rules = reason_rules(config)
    expr = F.when(rules[0][1], F.lit(rules[0][0]))
    for name, pred in rules[1:]:
        expr = expr.when(pred, F.lit(name))
    return expr


def risk_score(config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Weighted sum of amount, count, devices, structuring and speed, capped above only."""
    c = config
    total = (F.lit(c.weight_amount) * F.col("total_amount") / F.lit(c.amount_threshold)
             + F.lit(c.weight_count) * F.col("transaction_count") / F.lit(float(c.count_threshold))
             + F.lit(c.weight_devices) * F.col("distinct_devices") / F.lit(float(c.device_threshold))
             + F.lit(c.weight_structuring) * F.col("structuring")
             + F.lit(c.weight_speed) * F.col("speed_kmh") / F.lit(c.impossible_speed_kmh))
    return F.least(F.lit(c.max_score), total)


def scored_windows(features: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Features with spread, speed, structuring, score and reason (null when quiet)."""
    df = with_structuring(with_geo_speed(features, config), config)
    return (df.withColumn("risk_score", risk_score(config))
              .withColumn("reason", reason_of(config)))


def anomaly_filter(features: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the windows where at least one trigger holds."""
    df = with_structuring(with_geo_speed(features, config), config)
    return df.where(any_trigger(config))


def alerts_from_features(features: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alert rows of the windows that trip a rule."""
    scored = scored_windows(features, config)
    return scored.where(any_trigger(config)).select(*ALERT_COLUMNS)


def risk_alerts(tx: DataFrame, config: RiskConfig = DEFAULT_CONFIG, devices: str = "exact"
                ) -> DataFrame:
    """One scored, explained alert per alerting (user_id, window)."""
    return alerts_from_features(user_window_features(tx, config, devices), config)


# Grid of thresholds scanned by the backtest.
BACKTEST_AMOUNTS = (6000.0, 8000.0, 10000.0)
BACKTEST_COUNTS = (4, 5, 6)
BACKTEST_DEVICES = (2, 3, 4)


def _level(value: Column, thresholds: Sequence[float]) -> Column:
    """How many of the (ascending) thresholds ``value`` reaches."""
    out = F.lit(0)
    for t in thresholds:
        out = out + F.when(value >= F.lit(t), F.lit(1)).otherwise(F.lit(0))
    return out


def rule_backtest(features: DataFrame, config: RiskConfig = DEFAULT_CONFIG,
                  amounts: Sequence[float] = BACKTEST_AMOUNTS,
                  counts: Sequence[int] = BACKTEST_COUNTS,
                  devices: Sequence[int] = BACKTEST_DEVICES) -> DataFrame:
    """Alert windows and users per reason for every threshold setting of a grid.

    A window's reason under any setting depends only on its fixed triggers
    (travel, structuring) and on how many of the grid's amount, count and
    device thresholds it reaches. Windows are first reduced to one row per
    (user, class) with a window count (map-side combined, so a hot account
    adds at most one row per class per task); only these rows are expanded
    over the settings, and a final aggregate counts windows and distinct
    users per (setting, reason). Settings and reasons without alerts get zero
    rows from the grid itself.
    """
    amounts, counts, devices = sorted(amounts), sorted(counts), sorted(devices)
    scored = with_structuring(with_geo_speed(features, config), config)
    fixed = (F.when(impossible_travel(config), F.lit(0))
              .when(F.col("structuring") == 1, F.lit(1)).otherwise(F.lit(-1)))
    classes = (scored.select("user_id", fixed.alias("fixed"),
                             _level(F.col("distinct_devices"), devices).alias("dev_lv"),
                             _level(F.col("total_amount"), amounts).alias("amt_lv"),
                             _level(F.col("transaction_count"), counts).alias("cnt_lv"))
                     .groupBy("user_id", "fixed", "dev_lv", "amt_lv", "cnt_lv")
                     .agg(F.count(F.lit(1)).alias("n")))
    grid = [(ai, ni, ki) for ai in range(len(amounts)) for ni in range(len(counts))
            for ki in range(len(devices))]
    setting = F.explode(F.array(*[F.struct(F.lit(ai).alias("ai"), F.lit(ni).alias("ni"),
                                           F.lit(ki).alias("ki")) for ai, ni, ki in grid]))
    expanded = classes.select("*", setting.alias("s")).select("user_id", "n", "fixed", "dev_lv",
                                                             "amt_lv", "cnt_lv", "s.*")
    amt_hit = F.col("amt_lv") > F.col("ai")
    cnt_hit = F.col("cnt_lv") > F.col("ni")
    code = (F.when(F.col("fixed") >= 0, F.col("fixed"))
             .when(F.col("dev_lv") > F.col("ki"), F.lit(2))
             .when(amt_hit & cnt_hit, F.lit(3))
             .when(amt_hit, F.lit(4))
             .when(cnt_hit, F.lit(5)))
    any_code = len(REASONS)
    hits = (expanded.withColumn("code", code).where(F.col("code").isNotNull())
                    .select("user_id", "n", "ai", "ni", "ki",
                            F.explode(F.array(F.col("code"), F.lit(any_code))).alias("code")))
    totals = hits.groupBy("ai", "ni", "ki", "code").agg(
        F.sum("n").cast("long").alias("windows"), F.count_distinct("user_id").alias("users"))
    labels = REASONS + ["any"]
    spark = features.sparkSession
    full = spark.createDataFrame(
        [(ai, ni, ki, c, float(amounts[ai]), int(counts[ni]), int(devices[ki]), labels[c])
         for ai, ni, ki in grid for c in range(len(labels))],
        "ai int, ni int, ki int, code int, amount_threshold double, count_threshold int, "
        "device_threshold int, reason string")
    return (full.join(totals, ["ai", "ni", "ki", "code"], "left")
                .select("amount_threshold", "count_threshold", "device_threshold", "reason",
                        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                        F.coalesce("users", F.lit(0)).cast("long").alias("users")))
