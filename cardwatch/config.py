"""Configuration of the risk rules.

All thresholds, weights and window settings live in one frozen object, so a
batch backfill, a streaming job and a backtest that share a config apply
exactly the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RiskConfig:
    # Configurable trigger thresholds: amount total A, transaction count N,
    # distinct devices K.
    amount_threshold: float = 8000.0
    count_threshold: int = 5
    device_threshold: int = 3

    # Sliding window over event time and the streaming watermark delay.
    window_minutes: int = 10
    slide_minutes: int = 1
    watermark_minutes: int = 10

    # Fixed rule constants: structuring needs at least this many payments
    # totalling at least the floor while each stays under the ceiling;
    # travel at or above the speed limit is impossible; a same-second jump
    # further than the distance gets the placeholder speed.
    structuring_min_count: int = 3
    structuring_total_floor: float = 9000.0
    structuring_peak_ceiling: float = 10000.0
    impossible_speed_kmh: float = 1000.0
    same_second_distance_km: float = 10.0
    same_second_speed_kmh: float = 9999.0
    km_per_degree: float = 111.0

    # Score weights: 30 * total / A + 15 * n / N + 15 * devices / K
    # + 80 * structuring + 80 * speed / speed_limit, capped at the maximum.
    weight_amount: float = 30.0
    weight_count: float = 15.0
    weight_devices: float = 15.0
    weight_structuring: float = 80.0
    weight_speed: float = 80.0
    max_score: float = 100.0

    # Relative standard error of the approximate distinct device count.
    approx_device_rsd: float = 0.04

    def __post_init__(self) -> None:
        for name in ("amount_threshold", "count_threshold", "device_threshold",
                     "window_minutes", "slide_minutes", "impossible_speed_kmh"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive")
        if self.window_minutes % self.slide_minutes:
            raise ValueError("window_minutes must be a multiple of slide_minutes")
        if self.watermark_minutes < 0:
            raise ValueError("watermark_minutes must not be negative")

    @property
    def window_duration(self) -> str:
        return f"{self.window_minutes} minutes"

    @property
    def slide_duration(self) -> str:
        return f"{self.slide_minutes} minutes"

    @property
    def watermark_delay(self) -> str:
        return f"{self.watermark_minutes} minutes"

    @property
    def windows_per_event(self) -> int:
        return self.window_minutes // self.slide_minutes

    def with_thresholds(self, amount: float, count: int, devices: int) -> "RiskConfig":
        return replace(self, amount_threshold=float(amount), count_threshold=int(count),
                       device_threshold=int(devices))


    @classmethod
    def from_session(cls, spark) -> "RiskConfig":
        """The defaults, with thresholds from the session's ``spark.cardwatch.*`` settings."""
        default = cls()
        setting = lambda name, value: spark.conf.get(f"spark.cardwatch.{name}", str(value))
        return default.with_thresholds(float(setting("amountThreshold", default.amount_threshold)),
                                       int(setting("countThreshold", default.count_threshold)),
                                       int(setting("deviceThreshold", default.device_threshold)))


DEFAULT_CONFIG = RiskConfig()
