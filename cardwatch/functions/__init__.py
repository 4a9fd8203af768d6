"""Column expressions shared by the operators."""

from cardwatch.functions.geo import geo_spread_km, travel_speed_kmh
from cardwatch.functions.ids import check_id_param, check_range_param, is_valid_id
from cardwatch.functions.money import exact_sum, exact_total, exact_units
from cardwatch.functions.timecols import (
    epoch_millis,
    epoch_seconds,
    event_time_from_ms,
    utc_date,
    utc_hour,
    utc_text,
)

__all__ = [
    "check_id_param", "check_range_param", "epoch_millis", "epoch_seconds",
    "event_time_from_ms", "exact_sum", "exact_total", "exact_units",
    "geo_spread_km", "is_valid_id", "travel_speed_kmh", "utc_date", "utc_hour", "utc_text",
]
