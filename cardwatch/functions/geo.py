"""Distance and speed of a user window.

Distance is the bounding-box diagonal of the window's positions in degrees
times a fixed km per degree. Longitude is not scaled by latitude and there is
no wrap at the antimeridian: these define the rule's result. Speed divides the
distance by the span from the window's first to its last event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CONFIG, RiskConfig


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def geo_spread_km(lat_spread: Column | str, lon_spread: Column | str,
                  config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """km per degree times the diagonal of the latitude and longitude spreads."""
    dlat, dlon = _c(lat_spread), _c(lon_spread)
    return F.lit(config.km_per_degree) * F.sqrt(dlat * dlat + dlon * dlon)


def travel_speed_kmh(spread_km: Column | str, span_s: Column | str,
                     config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """km/h over the span; a same-second jump scores the placeholder speed if far enough."""
    km, span = _c(spread_km), _c(span_s)
    return (F.when(span > 0, km * F.lit(3600.0) / span.cast("double"))
            .when(km > F.lit(config.same_second_distance_km), F.lit(config.same_second_speed_kmh))
            .otherwise(F.lit(0.0)))
