"""Column expressions shared by batch and streaming jobs (all JVM-side built-ins)."""

from contrail.functions.columns import (
    callsign_prefix,
    callsign_display,
    emergency_type,
    epoch_timestamp,
    flight_phase,
    haversine_km,
    in_conus,
    is_likely_military,
    lookback_bounds,
    nan_to_null,
    normalise_callsign,
    position_source_name,
    utc_date,
)
