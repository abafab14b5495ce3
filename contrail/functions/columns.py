"""Scalar column functions.

Every function maps Columns to a Column built from ``pyspark.sql.functions`` so
expressions stay inside whole-stage code generation; none uses a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import (
    CONUS_LAT_MAX,
    CONUS_LAT_MIN,
    CONUS_LON_MAX,
    CONUS_LON_MIN,
    EARTH_RADIUS_KM,
    EMERGENCY_TYPES,
    MILITARY_SPEED_MS,
    PHASE_RATE_MS,
    POSITION_SOURCE_NAMES,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, passes through.

    Spark orders NaN above every number, which would make a NaN speed the fastest
    and a NaN climb rate 'climbing'. Jobs treat NaN as a missing value instead.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / F.lit(86400)).cast("int"))


def epoch_timestamp(epoch_s: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(epoch_s))


def flight_phase(vertical_rate: Column | str) -> Column:
    """'unknown' for null or NaN, 'climbing' above +2 m/s, 'descending' below -2 m/s,
    otherwise 'cruising' (exactly +/-2 m/s included)."""
    vr = nan_to_null(vertical_rate)
    return (
        F.when(vr.isNull(), F.lit("unknown"))
        .when(vr > F.lit(PHASE_RATE_MS), F.lit("climbing"))
        .when(vr < F.lit(-PHASE_RATE_MS), F.lit("descending"))
        .otherwise(F.lit("cruising"))
    )


def emergency_type(squawk: Column | str) -> Column:
    """Name of an emergency squawk code; null for any other or padded code."""
    sq = _col(squawk)
    out = None
    for code, name in EMERGENCY_TYPES.items():
        out = (F.when if out is None else out.when)(sq == F.lit(code), F.lit(name))
    return out


def is_emergency(squawk: Column | str) -> Column:
    """True exactly for the emergency codes; null squawks are false."""
    return F.coalesce(_col(squawk).isin(list(EMERGENCY_TYPES)), F.lit(False))


# The ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip_whitespace(text: Column | str) -> Column:
    """Text without surrounding white space (a code-generated character-set trim)."""
    return F.trim(_col(text), F.lit(WHITESPACE))


def normalise_callsign(callsign: Column | str) -> Column:
    """Callsign trimmed of surrounding white space and upper-cased; null if empty."""
    c = F.upper(strip_whitespace(callsign))
    return F.when(F.length(c) > 0, c)


def callsign_display(callsign: Column | str) -> Column:
    """Callsign trimmed of surrounding white space, case kept; null if empty."""
    c = strip_whitespace(callsign)
    return F.when(F.length(c) > 0, c)


def is_general_aviation(normalised: Column | str) -> Column:
    """'N' followed by a digit marks a general-aviation registration."""
    return _col(normalised).rlike(r"^N[0-9]")


def is_likely_military(velocity: Column | str) -> Column:
    """True when the speed is strictly above 290 m/s; false for null or NaN."""
    return F.coalesce(nan_to_null(velocity) > F.lit(MILITARY_SPEED_MS), F.lit(False))


def position_source_name(position_source: Column | str) -> Column:
    """Readable name of a position source code; null for unknown codes."""
    names = F.array(*[F.lit(n) for n in POSITION_SOURCE_NAMES])
    return F.get(names, _col(position_source))


def in_conus(latitude: Column | str = "latitude", longitude: Column | str = "longitude",
             lamin: float = CONUS_LAT_MIN, lamax: float = CONUS_LAT_MAX,
             lomin: float = CONUS_LON_MIN, lomax: float = CONUS_LON_MAX) -> Column:
    """Position inside a box, edges included; null or NaN positions are false."""
    lat, lon = nan_to_null(latitude), nan_to_null(longitude)
    return F.coalesce(lat.between(lamin, lamax) & lon.between(lomin, lomax), F.lit(False))


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points on a sphere (degrees in, km out)."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def point_ahead(latitude: Column | str, longitude: Column | str, bearing: Column | str, distance_km: Column | str,
                radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column]:
    """``(latitude, longitude)`` reached on a great circle from a point, by initial bearing (degrees from north)."""
    lat, lon = _col(latitude), _col(longitude)
    arc, phi, theta = _col(distance_km) / F.lit(radius_km), F.radians(lat), F.radians(_col(bearing))
    sine = F.sin(phi) * F.cos(arc) + F.cos(phi) * F.sin(arc) * F.cos(theta)
    sine = F.least(F.greatest(sine, F.lit(-1.0)), F.lit(1.0))
    turned = lon + F.degrees(F.atan2(F.sin(theta) * F.sin(arc) * F.cos(phi), F.cos(arc) - F.sin(phi) * sine))
    wrapped = F.when(turned > 180, turned - 360).when(turned < -180, turned + 360).otherwise(turned)
    # Standing still keeps the exact position, which may lie on the edge of a box.
    return F.when(arc == 0, lat).otherwise(F.degrees(F.asin(sine))), F.when(arc == 0, lon).otherwise(wrapped)


def callsign_prefix(callsign: Column | str) -> Column:
    """Carrier prefix: the first three characters of the normalised callsign."""
    return F.substring(normalise_callsign(callsign), 1, 3)


def lookback_bounds(end: Column | int, seconds: int) -> tuple[Column, Column]:
    """``(begin, end)`` epoch seconds of a window of ``seconds`` ending at ``end``
    (2 hours for all flights, 24 hours for one aircraft)."""
    end_col = end if isinstance(end, Column) else F.lit(end)
    return end_col - F.lit(seconds), end_col
