"""History lookup jobs: area, time range, aircraft, callsign and emergencies.

Parameters that a caller usually supplies (an aircraft, a callsign, a range)
default to values the job derives from the history itself as scalar
subqueries, so the job runs over the whole table without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import history as H
from contrail.operators.live import emergency_reports as _emergency_reports
from contrail.schema import CONUS_LAT_MAX, CONUS_LAT_MIN, CONUS_LON_MAX, CONUS_LON_MIN, HISTORY_FIELDS
from contrail.sources.tables import Tables


def states_in_box(spark: SparkSession, root: str, lamin: float = CONUS_LAT_MIN, lamax: float = CONUS_LAT_MAX,
                  lomin: float = CONUS_LON_MIN, lomax: float = CONUS_LON_MAX,
                  begin: int | None = None, end: int | None = None) -> DataFrame:
    """History reports inside a box (default: continental US), optionally in a time range."""
    return H.states_in_box(Tables(spark, root).history, lamin, lamax, lomin, lomax, begin, end)


def history_between(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """History reports with ``begin <= poll_time <= end`` (default: the whole span)."""
    h = Tables(spark, root).history
    begin = h.agg(F.min("poll_time")).scalar() if begin is None else begin
    end = h.agg(F.max("poll_time")).scalar() if end is None else end
    return H.history_between(h, begin, end)


def aircraft_track(spark: SparkSession, root: str, icao24=None, begin: int | None = None,
                   end: int | None = None) -> DataFrame:
    """One aircraft's track, one report per poll (default aircraft: the most active)."""
    h = Tables(spark, root).history
    return H.aircraft_track(h, H.most_active_aircraft(h) if icao24 is None else F.lit(icao24), begin, end)


def emergency_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every history report carrying an emergency squawk."""
    return _emergency_reports(Tables(spark, root).history).select(*HISTORY_FIELDS)


def callsign_search(spark: SparkSession, root: str, callsign=None, begin: int | None = None,
                    end: int | None = None) -> DataFrame:
    """Aircraft that flew under a callsign (default: the most used one)."""
    h = Tables(spark, root).history
    return H.callsign_search(h, H.most_used_callsign(h) if callsign is None else callsign, begin, end)


def aircraft_last_position(spark: SparkSession, root: str) -> DataFrame:
    """Every aircraft's last known position."""
    return H.aircraft_last_position(Tables(spark, root).history)


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Polls where an aircraft starts reporting a different callsign."""
    return H.callsign_changes(Tables(spark, root).history)


def position_jumps(spark: SparkSession, root: str, max_speed_ms: float = 400.0) -> DataFrame:
    """Consecutive reports implying an impossible speed."""
    return H.position_jumps(Tables(spark, root).history, max_speed_ms)


def squawk_changes(spark: SparkSession, root: str) -> DataFrame:
    """Transponder code changes per aircraft, flagging changes to an emergency code."""
    return H.squawk_changes(Tables(spark, root).history)
