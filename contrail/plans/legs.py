"""Flight-leg jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import lookback_bounds
from contrail.operators import legs as L
from contrail.operators.history import most_active_aircraft
from contrail.sources.tables import Tables


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each aircraft's continuous airborne stretches."""
    return L.flight_legs(Tables(spark, root).history)


def flights_in_window(spark: SparkSession, root: str, begin=None, end=None) -> DataFrame:
    """Legs in the air at any time of a window (default: the last two hours of history)."""
    h = Tables(spark, root).history
    last, end = lookback_bounds(h.agg(F.max("poll_time")).scalar() if end is None else F.lit(end), 7200)
    begin = last if begin is None else F.lit(begin)
    return L.overlapping(L.flight_legs(h), begin, end)


def flights_for_aircraft(spark: SparkSession, root: str, icao24=None, begin=None, end=None) -> DataFrame:
    """One aircraft's legs over a period (default: the 24 hours up to the last poll;
    default aircraft: the most active). Only that aircraft's rows are read."""
    h = Tables(spark, root).history
    who = most_active_aircraft(h) if icao24 is None else F.lit(icao24)
    last, end = lookback_bounds(h.agg(F.max("poll_time")).scalar() if end is None else F.lit(end), 86400)
    begin = last if begin is None else F.lit(begin)
    return L.overlapping(L.flight_legs(h.where(F.col("icao24") == who)), begin, end)


def aircraft_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft: reports, polls, span, legs, airborne time and callsigns."""
    return L.aircraft_activity(Tables(spark, root).history)


def carrier_daily_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs per airline per UTC day."""
    t = Tables(spark, root)
    return L.carrier_daily_legs(t.history, t.carriers)


def region_flows(spark: SparkSession, root: str) -> DataFrame:
    """Legs by region of first and last airborne position."""
    t = Tables(spark, root)
    return L.region_flows(t.history, t.region_boxes)


def leg_distance(spark: SparkSession, root: str) -> DataFrame:
    """Path and straight-line length of each leg."""
    return L.leg_distance(Tables(spark, root).history)


def leg_profile(spark: SparkSession, root: str) -> DataFrame:
    """Altitude, speed and climb profile of each leg."""
    return L.leg_profile(Tables(spark, root).history)


def turnarounds(spark: SparkSession, root: str) -> DataFrame:
    """Ground time between an aircraft's consecutive legs."""
    return L.turnarounds(L.flight_legs(Tables(spark, root).history))


def carrier_airborne_hours(spark: SparkSession, root: str) -> DataFrame:
    """Legs and airborne hours per airline per UTC day."""
    t = Tables(spark, root)
    return L.carrier_airborne_hours(t.history, t.carriers)


def vanished_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights that fell silent in mid-air inside the covered area."""
    return L.vanished_flights(Tables(spark, root).history)
