"""Lookups over the state history: by area, time range, aircraft and callsign."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import callsign_display, haversine_km, in_conus, nan_to_null, normalise_callsign, utc_date
from contrail.operators.dedup import one_per_poll, preferred
from contrail.schema import CONUS_LAT_MAX, CONUS_LAT_MIN, CONUS_LON_MAX, CONUS_LON_MIN, HISTORY_FIELDS


def time_range(df: DataFrame, begin: int | None, end: int | None, slack_days: int | None = 1) -> DataFrame:
    """Inclusive ``poll_time`` range; with ``slack_days`` also a ``poll_date`` range
    so a date-partitioned history reads only the partitions the range can need."""
    if begin is not None:
        df = df.where(F.col("poll_time") >= F.lit(begin))
    if end is not None:
        df = df.where(F.col("poll_time") <= F.lit(end))
    if slack_days is not None:
        if begin is not None:
            df = df.where(F.col("poll_date") >= F.date_sub(utc_date(F.lit(begin)), slack_days))
        if end is not None:
            df = df.where(F.col("poll_date") <= F.date_add(utc_date(F.lit(end)), slack_days))
    return df


def most_active_aircraft(history: DataFrame):
    """Scalar: the address with the most distinct polls (ties by least address)."""
    per = history.groupBy("icao24").agg(F.count_distinct("poll_time").alias("n"))
    return per.orderBy(F.desc("n"), F.asc("icao24")).limit(1).select("icao24").scalar()


def most_used_callsign(history: DataFrame):
    """Scalar: the normalised callsign with the most reports (ties by least text)."""
    cs = history.select(normalise_callsign("callsign").alias("cs")).where(F.col("cs").isNotNull())
    per = cs.groupBy("cs").agg(F.count(F.lit(1)).alias("n"))
    return per.orderBy(F.desc("n"), F.asc("cs")).limit(1).select("cs").scalar()


def states_in_box(history: DataFrame, lamin: float = CONUS_LAT_MIN, lamax: float = CONUS_LAT_MAX,
                  lomin: float = CONUS_LON_MIN, lomax: float = CONUS_LON_MAX,
                  begin: int | None = None, end: int | None = None) -> DataFrame:
    """Reports inside a box (edges included), optionally within a poll-time range.

    Plain range comparisons reach the Parquet scan as pushed filters; they also
    exclude null and NaN positions (Spark orders NaN above every number).
    """
    box = F.col("latitude").between(lamin, lamax) & F.col("longitude").between(lomin, lomax)
    return time_range(history.where(box), begin, end).select(*HISTORY_FIELDS)


def history_between(history: DataFrame, begin: int, end: int, slack_days: int = 1) -> DataFrame:
    """Reports of an inclusive poll-time range.

    Selection is by ``poll_time``; the stored ``poll_date`` only prunes partitions.
    A writer's local date differs from the UTC date by at most one day for any
    real time zone (UTC-12 .. UTC+14), hence ``slack_days`` of 1 around the range.
    """
    return time_range(history, begin, end, slack_days).select(*HISTORY_FIELDS)


TRACK_FIELDS = ["callsign", "latitude", "longitude", "baro_altitude", "geo_altitude", "on_ground",
                "velocity", "true_track", "vertical_rate", "squawk"]


def aircraft_track(history: DataFrame, icao24, begin: int | None = None, end: int | None = None) -> DataFrame:
    """One aircraft's reports in time order, one chosen row per poll, numbered ``seq``."""
    rows = time_range(history.where(F.col("icao24") == icao24), begin, end)
    chosen = one_per_poll(rows)
    seq = F.row_number().over(Window.partitionBy("icao24").orderBy("poll_time")).cast("int")
    return chosen.select(seq.alias("seq"), "icao24", "poll_time", *TRACK_FIELDS)


def callsign_search(history: DataFrame, callsign, begin: int | None = None, end: int | None = None) -> DataFrame:
    """Aircraft that flew under a callsign (trimmed, case-insensitive) in a time range."""
    wanted = normalise_callsign(callsign if not isinstance(callsign, str) else F.lit(callsign))
    rows = time_range(history, begin, end).where(normalise_callsign("callsign") == wanted)
    return rows.groupBy("icao24").agg(
        F.min("poll_time").alias("first_poll_time"), F.max("poll_time").alias("last_poll_time"),
        F.count_distinct("poll_time").alias("polls"),
    )


def aircraft_last_position(history: DataFrame) -> DataFrame:
    """Every aircraft's last report with a position, however old."""
    placed = history.where(nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull())
    last = preferred(placed, ["icao24"], ["latitude", "longitude", "baro_altitude", "on_ground", "callsign"],
                     lead={"poll_time": F.col("poll_time")})
    return last.select("icao24", "poll_time", "latitude", "longitude", "baro_altitude", "on_ground",
                       callsign_display("callsign").alias("callsign"))


def callsign_changes(history: DataFrame) -> DataFrame:
    """Polls at which an aircraft's (normalised, non-null) callsign differs from the
    previous non-null one."""
    chosen = one_per_poll(history, ["callsign"]).select("icao24", "poll_time",
                                                       normalise_callsign("callsign").alias("cs"))
    named = chosen.where(F.col("cs").isNotNull())
    prev = F.lag("cs").over(Window.partitionBy("icao24").orderBy("poll_time"))
    return (named.withColumn("old_callsign", prev)
            .where(F.col("old_callsign").isNotNull() & (F.col("old_callsign") != F.col("cs")))
            .select("icao24", "poll_time", "old_callsign", F.col("cs").alias("new_callsign")))


def position_jumps(history: DataFrame, max_speed_ms: float = 400.0) -> DataFrame:
    """Consecutive positioned reports of one aircraft implying more than ``max_speed_ms``."""
    chosen = one_per_poll(history, ["latitude", "longitude"])
    placed = chosen.where(nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull())
    w = Window.partitionBy("icao24").orderBy("poll_time")
    pairs = placed.select(
        "icao24", F.lag("poll_time").over(w).alias("from_time"), F.col("poll_time").alias("to_time"),
        F.lag("latitude").over(w).alias("lat0"), F.lag("longitude").over(w).alias("lon0"), "latitude", "longitude",
    ).where(F.col("from_time").isNotNull())
    dist = pairs.withColumn("distance_km", haversine_km("lat0", "lon0", "latitude", "longitude")).withColumn(
        "implied_speed_ms", F.col("distance_km") * 1000.0 / (F.col("to_time") - F.col("from_time")))
    return dist.where(F.col("implied_speed_ms") > F.lit(max_speed_ms)).select(
        "icao24", "from_time", "to_time", "distance_km", "implied_speed_ms")


def squawk_changes(history: DataFrame) -> DataFrame:
    """Polls at which an aircraft's transponder code differs from its previous
    (non-null) code, with whether the new code is an emergency code."""
    from contrail.functions.columns import is_emergency

    chosen = one_per_poll(history, ["squawk"]).where(F.col("squawk").isNotNull())
    prev = F.lag("squawk").over(Window.partitionBy("icao24").orderBy("poll_time"))
    return (chosen.withColumn("old_squawk", prev)
            .where(F.col("old_squawk").isNotNull() & (F.col("old_squawk") != F.col("squawk")))
            .select("icao24", "poll_time", "old_squawk", F.col("squawk").alias("new_squawk"),
                    is_emergency("squawk").alias("to_emergency")))
