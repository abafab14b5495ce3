"""Flight legs derived from history, and the jobs built on them.

A poll is airborne for an aircraft when its chosen report (one per
``(icao24, poll_time)``) has ``on_ground`` exactly false. An aircraft's airborne
polls at most 600 s apart form one leg; a longer silence starts a new one.

After the reduction to one row per aircraft and poll, an aircraft holds at most
one row per poll, so the per-aircraft windows below stay bounded by the number
of polls in the history even when one address (``000000``) carries a large
share of all raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import callsign_display, flight_phase, haversine_km, in_conus, nan_to_null, point_ahead, utc_date
from contrail.operators.dedup import one_per_poll
from contrail.operators.lookups import with_carrier, with_region
from contrail.operators.traffic import with_second_next_poll
from contrail.schema import LEG_GAP_S

LEG_KEY = ["icao24", "first_seen"]


def leg_rows(history: DataFrame, fields: list[str] | None = None, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Chosen airborne rows tagged with their leg: ``icao24, poll_time, first_seen, fields...``."""
    fields = [f for f in (fields or []) if f != "on_ground"]
    return tag_legs(one_per_poll(history, ["on_ground", *fields]), fields, gap_s)


def tag_legs(chosen: DataFrame, fields: list[str], gap_s: int = LEG_GAP_S) -> DataFrame:
    """The airborne rows of ``chosen`` (one row per aircraft and poll) with the ``first_seen`` of their leg."""
    up = chosen.where(F.col("on_ground") == F.lit(False)).select("icao24", "poll_time", *fields)
    by_time = Window.partitionBy("icao24").orderBy("poll_time")
    starts = up.withColumn(
        "__new", F.coalesce((F.col("poll_time") - F.lag("poll_time").over(by_time)) > F.lit(gap_s), F.lit(True))
    )
    # The leg's first poll is the latest leg start at or before each row.
    first = F.max(F.when(F.col("__new"), F.col("poll_time"))).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return starts.withColumn("first_seen", first).drop("__new")


def legs_from_rows(rows: DataFrame) -> DataFrame:
    """``icao24, first_seen, last_seen, n_reports`` per leg."""
    return rows.groupBy(*LEG_KEY).agg(F.max("poll_time").alias("last_seen"), F.count(F.lit(1)).alias("n_reports"))


def flight_legs(history: DataFrame, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Each aircraft's continuous airborne stretches."""
    return legs_from_rows(leg_rows(history, gap_s=gap_s))


def overlapping(legs: DataFrame, begin, end) -> DataFrame:
    """Legs in the air at any time of ``[begin, end]`` (columns or literals)."""
    return legs.where((F.col("first_seen") <= end) & (F.col("last_seen") >= begin))


def aircraft_activity(history: DataFrame) -> DataFrame:
    """Per aircraft: reports, distinct polls, first/last poll, legs, airborne seconds, callsigns."""
    from contrail.functions.columns import normalise_callsign

    base = history.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("poll_time").alias("polls"),
        F.min("poll_time").alias("first_poll_time"), F.max("poll_time").alias("last_poll_time"),
        F.count_distinct(normalise_callsign("callsign")).alias("callsigns"),
    )
    legs = flight_legs(history).groupBy("icao24").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(F.col("last_seen") - F.col("first_seen")).alias("airborne_s"))
    return base.join(legs, "icao24", "left").select(
        "icao24", "reports", "polls", "first_poll_time", "last_poll_time",
        F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"),
        F.coalesce("airborne_s", F.lit(0)).cast("bigint").alias("airborne_s"), "callsigns",
    )


def _leg_ends(history: DataFrame, fields: list[str]) -> DataFrame:
    """Per leg, the chosen row's ``fields`` at its first and last poll (``first_*``/``last_*``)."""
    rows = leg_rows(history, fields)
    packed = F.struct(*fields)
    return rows.groupBy(*LEG_KEY).agg(
        F.max("poll_time").alias("last_seen"),
        F.min_by(packed, F.col("poll_time")).alias("first_row"),
        F.max_by(packed, F.col("poll_time")).alias("last_row"),
    )


def carrier_daily_legs(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Legs per UTC day (of first_seen) and carrier of the callsign at the leg's start."""
    ends = _leg_ends(history, ["callsign"]).select(*LEG_KEY, F.col("first_row.callsign").alias("callsign"))
    return (with_carrier(ends, carriers).groupBy(utc_date("first_seen").alias("utc_date"), "carrier")
            .agg(F.count(F.lit(1)).alias("legs")))


def region_flows(history: DataFrame, boxes: DataFrame, unplaced: str = "Unplaced") -> DataFrame:
    """Legs by the region of their first and last airborne position."""
    ends = _leg_ends(history, ["latitude", "longitude"])
    first = ends.select(*LEG_KEY, "last_row", F.col("first_row.latitude").alias("latitude"),
                        F.col("first_row.longitude").alias("longitude"))
    first = with_region(first, boxes, "from_region", unplaced).select(*LEG_KEY, "last_row", "from_region")
    last = first.select(*LEG_KEY, "from_region", F.col("last_row.latitude").alias("latitude"),
                        F.col("last_row.longitude").alias("longitude"))
    last = with_region(last, boxes, "to_region", unplaced)
    return last.groupBy("from_region", "to_region").agg(F.count(F.lit(1)).alias("legs"))


def leg_distance(history: DataFrame) -> DataFrame:
    """Per leg: path length over consecutive positions and the straight first-to-last distance."""
    rows = leg_rows(history, ["latitude", "longitude"])
    has = nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull()
    w = Window.partitionBy("icao24", "first_seen").orderBy("poll_time").rowsBetween(Window.unboundedPreceding, -1)
    prev_lat = F.last(F.when(has, F.col("latitude")), ignorenulls=True).over(w)
    prev_lon = F.last(F.when(has, F.col("longitude")), ignorenulls=True).over(w)
    seg = rows.withColumn("__has", has).withColumn(
        "__seg", F.when(F.col("__has"), haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))))
    pos = F.when(F.col("__has"), F.struct("latitude", "longitude"))
    at = F.when(F.col("__has"), F.col("poll_time"))
    agg = seg.groupBy(*LEG_KEY).agg(
        F.count(pos).alias("n"), F.sum("__seg").alias("path"),
        F.min_by(pos, at).alias("p0"), F.max_by(pos, at).alias("p1"),
    )
    two = F.col("n") >= 2
    return agg.select(
        *LEG_KEY,
        F.when(two, F.col("path")).alias("path_km"),
        F.when(two, haversine_km("p0.latitude", "p0.longitude", "p1.latitude", "p1.longitude")).alias("straight_km"),
    )


def leg_profile(history: DataFrame) -> DataFrame:
    """Per leg: highest altitude, top and mean speed, climbing and descending polls."""
    rows = leg_rows(history, ["baro_altitude", "velocity", "vertical_rate"])
    phase = flight_phase("vertical_rate")
    return rows.groupBy(*LEG_KEY).agg(
        F.max(nan_to_null("baro_altitude")).alias("max_baro_altitude"),
        F.max(nan_to_null("velocity")).alias("max_velocity"),
        F.avg(nan_to_null("velocity")).alias("mean_velocity"),
        F.count(F.when(phase == "climbing", 1)).alias("climbing_reports"),
        F.count(F.when(phase == "descending", 1)).alias("descending_reports"),
    )


def turnarounds(legs: DataFrame) -> DataFrame:
    """Time on the ground between an aircraft's consecutive legs."""
    w = Window.partitionBy("icao24").orderBy("first_seen")
    return (legs.select("icao24", F.lag("last_seen").over(w).alias("arrived"), F.col("first_seen").alias("departed"))
            .where(F.col("arrived").isNotNull())
            .select("icao24", "arrived", "departed", (F.col("departed") - F.col("arrived")).alias("ground_s")))


def carrier_airborne_hours(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per UTC day (of leg start) and carrier: legs and airborne hours (first to last
    airborne poll of each leg), the carrier taken from the callsign at the leg's start."""
    ends = _leg_ends(history, ["callsign"]).select(*LEG_KEY, "last_seen", F.col("first_row.callsign").alias("callsign"))
    return (with_carrier(ends, carriers).groupBy(utc_date("first_seen").alias("utc_date"), "carrier")
            .agg(F.count(F.lit(1)).alias("legs"),
                 (F.sum(F.col("last_seen") - F.col("first_seen")) / F.lit(3600.0)).alias("airborne_hours")))


def vanished_flights(history: DataFrame, ahead_s: int = 300) -> DataFrame:
    """Legs that end in silence although the aircraft should still be in sight.

    The aircraft has no report of any kind at the two polls after its last airborne one (legs without two later polls
    are not judged), was not descending, and neither its last position nor the point it reaches in ``ahead_s`` seconds
    at its last speed and track lies outside the continental box. Without speed or track the last position decides.
    """
    fields = ["callsign", "latitude", "longitude", "baro_altitude", "velocity", "true_track", "vertical_rate", "squawk"]
    by_time = Window.partitionBy("icao24").orderBy("poll_time")
    chosen = one_per_poll(history, ["on_ground", *fields]).withColumn("next_report", F.lead("poll_time").over(by_time))
    rows = tag_legs(chosen, [*fields, "next_report"]).withColumn("next_leg", F.lead("first_seen").over(by_time))
    last = rows.where(~F.col("next_leg").eqNullSafe(F.col("first_seen")))

    speed, track = nan_to_null("velocity"), nan_to_null("true_track")
    lat, lon = point_ahead("latitude", "longitude", track, speed * F.lit(ahead_s / 1000.0))
    stays = speed.isNull() | track.isNull() | in_conus(lat, lon)
    suspect = last.where((flight_phase("vertical_rate") != "descending") & in_conus("latitude", "longitude") & stays)
    polls = with_second_next_poll(history.select("poll_time").distinct())
    silent = F.col("next_report").isNull() | (F.col("next_report") > F.col("second_next_poll"))
    return suspect.join(polls, "poll_time").where(F.col("second_next_poll").isNotNull() & silent).select(
        *LEG_KEY, F.col("poll_time").alias("last_seen"), callsign_display("callsign").alias("callsign"),
        "latitude", "longitude", "baro_altitude", "squawk")
