"""Traffic statistics over the history: per poll, day, hour, cell, country and source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import (
    epoch_timestamp,
    flight_phase,
    is_likely_military,
    nan_to_null,
    normalise_callsign,
    position_source_name,
    utc_date,
)
from contrail.operators.dedup import one_per_poll
from contrail.operators.lookups import with_carrier, with_region



def chosen_airborne(history: DataFrame, fields: list[str], chosen: DataFrame | None = None) -> DataFrame:
    """Chosen report per aircraft and poll, kept when ``on_ground`` is exactly false,
    with NaN speeds, rates and positions as nulls. ``chosen`` reuses an existing
    reduction that carries ``on_ground`` and ``fields``."""
    if chosen is None:
        chosen = one_per_poll(history, ["on_ground", *[f for f in fields if f != "on_ground"]])
    up = chosen.where(F.col("on_ground") == F.lit(False))
    return up.select("icao24", "poll_time", *[
        nan_to_null(f).alias(f) if f in ("vertical_rate", "velocity", "latitude", "longitude") else F.col(f)
        for f in fields])


def poll_flight_counts(history: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Flights in the air at every distinct poll (0 when a poll has none)."""
    chosen = one_per_poll(history, ["on_ground"]) if chosen is None else chosen
    return chosen.groupBy("poll_time").agg(
        F.count(F.when(F.col("on_ground") == F.lit(False), 1)).cast("int").alias("flights_in_air"))


def busiest_polls(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` polls with most flights in the air, ties by earlier poll."""
    order = [F.desc("flights_in_air"), F.asc("poll_time")]
    top = poll_flight_counts(history).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "poll_time", "flights_in_air")


def board_history(history: DataFrame, carriers: DataFrame, boxes: DataFrame) -> DataFrame:
    """Live counts replayed for every poll: summary, phases, regions and carriers.

    One pass: the history is reduced once to one row per aircraft and poll; each
    row then emits its board entries (a summary entry counting 1 when airborne
    and 0 otherwise, so polls with no flights keep a summary row) and a single
    aggregation counts them.
    """
    chosen = one_per_poll(history, ["on_ground", "vertical_rate", "latitude", "longitude", "callsign"])
    air = F.col("on_ground") == F.lit(False)
    # Only airborne rows need a region; others get no position and so no box.
    placed = chosen.withColumn("latitude", F.when(air, F.col("latitude"))).withColumn(
        "longitude", F.when(air, F.col("longitude")))
    tagged = with_carrier(with_region(placed, boxes, "region", unplaced=""), carriers)
    air = F.col("on_ground") == F.lit(False)

    def entry(board, label, when=None, value=F.lit(1)):
        e = F.struct(F.lit(board).alias("board"), label.alias("label"), value.alias("v"))
        return e if when is None else F.when(when, e)

    entries = F.array_compact(F.array(
        entry("summary", F.lit("flights_in_air"), value=F.when(air, 1).otherwise(0)),
        entry("phases", flight_phase("vertical_rate"), air),
        entry("regions", F.col("region"), air & (F.col("region") != F.lit(""))),
        entry("carriers", F.col("carrier"), air),
    ))
    return tagged.select("poll_time", F.explode(entries).alias("e")).groupBy(
        "poll_time", F.col("e.board").alias("board"), F.col("e.label").alias("label")).agg(
        F.sum("e.v").cast("int").alias("flight_count"))


def daily_traffic(history: DataFrame) -> DataFrame:
    """Per UTC day: reports, polls, aircraft seen and aircraft airborne.

    One reduction to one row per aircraft and poll also counts the raw rows of
    each, so reports, polls and aircraft all come from the reduced rows.
    """
    chosen = one_per_poll(history, ["on_ground"], aggs={"n_rows": F.count(F.lit(1))})
    air = F.col("on_ground") == F.lit(False)
    return chosen.groupBy(utc_date("poll_time").alias("utc_date")).agg(
        F.sum("n_rows").cast("bigint").alias("reports"), F.count_distinct("poll_time").alias("polls"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(air, F.col("icao24"))).alias("airborne_aircraft"))


def grid_density(history: DataFrame) -> DataFrame:
    """Airborne reports and aircraft per UTC day and one-degree cell."""
    up = chosen_airborne(history, ["latitude", "longitude"]).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return up.groupBy(utc_date("poll_time").alias("utc_date"),
                      F.floor("latitude").cast("int").alias("lat_cell"),
                      F.floor("longitude").cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"))


def country_mix(history: DataFrame) -> DataFrame:
    """Reports and aircraft per UTC day and country of registration (as stored)."""
    return history.groupBy(utc_date("poll_time").alias("utc_date"), "origin_country").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"))


def hourly_region_traffic(history: DataFrame, boxes: DataFrame) -> DataFrame:
    """Distinct airborne aircraft and reports per UTC hour and US region."""
    up = with_region(chosen_airborne(history, ["latitude", "longitude"]), boxes)
    hour = epoch_timestamp(F.col("poll_time") - F.pmod(F.col("poll_time"), F.lit(3600))).alias("hour")
    return up.groupBy(hour, "region").agg(F.count_distinct("icao24").alias("aircraft"),
                                          F.count(F.lit(1)).alias("reports"))


def position_source_counts(history: DataFrame) -> DataFrame:
    """Reports per UTC day and position source, with readable names."""
    return history.groupBy(utc_date("poll_time").alias("utc_date"), "position_source").agg(
        F.count(F.lit(1)).alias("reports")).select(
        "utc_date", "position_source", position_source_name("position_source").alias("source_name"), "reports")


def sensor_report_counts(history: DataFrame) -> DataFrame:
    """Reports, aircraft and poll span per receiver id (each id once per row)."""
    ids = F.array_distinct(F.filter(F.col("sensors"), lambda s: s.isNotNull()))
    pairs = history.where(F.col("sensors").isNotNull()).select(
        F.explode(ids).alias("sensor"), "icao24", "poll_time")
    return pairs.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"),
        F.min("poll_time").alias("first_poll_time"), F.max("poll_time").alias("last_poll_time"))


def fastest_per_day(history: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` aircraft with the highest airborne speed that day.

    ``row_number() <= k`` lets Spark add a partial per-day limit before the
    shuffle, so a day's group never exceeds ``k`` rows per input task.
    """
    up = chosen_airborne(history, ["velocity"]).where(F.col("velocity").isNotNull())
    best = up.groupBy(utc_date("poll_time").alias("utc_date"), "icao24").agg(F.max("velocity").alias("max_velocity"))
    w = Window.partitionBy("utc_date").orderBy(F.desc("max_velocity"), F.asc("icao24"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "utc_date", "rank", "icao24", "max_velocity", is_likely_military("max_velocity").alias("is_likely_military"))


def unmapped_callsign_prefixes(history: DataFrame, carriers: DataFrame) -> DataFrame:
    """Airborne callsign prefixes that the carrier lookup does not cover ('Other')."""
    up = with_carrier(chosen_airborne(history, ["callsign"]), carriers)
    other = up.where(F.col("carrier") == F.lit("Other"))
    return other.groupBy(F.substring(normalise_callsign("callsign"), 1, 3).alias("prefix")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("icao24").alias("aircraft"))


def poll_gaps(history: DataFrame, max_gap_s: int = 450, interval_s: int = 300, chunk_s: int = 86400) -> DataFrame:
    """Holes in the poll series longer than ``max_gap_s``.

    Distinct poll times are ordered within chunks of ``chunk_s`` seconds (days);
    the gap across a chunk boundary pairs a chunk's first poll with the last
    poll of the nearest earlier non-empty chunk, taken from a one-row-per-chunk
    summary. No single task orders the whole series.
    """
    polls = history.select("poll_time").distinct().withColumn("chunk", F.floor(F.col("poll_time") / F.lit(chunk_s)))
    inner = polls.select(
        F.lag("poll_time").over(Window.partitionBy("chunk").orderBy("poll_time")).alias("prev_poll_time"),
        F.col("poll_time").alias("next_poll_time"))
    ends = polls.groupBy("chunk").agg(F.min("poll_time").alias("first"), F.max("poll_time").alias("last"))
    across = ends.select(F.lag("last").over(Window.orderBy("chunk")).alias("prev_poll_time"),
                         F.col("first").alias("next_poll_time"))
    pairs = inner.unionByName(across).where(F.col("prev_poll_time").isNotNull())
    gap = F.col("next_poll_time") - F.col("prev_poll_time")
    return pairs.where(gap > F.lit(max_gap_s)).select(
        "prev_poll_time", "next_poll_time", gap.alias("gap_s"),
        (F.round(gap / F.lit(float(interval_s))).cast("bigint") - 1).alias("missing_polls"))


def with_second_next_poll(polls: DataFrame, chunk_s: int = 86400) -> DataFrame:
    """Distinct ``poll_time`` values with ``second_next_poll``, the poll after the next one (null for the last two).

    As in ``poll_gaps``, polls are ordered within days, and only a one-row-per-day summary is ordered as a whole.
    """
    polls = polls.select("poll_time", F.floor(F.col("poll_time") / F.lit(chunk_s)).alias("chunk"))
    by_time, by_chunk = Window.partitionBy("chunk").orderBy("poll_time"), Window.orderBy("chunk")
    inner = polls.select("chunk", "poll_time", F.row_number().over(by_time).alias("n"),
                         F.lead("poll_time", 1).over(by_time).alias("next"), F.lead("poll_time", 2).over(by_time).alias("second"))
    # A day's first two polls; the day after may hold only one, then the second is the first of the day after that.
    heads = inner.where(F.col("n") == 1)
    later = heads.select("chunk", F.lead("poll_time", 1).over(by_chunk).alias("later_1"),
                         F.coalesce(F.lead("next", 1).over(by_chunk), F.lead("poll_time", 2).over(by_chunk)).alias("later_2"))
    across = F.when(F.col("next").isNull(), F.col("later_2")).otherwise(F.col("later_1"))
    return inner.join(later, "chunk").select("poll_time", F.coalesce("second", across).alias("second_next_poll"))
