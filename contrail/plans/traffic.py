"""Traffic statistics, audits and estimates over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import approx as A
from contrail.operators import episodes as E
from contrail.operators import quality as Q
from contrail.operators import traffic as T
from contrail.sources.tables import Tables


def busiest_polls(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The polls with the most flights in the air."""
    return T.busiest_polls(Tables(spark, root).history, k)


def board_history(spark: SparkSession, root: str) -> DataFrame:
    """Live counts (summary, phases, regions, carriers) replayed for every poll."""
    t = Tables(spark, root)
    return T.board_history(t.history, t.carriers, t.region_boxes)


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: reports, polls, aircraft seen and aircraft airborne."""
    return T.daily_traffic(Tables(spark, root).history)


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Airborne reports and aircraft per UTC day and one-degree cell."""
    return T.grid_density(Tables(spark, root).history)


def country_mix(spark: SparkSession, root: str) -> DataFrame:
    """Reports and aircraft per UTC day and country of registration."""
    return T.country_mix(Tables(spark, root).history)


def hourly_region_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Airborne aircraft per UTC hour and US region."""
    t = Tables(spark, root)
    return T.hourly_region_traffic(t.history, t.region_boxes)


def position_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports per UTC day and position source."""
    return T.position_source_counts(Tables(spark, root).history)


def sensor_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports and aircraft per receiver."""
    return T.sensor_report_counts(Tables(spark, root).history)


def fastest_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The fastest airborne aircraft of each UTC day."""
    return T.fastest_per_day(Tables(spark, root).history, k)


def unmapped_callsign_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Airborne callsign prefixes missing from the carrier lookup."""
    t = Tables(spark, root)
    return T.unmapped_callsign_prefixes(t.history, t.carriers)


def poll_gaps(spark: SparkSession, root: str, max_gap_s: int = 450) -> DataFrame:
    """Holes in the poll series."""
    return T.poll_gaps(Tables(spark, root).history, max_gap_s)


def emergency_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of one emergency squawk per aircraft."""
    return E.emergency_episodes(Tables(spark, root).history)


def emergency_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Each emergency with flight, airline, region and outcome."""
    t = Tables(spark, root)
    return E.emergency_incident_report(t.history, t.carriers, t.region_boxes)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """History size and ingest-time span."""
    return Q.ingest_audit(Tables(spark, root).history)


def partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stored date partition: size, spans and misfiled rows."""
    return Q.partition_audit(Tables(spark, root).history)


def poll_date_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose stored date is not the UTC date of their poll."""
    return Q.poll_date_mismatches(Tables(spark, root).history)


def late_arrivals(spark: SparkSession, root: str, max_lag_s: int = 600) -> DataFrame:
    """Rows ingested late relative to their poll, per UTC day."""
    return Q.late_arrivals(Tables(spark, root).history, max_lag_s)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaNs per state field and UTC day."""
    return Q.column_null_profile(Tables(spark, root).history)


def approx_distinct_aircraft_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct aircraft per UTC day."""
    return A.approx_distinct_aircraft_daily(Tables(spark, root).history)


def approx_velocity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated airborne speed quantiles per flight phase."""
    return A.approx_velocity_quantiles(Tables(spark, root).history)


def contact_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated contact-lag quantiles per position source."""
    return A.contact_lag_quantiles(Tables(spark, root).history)
