"""Approximate statistics for very large histories (sketches, not exact sorts).

``approx_count_distinct`` is a HyperLogLog++ sketch and ``percentile_approx`` a
Greenwald-Khanna summary; both merge partial results from every task, so no
group is ever sorted or gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import flight_phase, utc_date
from contrail.operators.traffic import chosen_airborne

# Relative standard deviation of the distinct-count sketch (1% keeps it well
# inside a 5% error bound) and the quantile summaries' accuracy (rank error 1/N).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_aircraft_daily(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact report count and estimated distinct aircraft."""
    return history.groupBy(utc_date("poll_time").alias("utc_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft_estimate"))


def approx_velocity_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per flight phase: airborne report count and estimated speed quantiles."""
    up = chosen_airborne(history, ["velocity", "vertical_rate"]).where(F.col("velocity").isNotNull())
    q = F.percentile_approx("velocity", [0.5, 0.9, 0.99], accuracy)
    return up.groupBy(flight_phase("vertical_rate").alias("phase")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "phase", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def contact_lag_quantiles(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per position source: rows, estimated median and 95th percentile of contact lag, worst lag."""
    lag = (F.col("poll_time") - F.col("last_contact")).alias("lag_s")
    rows = history.where(F.col("last_contact").isNotNull()).select("position_source", lag)
    q = F.percentile_approx("lag_s", [0.5, 0.95], accuracy)
    return rows.groupBy("position_source").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag_s").alias("max_lag_s")).select(
        "position_source", "n", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"), "max_lag_s")
