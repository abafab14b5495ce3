"""Ingest and source-quality audits of the history and the landed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import utc_date
from contrail.schema import DOUBLE_FIELDS, STATE_FIELDS



def ingest_audit(history: DataFrame) -> DataFrame:
    """One row: history size and the span of ingest times."""
    return history.agg(F.count(F.lit(1)).alias("row_count"), F.min("ingested_at").alias("first_ingested_at"),
                       F.max("ingested_at").alias("last_ingested_at"))


def partition_audit(history: DataFrame) -> DataFrame:
    """Per stored ``poll_date``: rows, poll and ingest spans, rows filed under the wrong date."""
    wrong = F.col("poll_date") != utc_date("poll_time")
    return history.groupBy("poll_date").agg(
        F.count(F.lit(1)).alias("rows"), F.min("poll_time").alias("first_poll_time"),
        F.max("poll_time").alias("last_poll_time"), F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"), F.count(F.when(wrong, 1)).alias("misfiled_rows"))


def poll_date_mismatches(history: DataFrame) -> DataFrame:
    """Rows whose stored date is not the UTC date of their poll, per (stored, UTC) date pair."""
    day = utc_date("poll_time")
    return history.where(F.col("poll_date") != day).groupBy("poll_date", day.alias("utc_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("poll_time").alias("first_poll_time"),
        F.max("poll_time").alias("last_poll_time"))


def late_arrivals(history: DataFrame, max_lag_s: int = 600) -> DataFrame:
    """Per UTC day of the poll: rows, rows ingested more than ``max_lag_s`` late, worst lag."""
    lag = F.unix_micros("ingested_at") / F.lit(1e6) - F.col("poll_time")
    rows = history.select(utc_date("poll_time").alias("utc_date"), lag.alias("lag_s"))
    return rows.groupBy("utc_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lag_s") > F.lit(max_lag_s), 1)).alias("late_rows"),
        F.max("lag_s").alias("max_lag_s_seen")).withColumn("late_share", F.col("late_rows") / F.col("rows"))


def column_null_profile(history: DataFrame) -> DataFrame:
    """Per UTC day and state field: rows, nulls and NaNs (one pass, then unpivoted)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in STATE_FIELDS:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"n_{f}"))
        nan = F.count(F.when(F.isnan(f), 1)) if f in DOUBLE_FIELDS else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x_{f}"))
    wide = history.groupBy(utc_date("poll_time").alias("utc_date")).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f"n_{f}").alias("nulls"),
                               F.col(f"x_{f}").alias("nans")) for f in STATE_FIELDS])
    return wide.select("utc_date", "rows", F.explode(cells).alias("c")).select(
        "utc_date", "c.column_name", "rows", "c.nulls", "c.nans")
