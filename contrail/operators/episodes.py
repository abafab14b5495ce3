"""Emergency episodes: runs of one emergency code per aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import emergency_type, is_emergency, normalise_callsign
from contrail.operators.dedup import one_per_poll
from contrail.operators.lookups import with_carrier, with_region
from contrail.schema import LEG_GAP_S


def _with_runs(chosen: DataFrame, gap_s: int) -> DataFrame:
    """Numbers each aircraft's runs of one squawk (``run``) and its stretches without a silence over ``gap_s`` (``contact``)."""
    by_time = Window.partitionBy("icao24").orderBy("poll_time")
    silence = F.coalesce(F.col("poll_time") - F.lag("poll_time").over(by_time) > F.lit(gap_s), F.lit(True))
    changed = ~F.lag("squawk").over(by_time).eqNullSafe(F.col("squawk"))
    flagged = chosen.withColumn("silence", silence).withColumn("start", F.col("silence") | changed)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run", F.sum(F.col("start").cast("int")).over(so_far)).withColumn(
        "contact", F.sum(F.col("silence").cast("int")).over(so_far)).drop("silence", "start")


def emergency_episodes(history: DataFrame, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Maximal runs of consecutive chosen reports with the same emergency squawk, each
    at most ``gap_s`` after the previous; any other or null code ends a run."""
    runs = _with_runs(one_per_poll(history, ["squawk"]), gap_s).where(is_emergency("squawk"))
    return runs.groupBy("icao24", "run").agg(
        F.min("poll_time").alias("started"), F.max("poll_time").alias("ended"), F.first("squawk").alias("squawk"),
        F.count(F.lit(1)).alias("reports")).select(
        "icao24", "started", "ended", "squawk", emergency_type("squawk").alias("emergency_type"), "reports")


def emergency_incident_report(history: DataFrame, carriers: DataFrame, boxes: DataFrame, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Each emergency episode with its flight, carrier and region, and how it ended.

    From the start of an episode the aircraft is followed, whatever it squawks, until a silence of over ``gap_s``: it
    reached the ground (``on_ground``, at its first report there), is still ``in_contact`` at the end of the history,
    or was lost (``lost_contact``). Only aircraft that ever reported an emergency are reduced and ordered.
    """
    involved = history.where(is_emergency("squawk")).select("icao24").distinct()
    chosen = one_per_poll(history.join(involved, "icao24", "left_semi"), ["squawk", "callsign", "latitude", "longitude", "on_ground"])
    from_here = Window.partitionBy("icao24", "contact").orderBy(F.desc("poll_time")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    followed = _with_runs(chosen, gap_s).withColumn(
        "landed", F.min(F.when(F.col("on_ground"), F.col("poll_time"))).over(from_here)).withColumn(
        "heard", F.max("poll_time").over(from_here))

    name = normalise_callsign("callsign")
    episodes = followed.where(is_emergency("squawk")).groupBy("icao24", "run").agg(
        F.min("poll_time").alias("started"), F.max("poll_time").alias("ended"), F.first("squawk").alias("squawk"),
        F.min_by(name, F.when(name.isNotNull(), F.col("poll_time"))).alias("callsign"),
        F.min_by(F.struct("latitude", "longitude", "landed", "heard"), F.col("poll_time")).alias("at_start"))
    placed = with_region(with_carrier(episodes.select("*", "at_start.*"), carriers), boxes, unplaced="")
    recent = F.col("heard") >= history.agg(F.max("poll_time")).scalar() - F.lit(gap_s)
    return placed.select(
        "icao24", "started", "ended", "squawk", emergency_type("squawk").alias("emergency_type"), "callsign", "carrier",
        F.nullif("region", F.lit("")).alias("region"),
        F.when(F.col("landed").isNotNull(), "on_ground").when(recent, "in_contact").otherwise("lost_contact").alias("outcome"),
        F.coalesce("landed", "heard").alias("outcome_time"))
