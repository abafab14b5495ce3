"""Live-table jobs: the snapshot, its counts, the fastest aircraft and emergencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import live
from contrail.operators.snapshot import airborne_snapshot, latest_snapshot as _latest_snapshot
from contrail.sources.tables import Tables


def latest_snapshot(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Every aircraft in the newest poll at or before ``as_of``, one row each."""
    return _latest_snapshot(Tables(spark, root).history, as_of)


def live_summary(spark: SparkSession, root: str, as_of: int | None = None, updated_at=None) -> DataFrame:
    """Single-row count of flights in the air right now."""
    return live.live_summary(airborne_snapshot(Tables(spark, root).history, as_of), updated_at)


def flight_phase_counts(spark: SparkSession, root: str, as_of: int | None = None, updated_at=None) -> DataFrame:
    """Flights in the air right now per flight phase."""
    return live.flight_phase_counts(airborne_snapshot(Tables(spark, root).history, as_of), updated_at)


def flights_by_region(spark: SparkSession, root: str, as_of: int | None = None, updated_at=None) -> DataFrame:
    """Flights in the air right now per US region."""
    t = Tables(spark, root)
    return live.flights_by_region(airborne_snapshot(t.history, as_of), t.region_boxes, updated_at)


def fleet_by_airline(spark: SparkSession, root: str, as_of: int | None = None, updated_at=None) -> DataFrame:
    """Flights in the air right now per airline."""
    t = Tables(spark, root)
    return live.fleet_by_airline(airborne_snapshot(t.history, as_of), t.carriers, updated_at)


def fastest_aircraft(spark: SparkSession, root: str, as_of: int | None = None, n: int = 10,
                     updated_at=None) -> DataFrame:
    """The ``n`` fastest flights right now."""
    return live.fastest_aircraft(airborne_snapshot(Tables(spark, root).history, as_of), n, updated_at)


def emergency_squawks(spark: SparkSession, root: str, as_of: int | None = None, updated_at=None) -> DataFrame:
    """Each aircraft's latest emergency report."""
    return live.emergency_squawks(Tables(spark, root).history, as_of, updated_at)


def emergency_upsert(spark: SparkSession, root: str, updated_at=None, table_dir: str | None = None,
                     version: int | None = None) -> DataFrame:
    """The stored emergency table merged with the history's latest emergencies.

    With ``table_dir`` the merged table is also written as a new version there
    (``version``, default one above the newest); the previous version stays intact
    if the write fails, and readers take the newest complete one.
    """
    t = Tables(spark, root)
    merged = live.emergency_upsert(t.emergency_board, live.emergency_squawks(t.history), updated_at)
    if table_dir is not None:
        from contrail.sinks.tables import next_version, write_version

        if version is None:
            version = next_version(spark, table_dir)
        write_version(merged, table_dir, version)
    return merged


def active_emergencies(spark: SparkSession, root: str, as_of=None, updated_at=None) -> DataFrame:
    """Merged emergencies seen within ten minutes of ``as_of`` (default: the last poll)."""
    t = Tables(spark, root)
    merged = live.emergency_upsert(t.emergency_board, live.emergency_squawks(t.history), updated_at)
    if as_of is None:
        at = F.timestamp_seconds(t.history.agg(F.max("poll_time")).scalar())
    else:
        at = F.lit(as_of).cast("timestamp") if not isinstance(as_of, int) else F.timestamp_seconds(F.lit(as_of))
    return live.active_emergencies(merged, at)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null and width violations in the stored live tables."""
    t = Tables(spark, root)
    return live.key_violations(t.emergency_board, t.carriers)


def nearest_aircraft(spark: SparkSession, root: str, lat: float = 36.9, lon: float = -95.95, k: int = 5,
                     as_of: int | None = None) -> DataFrame:
    """The ``k`` airborne aircraft closest to a point right now (default point: the
    middle of the continental box)."""
    from contrail.operators.spatial import nearest_aircraft as _nearest

    return _nearest(airborne_snapshot(Tables(spark, root).history, as_of), lat, lon, k)


def latest_snapshot_partitioned(spark: SparkSession, history_path: str, as_of: int | None = None,
                                slack_days: int = 1) -> DataFrame:
    """``latest_snapshot`` over a ``poll_date``-partitioned history folder, reading only
    the newest few date partitions instead of every file.

    Stored dates lie within ``slack_days`` of the UTC date of their poll (a writer's
    local date is within one day of UTC). The newest stored date ``D`` then bounds
    the newest poll to the partitions ``D - 2 * slack .. D``. The partition names
    come from a folder listing; no data passes through the driver. For an ``as_of``
    in the past, a window without any poll falls back to a full scan.
    """
    import datetime as dt

    from contrail.operators.snapshot import latest_snapshot as snapshot_of
    from contrail.sinks.files import list_dirs
    from contrail.sinks.tables import read_history_folder

    history = read_history_folder(spark, history_path)
    dates = sorted(dt.date.fromisoformat(d.split("=", 1)[1]) for d in list_dirs(spark, history_path)
                   if d.startswith("poll_date="))
    limit = None if as_of is None else (dt.datetime.fromtimestamp(as_of, dt.timezone.utc).date()
                                        + dt.timedelta(days=slack_days))
    usable = [d for d in dates if limit is None or d <= limit]
    if not usable:
        return snapshot_of(history, as_of)
    newest = usable[-1]
    window = history.where(F.col("poll_date").between(F.lit(newest - dt.timedelta(days=2 * slack_days)),
                                                      F.lit(newest)))
    if as_of is not None:
        probe = window.where(F.col("poll_time") <= F.lit(as_of)).agg(F.max("poll_time")).first()[0]
        if probe is None:
            return snapshot_of(history, as_of)
    return snapshot_of(window, as_of)
