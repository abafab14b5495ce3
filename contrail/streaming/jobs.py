"""Streaming jobs: bronze ingest, live tables, emergency upsert, dedup and counts.

Lateness: event time is ``poll_time``. In the windowed counts, frames may trail the newest
event time seen by up to ``lateness`` (default 12 hours) and still count. The other jobs
compare each batch with what is stored and take frames of any age.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.operators import live
from contrail.operators.ingest import FRAME_ID, FRAME_KEY, accepted_states, checked_frames, with_history_columns
from contrail.operators.snapshot import airborne, latest_snapshot
from contrail.schema import EMERGENCY_FIELDS, EMERGENCY_SCHEMA, MESSAGE_SCHEMA, STATE_FIELDS, STATE_SCHEMA
from contrail.sinks.files import exists, join
from contrail.sinks.tables import append_history, batch_version, read_history_batches, read_latest, write_version
from contrail.streaming.segments import SegmentBatch

log = logging.getLogger("contrail.streaming")

LATENESS = "12 hours"
TRIGGER = "5 minutes"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _now():
    return datetime.now(timezone.utc)


class QueryTag:
    """Names a batch's output after its streaming query and batch id.

    The query's id lives in its checkpoint: a restart keeps it, so a replayed batch
    replaces its own output; a fresh checkpoint, even at the same path, has a new one, so
    what earlier queries wrote stays.
    """

    def __init__(self, checkpoint: str):
        self.checkpoint, self.id = checkpoint, None

    def __call__(self, spark: SparkSession, batch_id: int) -> str:
        if self.id is None:
            self.id = json.loads(spark.read.text(join(self.checkpoint, "metadata")).first()[0])["id"][:13]
        return f"{self.id}-{batch_id:012d}"


def event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds("poll_time"))


# ------------------------------------------------------------------ bronze ingest

# Frame identities that one task writes to one file.
FRAMES_PER_FILE = 1_000_000


class HandledFrames:
    """The identity of every frame that earlier batches handled, in a folder.

    Offsets start again when a topic is created anew, so the publish time is part of the identity.
    """

    def __init__(self, path: str):
        self.path = path

    def new(self, batch: DataFrame, tag: str) -> DataFrame:
        """Frames of the batch, each once, that no other batch handled, however late they come."""
        batch, spark = batch.dropDuplicates(FRAME_ID), batch.sparkSession
        if not exists(spark, self.path):
            return batch
        span = batch.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
        if span["lo"] is None:
            return batch
        # The offset range reaches the stored files' statistics, so old offsets are not read.
        schema = StructType([f for f in MESSAGE_SCHEMA if f.name in FRAME_ID] + [StructField("ingest_batch", StringType())])
        seen = spark.read.schema(schema).parquet(self.path).where(
            (F.col("ingest_batch") != tag) & F.col("offset").between(span["lo"], span["hi"]))
        return batch.join(seen.select(*FRAME_ID), FRAME_ID, "left_anti")

    def add(self, frames: DataFrame, tag: str) -> None:
        """Call last, so that a batch that broke off is handled again as a whole.

        Small batches give one file each; a large one is written by many tasks. ``frames`` should be persisted.
        """
        files = max(1, -(-frames.count() // FRAMES_PER_FILE))
        # Every partition is read by a task of its own and only identities are moved: persisted frames are wide.
        frames.select(*FRAME_ID).repartition(files, *FRAME_ID).write.mode("overwrite").parquet(join(self.path, f"ingest_batch={tag}"))


class BronzeBatch:
    """Per micro-batch: validate, skip empty batches, append accepted rows to the
    history, quarantine rejected frames with their reasons, report counts.

    Handled frames are kept beside the history, in ``<history>_frames``.
    """

    def __init__(self, history_path: str, quarantine_path: str, tag):
        self.history_path, self.quarantine_path, self.tag = history_path, quarantine_path, tag
        self.handled = HandledFrames(history_path.rstrip("/") + "_frames")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch.sparkSession, batch_id)
        ok = F.size("reasons") == 0
        # Only the quarantine needs payloads, so those of accepted frames are not kept.
        checked = checked_frames(self.handled.new(batch, tag), [*FRAME_ID, "value"]).withColumn("value", F.when(~ok, F.col("value"))).persist()
        try:
            c = checked.agg(F.count(F.when(ok, 1)).alias("a"), F.count(F.when(~ok, 1)).alias("r")).first()
            if c["a"] + c["r"] == 0:
                log.info("bronze batch %d: no new rows", batch_id)
                return
            log.info("bronze batch %d: %d accepted, %d rejected", batch_id, c["a"], c["r"])
            stamp = F.lit(_now())
            if c["a"]:
                append_history(with_history_columns(checked.where(ok).select(*STATE_FIELDS), stamp),
                               self.history_path, tag)
            if c["r"]:
                (checked.where(~ok).select(*FRAME_KEY, F.col("value").cast("string").alias("value_text"), "reasons",
                                           stamp.alias("quarantined_at"))
                 .write.mode("overwrite").parquet(join(self.quarantine_path, f"batch={tag}")))
            self.handled.add(checked, tag)
        finally:
            checked.unpersist()


def start_bronze_ingest(frames: DataFrame, history_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = False, interval: str = TRIGGER):
    """Continuous ingest of message frames into the date-partitioned history.

    Every frame (topic, partition, offset, publish time) is handled once, also across restarts and
    fresh checkpoints, and none is dropped for being late.
    """
    w = frames.writeStream.foreachBatch(BronzeBatch(history_path, quarantine_path, QueryTag(checkpoint))) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# ------------------------------------------------------------------ live tables

GOLD_TABLES = ["summary", "flight_phases", "flights_by_region", "fleet_by_airline", "fastest_aircraft"]


class GoldBatch:
    """Per micro-batch: merge the batch into the saved current poll, then replace
    the five live tables with one ``updated_at``.

    A batch may hold no poll, part of one or several, late rows included; the
    saved state (the rows of the newest poll so far) makes the result independent
    of how rows are split into batches.
    """

    def __init__(self, spark: SparkSession, out_dir: str, carriers: DataFrame, boxes: DataFrame, tag, n: int = 10):
        self.spark, self.out_dir, self.carriers, self.boxes, self.tag, self.n = spark, out_dir, carriers, boxes, tag, n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Decoded once per batch; every action below reuses it.
        rows = accepted_states(batch).persist()
        try:
            self._update(rows, batch_id)
        finally:
            rows.unpersist()

    def _update(self, rows: DataFrame, batch_id: int) -> None:
        state_dir, tag = join(self.out_dir, "_current_poll"), self.tag(self.spark, batch_id)
        version = batch_version(self.spark, state_dir, tag)
        prev = read_latest(self.spark, state_dir, STATE_SCHEMA, before=version)
        if rows.isEmpty():
            log.info("live batch %d: no new rows", batch_id)
            return
        merged = rows if prev is None else rows.unionByName(prev)
        snap_dir = write_version(latest_snapshot(merged), state_dir, version, tag)
        snap = self.spark.read.schema(STATE_SCHEMA).parquet(snap_dir)
        up, stamp = airborne(snap), F.lit(_now())
        tables = {
            "summary": live.checked_summary(live.live_summary(up, stamp)),
            "flight_phases": live.flight_phase_counts(up, stamp),
            "flights_by_region": live.flights_by_region(up, self.boxes, stamp),
            "fleet_by_airline": live.fleet_by_airline(up, self.carriers, stamp),
            "fastest_aircraft": live.fastest_aircraft(up, self.n, stamp),
        }
        self._publish(rows, tables, stamp, version, tag)
        log.info("live batch %d: tables replaced", batch_id)

    def _publish(self, rows: DataFrame, tables: dict[str, DataFrame], stamp, version: int, tag: str) -> None:
        for name, df in tables.items():
            write_version(df, join(self.out_dir, name), version, tag)


def start_gold_snapshot(frames: DataFrame, out_dir: str, carriers: DataFrame, boxes: DataFrame, checkpoint: str,
                        available_now: bool = False, interval: str = TRIGGER, n: int = 10):
    spark = frames.sparkSession
    w = frames.writeStream.foreachBatch(GoldBatch(spark, out_dir, carriers, boxes, QueryTag(checkpoint), n)) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# ------------------------------------------------------------------ emergency upsert

class EmergencyBatch:
    """Per micro-batch: upsert the batch's newest emergency reports into the table."""

    def __init__(self, spark: SparkSession, table_dir: str, initial: DataFrame, tag):
        self.spark, self.table_dir, self.initial, self.tag = spark, table_dir, initial, tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamp = F.lit(_now())
        new = live.emergency_squawks(accepted_states(batch), updated_at=stamp).persist()
        try:
            self._update(new, stamp, batch_id)
        finally:
            new.unpersist()

    def _update(self, new: DataFrame, stamp, batch_id: int) -> None:
        tag = self.tag(self.spark, batch_id)
        version = batch_version(self.spark, self.table_dir, tag)
        stored = read_latest(self.spark, self.table_dir, EMERGENCY_SCHEMA, before=version)
        stored = self.initial.select(*EMERGENCY_FIELDS) if stored is None else stored
        # A re-delivered report equal to the stored row changes nothing, not even updated_at.
        same = [c for c in EMERGENCY_FIELDS if c != "updated_at"]
        new = new.join(stored.select(*same), [new[c].eqNullSafe(stored[c]) for c in same], "left_anti")
        if new.isEmpty():
            log.info("emergency batch %d: no changes", batch_id)
            if read_latest(self.spark, self.table_dir, EMERGENCY_SCHEMA) is None:
                write_version(stored, self.table_dir, version, tag)
            return
        write_version(live.emergency_upsert(stored, new, stamp), self.table_dir, version, tag)


def start_emergency_upsert(frames: DataFrame, table_dir: str, initial: DataFrame, checkpoint: str,
                           available_now: bool = False, interval: str = TRIGGER):
    w = frames.writeStream.foreachBatch(EmergencyBatch(frames.sparkSession, table_dir, initial, QueryTag(checkpoint))) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# ------------------------------------------------------------------ dedup and counts

def accepted_with_frames(frames: DataFrame) -> DataFrame:
    """Accepted frames: frame id plus the 18 decoded fields and ``event_time``."""
    checked = checked_frames(frames, FRAME_KEY)
    return event_time(checked.where(F.size("reasons") == 0).drop("reasons"))


class DedupBatch:
    """Per micro-batch: append the reports (aircraft and poll) that no other batch stored."""

    def __init__(self, out_path: str, tag):
        self.out_path, self.tag = out_path, tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, ["icao24", "poll_time"]
        tag = self.tag(spark, batch_id)
        rows = with_history_columns(accepted_states(batch).dropDuplicates(key), F.lit(_now())).persist()
        try:
            span = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("poll_time", "poll_date") for f in (F.min, F.max)]).first()
            if span["min_poll_time"] is None:
                return
            new = rows
            if exists(spark, self.out_path):
                # Only the dates of this batch are read.
                seen = read_history_batches(spark, self.out_path).where(
                    (F.col("ingest_batch") != tag) & F.col("poll_date").between(span["min_poll_date"], span["max_poll_date"])
                    & F.col("poll_time").between(span["min_poll_time"], span["max_poll_time"]))
                new = rows.join(seen.select(*key), key, "left_anti")
            append_history(new, self.out_path, tag)
        finally:
            rows.unpersist()


def start_dedup_states(frames: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                       interval: str = TRIGGER):
    """Each aircraft's report for each poll once, appended to a date-partitioned folder. Reports of any age
    count, and a fresh checkpoint over the same folder adds only what is new."""
    w = frames.writeStream.foreachBatch(DedupBatch(out_path, QueryTag(checkpoint))).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


class PollCountBatch:
    """Per micro-batch: count the accepted frames that no other batch counted, per poll and aircraft."""

    def __init__(self, log_dir: str, tag):
        self.counts, self.tag = join(log_dir, "counts"), tag
        self.handled = HandledFrames(join(log_dir, "frames"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = self.tag(batch.sparkSession, batch_id)
        new = checked_frames(self.handled.new(batch, tag), FRAME_ID).select(*FRAME_ID, "poll_time", "icao24", "reasons").persist()
        try:
            if new.isEmpty():
                return
            (new.where(F.size("reasons") == 0).groupBy("poll_time", "icao24").agg(F.count(F.lit(1)).alias("frames"))
             .write.mode("overwrite").parquet(join(self.counts, f"ingest_batch={tag}")))
            self.handled.add(new, tag)
        finally:
            new.unpersist()


def start_poll_counts(frames: DataFrame, log_dir: str, checkpoint: str, available_now: bool = False,
                      interval: str = TRIGGER):
    """Counts of distinct accepted frames, of any age, added up by ``read_poll_counts``."""
    w = frames.writeStream.foreachBatch(PollCountBatch(log_dir, QueryTag(checkpoint))).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_poll_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """``poll_time, frames, aircraft`` of every poll counted so far."""
    if not exists(spark, join(log_dir, "counts")):
        return spark.createDataFrame([], "poll_time bigint, frames bigint, aircraft bigint")
    counts = spark.read.schema("poll_time bigint, icao24 string, frames bigint").parquet(join(log_dir, "counts"))
    per_aircraft = counts.groupBy("poll_time", "icao24").agg(F.sum("frames").alias("frames"))
    return per_aircraft.groupBy("poll_time").agg(F.sum("frames").alias("frames"), F.count(F.lit(1)).alias("aircraft"))


def start_windowed_airborne(frames: DataFrame, log_dir: str, checkpoint: str, available_now: bool = False,
                            interval: str = TRIGGER, lateness: str = LATENESS):
    """Every airborne report (aircraft and poll), logged once per stream; ``read_windowed_airborne`` counts them."""
    rows = accepted_with_frames(frames).where(F.col("on_ground") == F.lit(False))
    # A second more, as a report exactly at the bound still counts.
    rows = rows.withWatermark("event_time", f"{lateness} 1 second").dropDuplicatesWithinWatermark(["icao24", "poll_time"])
    tag = QueryTag(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join(log_dir, f"ingest_batch={tag(batch.sparkSession, batch_id)}"))

    return _trigger(rows.select("icao24", "poll_time").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    available_now, interval).start()


def read_windowed_airborne(spark: SparkSession, log_dir: str, window_s: int = 300) -> DataFrame:
    """``window_start, aircraft, reports`` of every window with an airborne report.

    A report that a stream with a fresh checkpoint logged again counts once.
    """
    if not exists(spark, log_dir):
        return spark.createDataFrame([], "window_start timestamp, aircraft bigint, reports bigint")
    reports = spark.read.schema("icao24 string, poll_time bigint").parquet(log_dir).select("icao24", "poll_time").distinct()
    start = F.timestamp_seconds(F.col("poll_time") - F.pmod("poll_time", F.lit(window_s)))
    per_aircraft = reports.groupBy(start.alias("window_start"), "icao24").agg(F.count(F.lit(1)).alias("reports"))
    return per_aircraft.groupBy("window_start").agg(F.count(F.lit(1)).alias("aircraft"), F.sum("reports").alias("reports"))


# ------------------------------------------------------------------ legs and episodes

def start_segments(frames: DataFrame, kind: str, path: str, checkpoint: str, available_now: bool = False,
                   interval: str = TRIGGER):
    """Flight legs (``kind='legs'``) or emergency episodes (``kind='episodes'``) per aircraft."""
    w = frames.writeStream.foreachBatch(SegmentBatch(path, kind, QueryTag(checkpoint))).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# ------------------------------------------------------------------ response ingest

class ResponseBatch:
    """Per micro-batch of landed poll responses: name and validate every vector,
    append accepted rows to the history and quarantine the rest."""

    def __init__(self, history_path: str, quarantine_path: str, tag):
        self.history_path, self.quarantine_path, self.tag = history_path, quarantine_path, tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from contrail.operators.ingest import validated_vectors

        checked = validated_vectors(batch).persist()
        try:
            ok = F.size("reasons") == 0
            c = checked.agg(F.count(F.when(ok, 1)).alias("a"), F.count(F.when(~ok, 1)).alias("r")).first()
            if c["a"] + c["r"] == 0:
                log.info("response batch %d: no new rows", batch_id)
                return
            log.info("response batch %d: %d accepted, %d rejected", batch_id, c["a"], c["r"])
            stamp, tag = F.lit(_now()), self.tag(batch.sparkSession, batch_id)
            if c["a"]:
                append_history(with_history_columns(checked.where(ok).select(*STATE_FIELDS), stamp),
                               self.history_path, tag)
            if c["r"]:
                checked.where(~ok).withColumn("quarantined_at", stamp).write.mode("overwrite").parquet(
                    join(self.quarantine_path, f"batch={tag}"))
        finally:
            checked.unpersist()


def start_response_ingest(responses: DataFrame, history_path: str, quarantine_path: str, checkpoint: str,
                          available_now: bool = False, interval: str = TRIGGER):
    """Continuous load of landed poll responses into the history. Repeated responses
    within a micro-batch load once; each batch's files are replaced on replay."""
    w = responses.writeStream.foreachBatch(ResponseBatch(history_path, quarantine_path, QueryTag(checkpoint))) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()
