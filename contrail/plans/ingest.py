"""Ingest jobs: backfill from poll responses, history compaction, database append."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dedup import compact_history
from contrail.operators.ingest import backfill_history, skipped_frames, validated_vectors
from contrail.schema import HISTORY_FIELDS
from contrail.session import checkpoint_root
from contrail.sinks.files import join
from contrail.sinks.tables import append_history, read_history_batches, read_history_folder, replace_history
from contrail.sources.tables import Tables


def poll_backfill_ingest(spark: SparkSession, root: str, history_path: str | None = None,
                         quarantine_path: str | None = None, ingested_at=None) -> DataFrame:
    """History rows for every accepted vector of the distinct landed responses.

    With ``history_path`` the rows are also appended to a date-partitioned history
    under a batch tag derived from the responses themselves. So re-running a backfill
    replaces its own partitions and adds no rows, while other responses, from the same path or not, are added; rejected vectors go to
    ``quarantine_path`` with their reasons.
    """
    t = Tables(spark, root)
    stamp = F.lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    rows = backfill_history(t.responses, stamp)
    if history_path is not None:
        content = t.responses.select(F.xxhash64("time", "states").alias("h")).distinct().agg(
            F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).first()
        tag = "backfill-" + hashlib.sha1(repr(tuple(content)).encode()).hexdigest()[:10]
        append_history(rows, history_path, tag)
        if quarantine_path is not None:
            validated_vectors(t.responses).where(F.size("reasons") > 0).write.mode("overwrite").parquet(
                f"{quarantine_path.rstrip('/')}/batch={tag}")
    return rows


def skipped_frame_recovery(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """The reports of landed frames that never reached the history, appended to it.

    ``history_path`` is a date-partitioned history folder, which is compared and extended: a second run finds nothing, and
    a run that broke off is completed by the next. Without it the stored table is compared, and the rows go to a folder of this run.
    """
    t = Tables(spark, root)
    history = t.history if history_path is None else read_history_folder(spark, history_path)
    target = history_path or join(checkpoint_root(spark), "contrail-runs", "recovery", uuid.uuid4().hex)
    tag = f"recovered-{uuid.uuid4().hex}"
    append_history(skipped_frames(t.messages, history), target, tag)
    return read_history_batches(spark, target).where(F.col("ingest_batch") == tag).select(*HISTORY_FIELDS)


def history_compaction(spark: SparkSession, root: str, out_path: str | None = None,
                       files: int | None = None, history_path: str | None = None) -> DataFrame:
    """The history with one row per aircraft and poll, UTC dates and no replays.

    With ``out_path`` the result is written partitioned by ``poll_date``; only the
    dates present in the result are replaced (dynamic partition overwrite). The
    output must be a different folder from the input. Rows are range-partitioned
    on (date, aircraft, poll) into ``files`` tasks (default: the shuffle
    partitions), so a day is spread over many tasks and every file holds a
    contiguous, sorted run of aircraft whose Parquet statistics let aircraft and
    time lookups skip row groups.

    With ``history_path``, a history folder that the ingest writes, that history is
    compacted in place instead, while others read and extend it, and returned.
    """
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if history_path is not None:
        replace_history(spark, history_path, compact_history, n)
        return read_history_folder(spark, history_path)
    compacted = compact_history(Tables(spark, root).history)
    if out_path is not None:
        (compacted.repartitionByRange(n, "poll_date", "icao24", "poll_time")
         .sortWithinPartitions("poll_date", "icao24", "poll_time")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("poll_date").parquet(out_path))
    return compacted


def bronze_database_ingest(spark: SparkSession, root: str, url: str | None = None, table: str = "states", user: str | None = None,
                           password: str | None = None, driver: str = "org.postgresql.Driver") -> DataFrame:
    """The history table of a database after all landed frames have been decoded, validated and appended to it.

    The table keeps its declared column types and constraints. Without ``url`` the tables are kept as Parquet folders in a fresh run folder.
    """
    from contrail.plans.streams import database_at, history_in
    from contrail.streaming.database import HistoryBatch

    database = database_at(join(checkpoint_root(spark), "contrail-runs", "database-ingest", uuid.uuid4().hex), url, user, password, driver)
    HistoryBatch(database, table)(Tables(spark, root).messages, 0)
    return history_in(database, spark, table)
