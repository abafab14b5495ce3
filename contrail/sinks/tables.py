"""Table writers.

* ``append_history``: date-partitioned history; each batch owns its own
  ``ingest_batch`` sub-partition and rewrites only it (dynamic partition
  overwrite), so a replayed batch replaces itself instead of appending twice.
* ``replace_history``: puts compacted rows in the place of the partitions they
  came from. Readers switch from the old to the new ones with one small commit.
* ``write_version`` / ``read_latest``: a table replaced as a whole. Every
  replacement is a new ``v=<n>`` folder; readers take the newest complete one,
  so a failed write never destroys the previous table.
* ``append_updates`` / ``read_updates``: an append-only log of keyed rows, one
  ``batch=<n>`` folder per batch; the current table is the row of the newest
  batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.schema import HISTORY_FIELDS, HISTORY_SCHEMA
from contrail.sinks.files import exists, join, list_dirs


def append_history(rows: DataFrame, path: str, batch_tag: str) -> None:
    """Write history rows under ``poll_date=<d>/ingest_batch=<batch_tag>``.

    Rows are clustered by aircraft and poll within each file so Parquet
    statistics can skip row groups for aircraft and time lookups.
    """
    (rows.select(*HISTORY_FIELDS).withColumn("ingest_batch", F.lit(batch_tag))
     .sortWithinPartitions("poll_date", "icao24", "poll_time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("poll_date", "ingest_batch").parquet(path))


# Compaction commits of a history folder. Spark passes over folders named with "_" when it reads the history itself.
COMMITS = "_compactions"
COMPACTED = "compacted-"
PARTITION = ["poll_date", "ingest_batch"]


def is_compacted(spark: SparkSession, path: str) -> bool:
    """Whether a compaction of this history was ever begun, so that some of its partitions are to be passed over."""
    return exists(spark, join(path, COMMITS))


def read_history_batches(spark: SparkSession, path: str) -> DataFrame:
    """History written by ``append_history``, with the ``ingest_batch`` that wrote each row.

    Partitions that a finished compaction replaced are left out, as are those of an unfinished one. Their names are
    metadata like Spark's own partition list; the filter on them prunes whole folders.
    """
    stored = spark.read.schema(StructType(HISTORY_SCHEMA.fields + [StructField("ingest_batch", StringType())])).parquet(path)
    if not is_compacted(spark, path):
        return stored
    commit = latest_version(spark, join(path, COMMITS))
    replaced = [] if commit is None else [r["name"] for r in spark.read.schema("name string").parquet(commit).collect()]
    current = "" if commit is None else f"{COMPACTED}{_number(commit.rsplit('/', 1)[1])}"
    batch = F.col("ingest_batch")
    return stored.where((~batch.startswith(COMPACTED) | (batch == current)) & ~_partition_name().isin(replaced))


def _partition_name():
    return F.concat_ws("/", *[F.col(c).cast("string") for c in PARTITION])


def replace_history(spark: SparkSession, path: str, compact, files: int) -> None:
    """Replace all rows of a history folder by ``compact(rows)``, in steps that survive a failure.

    The new partitions stay hidden until a commit names the ones they replace; before it readers see only the old rows,
    after it only the new. Batches that arrive meanwhile are not replaced, and a replay of a replaced batch stays hidden.
    Replaced folders are left in place, for readers still at work and for whoever cleans up. Run one compaction at a time.
    """
    commits = join(path, COMMITS)
    if not is_compacted(spark, path):
        write_version(spark.createDataFrame([], "name string"), commits, 0)
    version = next_version(spark, commits)
    stored = read_history_batches(spark, path)  # one file listing serves both the rows and the names of their partitions
    append_history(compact(stored.select(*HISTORY_FIELDS)).repartitionByRange(files, "poll_date", "icao24", "poll_time"),
                   path, f"{COMPACTED}{version}")
    replaced = stored.where(~F.col("ingest_batch").startswith(COMPACTED)).select(*PARTITION).distinct().select(_partition_name().alias("name"))
    earlier = spark.read.schema("name string").parquet(latest_version(spark, commits))
    write_version(earlier.unionByName(replaced).coalesce(1), commits, version)


def read_history_folder(spark: SparkSession, path: str) -> DataFrame:
    """History written by ``append_history`` (20 columns; partition pruning on ``poll_date``)."""
    return read_history_batches(spark, path).select(*HISTORY_FIELDS)


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders, oldest first: ``v=<number>``, followed by ``-<tag>`` where a stream batch wrote it."""
    return sorted(d for d in list_dirs(spark, table_dir) if d.startswith("v="))


def _number(folder: str) -> int:
    return int(folder.removeprefix("v=").split("-")[0])


def batch_version(spark: SparkSession, table_dir: str, tag: str) -> int:
    """The version a stream batch writes: its own when it is replayed, else one after the newest.

    So a query with a fresh checkpoint goes on after the versions of earlier queries.
    """
    folders = _versions(spark, table_dir)
    own = [_number(d) for d in folders if d.endswith(f"-{tag}")]
    return own[0] if own else _number(folders[-1]) + 1 if folders else 0


def next_version(spark: SparkSession, table_dir: str) -> int:
    """One after the newest version, whoever wrote it; 1 for a new table."""
    return max(map(_number, _versions(spark, table_dir)), default=0) + 1


def write_version(df: DataFrame, table_dir: str, version: int, tag: str | None = None) -> str:
    """Write one whole version of a table; returns its folder."""
    target = join(table_dir, f"v={version:012d}" + (f"-{tag}" if tag else ""))
    df.write.mode("overwrite").parquet(target)
    return target


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Folder of the newest complete version (older than ``before`` when given), or None."""
    for name in reversed(_versions(spark, table_dir)):
        folder = join(table_dir, name)
        if (before is None or _number(name) < before) and exists(spark, join(folder, "_SUCCESS")):
            return folder
    return None


def read_latest(spark: SparkSession, table_dir: str, schema, before: int | None = None) -> DataFrame | None:
    folder = latest_version(spark, table_dir, before)
    return None if folder is None else spark.read.schema(schema).parquet(folder)


def append_updates(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append one batch of keyed rows (replaying the batch rewrites the same folder)."""
    df.write.mode("overwrite").parquet(join(log_dir, f"batch={batch_id:012d}"))


def read_updates(spark: SparkSession, log_dir: str, schema, keys: list[str], base_dir: str | None = None) -> DataFrame:
    """Current rows of an update log: per key, the row of the newest batch.

    With ``base_dir`` (see ``compact_updates``), the newest complete base version
    ``v=<n>`` stands for batches up to ``n``; only later batch folders are read
    (a partition filter on ``batch``).
    """
    from pyspark.sql.types import LongType, StructField, StructType

    full = StructType(schema.fields + [StructField("batch", LongType())])
    logged = spark.read.schema(full).parquet(log_dir)
    base = latest_version(spark, base_dir) if base_dir else None
    if base is not None:
        upto = int(base.rsplit("v=", 1)[1])
        folded = spark.read.schema(schema).parquet(base).withColumn("batch", F.lit(upto).cast("long"))
        logged = folded.unionByName(logged.where(F.col("batch") > F.lit(upto)))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


def read_log(spark: SparkSession, log_dir: str, ddl: str) -> DataFrame:
    """Every row of an update log with its ``batch`` number."""
    from pyspark.sql.types import LongType, StructField, _parse_datatype_string

    schema = _parse_datatype_string(ddl)
    return spark.read.schema(schema.add(StructField("batch", LongType()))).parquet(log_dir)


def compact_updates(spark: SparkSession, log_dir: str, schema, keys: list[str], base_dir: str) -> int | None:
    """Fold an update log into a new base version holding the current row per key as
    of the newest batch; returns that batch number (None for an empty log).

    Batch folders stay in place (readers given ``base_dir`` skip them); the previous
    base version stays until a newer one is complete.
    """
    from pyspark.sql.types import LongType, StructField, StructType

    full = StructType(schema.fields + [StructField("batch", LongType())])
    newest = spark.read.schema(full).parquet(log_dir).agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    current = read_updates(spark, log_dir, schema, keys, base_dir)
    write_version(current.select(*[f.name for f in schema.fields]), base_dir, int(newest))
    return int(newest)
