"""Streaming jobs equal their batch definitions however the frames are split.

The landed frames are cut into several files in shuffled order and streamed
one file per micro-batch, so batches hold partial polls, several polls and
late frames.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from contrail.operators.ingest import accepted_history
from contrail.sources.tables import Tables
from contrail.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def split_frames(spark, tmp_path_factory):
    """The frames table rewritten as 5 files in a shuffled order."""
    out = str(tmp_path_factory.mktemp("frames"))
    frames = Tables(spark, data_dir(ROOT)).messages
    shuffled = frames.withColumn("__part", F.abs(F.xxhash64("offset", "partition")) % 5)
    for i in range(5):
        shuffled.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    # Flatten into one folder of files, each file one micro-batch.
    flat = os.path.join(out, "all")
    os.makedirs(flat)
    n = 0
    for i in range(5):
        folder = os.path.join(out, f"part{i}")
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(flat, f"{n:03d}-{name}"))
                n += 1
    return flat


def _rows(df, cols):
    return spark_rows(df, cols)


def test_handled_frames_of_a_large_batch_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FRAMES_PER_FILE", 30)
    frames = spark.range(0, 100, 1, 8).selectExpr("'t' as topic", "0 as partition", "id as offset", "timestamp_seconds(id) as timestamp")
    jobs.HandledFrames(str(tmp_path / "frames")).add(frames, "a")
    assert len(list((tmp_path / "frames").rglob("*.parquet"))) == 4
    assert spark.read.parquet(str(tmp_path / "frames")).select("offset").distinct().count() == 100


def test_handled_frames_written_to_one_file_are_read_by_many_tasks(spark, tmp_path):
    """Made-up frames whose topic names the task that read them."""
    task = F.udf(lambda _: str(TaskContext.get().taskAttemptId()))
    frames = spark.range(0, 100, 1, 8).select(task("id").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                              F.timestamp_seconds("id").alias("timestamp"))
    jobs.HandledFrames(str(tmp_path / "frames")).add(frames, "a")
    assert len(list((tmp_path / "frames").rglob("*.parquet"))) == 1
    stored = spark.read.parquet(str(tmp_path / "frames"))
    assert (stored.count(), stored.select("topic").distinct().count()) == (100, 8)


def test_stream_jobs_run_without_the_package_on_workers(tmp_path):
    """Python workers started outside the repository can still run the jobs."""
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run_legs.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from contrail.plans import streams\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        f"print('LEGS', streams.stream_flight_legs(spark, {data_dir('sf0.001')!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=str(tmp_path), env=env, capture_output=True,
                         text=True, timeout=600)
    assert "LEGS " in out.stdout, out.stderr[-2000:]
    assert int(out.stdout.split("LEGS ")[1].split()[0]) > 0


@pytest.fixture(scope="module")
def hourly_frames(spark, tmp_path_factory):
    """The frames cut into one file per hour of poll time, streamed in time order."""
    out = str(tmp_path_factory.mktemp("hourly"))
    from contrail.functions.codec import decode_columns
    from contrail.schema import MESSAGE_SCHEMA

    frames = Tables(spark, data_dir(ROOT)).messages
    cols = [f.name for f in MESSAGE_SCHEMA.fields]
    decoded = decode_columns(frames, cols)
    tagged = decoded.select(*cols, F.floor(F.coalesce("poll_time", F.lit(0)) / 3600).alias("__h"))
    hours = sorted(r[0] for r in tagged.select("__h").distinct().collect())
    flat = os.path.join(out, "all")
    os.makedirs(flat)
    for i, h in enumerate(hours):
        folder = os.path.join(out, f"h{i}")
        tagged.where(F.col("__h") == h).drop("__h").coalesce(1).write.parquet(folder)
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(flat, f"{i:03d}-{name}"))
    return flat


def land(spark, folder: str, rows: list[dict]) -> None:
    """Append made-up frames; each takes the given fields, its offset and the time it was published (seconds)."""
    import json

    from contrail.schema import MESSAGE_SCHEMA

    frames = [(None, bytearray(json.dumps({k: v for k, v in r.items() if k not in ("offset", "published")}).encode()), "t", 0, r["offset"],
               datetime.fromtimestamp(r.get("published", 1782864000), timezone.utc), 0) for r in rows]
    spark.createDataFrame(frames, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_bronze_batch_skips_empty_and_reports_counts(spark, tmp_path, caplog):
    import logging

    from contrail.schema import MESSAGE_SCHEMA
    from contrail.sinks.files import exists
    from contrail.streaming.jobs import BronzeBatch

    handler = BronzeBatch(str(tmp_path / "history"), str(tmp_path / "quarantine"), lambda _, batch: f"t-{batch}")
    with caplog.at_level(logging.INFO, logger="contrail.streaming"):
        handler(spark.createDataFrame([], MESSAGE_SCHEMA), 0)
        # Made-up frames: one valid payload and one truncated payload.
        frames = spark.createDataFrame(
            [(None, bytearray(b'{"icao24":"a00001","poll_time":1782864000}'), "t", 0, 1, None, 0),
             (None, bytearray(b'{"icao24":"a0'), "t", 0, 2, None, 0)], MESSAGE_SCHEMA)
        handler(frames, 1)
    text = caplog.text
    assert "bronze batch 0: no new rows" in text
    assert "bronze batch 1: 1 accepted, 1 rejected" in text
    assert exists(spark, str(tmp_path / "history")) and exists(spark, str(tmp_path / "quarantine"))
