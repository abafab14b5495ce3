"""Sinks: replaying a batch never duplicates, replacements keep the old table on failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.sinks.tables import (
    append_history,
    append_updates,
    latest_version,
    read_history_folder,
    read_latest,
    read_updates,
    write_version,
)
from contrail.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def history(spark):
    return Tables(spark, data_dir("sf0.01")).history


def test_history_batch_replay_is_idempotent(spark, history, tmp_path):
    path = str(tmp_path / "h")
    part = history.where(F.col("poll_time") % 2 == 0)
    append_history(part, path, "run-000001")
    append_history(part, path, "run-000001")
    assert read_history_folder(spark, path).count() == part.count()
    append_history(history.where(F.col("poll_time") % 2 == 1), path, "run-000002")
    got = read_history_folder(spark, path)
    assert got.count() == history.count()
    assert set(got.columns) == set(history.columns)


def test_history_folder_is_partitioned_by_date(spark, history, tmp_path):
    import os

    path = str(tmp_path / "h")
    append_history(history, path, "b1")
    dates = sorted(d for d in os.listdir(path) if d.startswith("poll_date="))
    assert dates and all(os.path.isdir(os.path.join(path, d, "ingest_batch=b1")) for d in dates)


def test_versions_keep_previous_table(spark, tmp_path):
    table = str(tmp_path / "t")
    write_version(spark.createDataFrame([(1,)], "x int"), table, 1)
    write_version(spark.createDataFrame([(2,)], "x int"), table, 2)
    assert read_latest(spark, table, "x int").first()["x"] == 2
    assert read_latest(spark, table, "x int", before=2).first()["x"] == 1
    # A version whose write did not finish (no _SUCCESS marker) is ignored.
    import os

    os.makedirs(os.path.join(table, "v=000000000003"))
    assert latest_version(spark, table).endswith("v=000000000002")


def test_update_log_takes_newest_row_per_key(spark, tmp_path):
    log = str(tmp_path / "log")
    append_updates(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), log, 1)
    append_updates(spark.createDataFrame([("a", 5)], "k string, v long"), log, 2)
    append_updates(spark.createDataFrame([("a", 5)], "k string, v long"), log, 2)
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    got = {r["k"]: r["v"] for r in read_updates(spark, log, schema, ["k"]).collect()}
    assert got == {"a": 5, "b": 1}


def test_compaction_output_is_one_row_per_key(spark, tmp_path):
    from contrail.plans.ingest import history_compaction

    out = str(tmp_path / "compact")
    df = history_compaction(spark, data_dir("odd"), out_path=out)
    back = spark.read.parquet(out)
    assert back.count() == df.count() == back.select("icao24", "poll_time").distinct().count()
    from contrail.functions.columns import utc_date

    assert back.where(F.col("poll_date") != utc_date("poll_time")).count() == 0


def test_compaction_in_place(spark, history, tmp_path, monkeypatch):
    from contrail.operators.dedup import compact_history
    from contrail.plans.ingest import history_compaction
    from contrail.sinks import tables as sink
    from contrail.sources.tables import read_history

    def rows(df):
        return sorted(tuple(map(str, r)) for r in df.select("icao24", "poll_time", "callsign", "latitude", "poll_date", "ingested_at").collect())

    path, root = str(tmp_path / "h"), data_dir("sf0.01")
    first, second = history.where(F.col("poll_time") % 7 < 4), history.where(F.col("poll_time") % 7 >= 4)
    append_history(first, path, "run-1")
    before = rows(first)

    # A compaction that breaks off before its commit changes nothing for readers.
    write = sink.write_version

    def broken(df, table_dir, version, tag=None):
        if version:
            raise OSError("made-up failure before the commit")
        return write(df, table_dir, version, tag)

    monkeypatch.setattr(sink, "write_version", broken)
    with pytest.raises(OSError):
        history_compaction(spark, root, history_path=path)
    monkeypatch.undo()
    assert rows(read_history_folder(spark, path)) == before == rows(read_history(spark, path))

    compacted = rows(compact_history(first))
    assert len(compacted) < len(before)
    assert rows(history_compaction(spark, root, history_path=path)) == compacted == rows(read_history(spark, path))

    append_history(first, path, "run-1")  # a replay of a batch that was compacted
    assert rows(read_history_folder(spark, path)) == compacted
    append_history(second, path, "run-2")
    assert len(rows(read_history_folder(spark, path))) == len(compacted) + second.count()
    again = rows(history_compaction(spark, root, history_path=path))
    assert again == rows(compact_history(history)) == rows(history_compaction(spark, root, history_path=path))


@pytest.fixture
def keep_time_zone(spark):
    """The command line sets the session zone (and, for streams, the state store);
    restore the test session's settings after."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", store)


def test_command_line_runs_a_job(spark, tmp_path, capsys, keep_time_zone):
    from contrail.__main__ import main

    out = str(tmp_path / "out")
    assert main(["run", "live_summary", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["run", "nearest_aircraft", "--tables", data_dir("sf0.001"), "--param", "k=3", "--show", "3"]) == 0
    assert "distance_km" in capsys.readouterr().out


def test_command_line_stream_once(spark, tmp_path, keep_time_zone):
    from contrail.__main__ import main
    from contrail.sinks.tables import read_history_folder

    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    frames = data_dir("sf0.001") + "/state_messages.parquet"
    assert main(["stream", "bronze", "--frames", frames, "--out", out, "--checkpoint", chk, "--once"]) == 0
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    n = read_history_folder(spark, out + "/history").count()
    assert n > 0
    # A restart over the same input adds nothing.
    assert main(["stream", "bronze", "--frames", frames, "--out", out, "--checkpoint", chk, "--once"]) == 0
    assert read_history_folder(spark, out + "/history").count() == n


def test_upsert_writes_new_versions_and_publish_writes_frames(spark, tmp_path):
    from contrail.functions.codec import decode_messages
    from contrail.plans.live import emergency_upsert
    from contrail.plans.messages import publish_state_messages
    from contrail.schema import EMERGENCY_SCHEMA

    table = str(tmp_path / "emergencies")
    first = emergency_upsert(spark, data_dir("sf0.001"), table_dir=table)
    emergency_upsert(spark, data_dir("sf0.001"), table_dir=table)
    assert latest_version(spark, table).endswith("v=000000000002")
    assert read_latest(spark, table, EMERGENCY_SCHEMA).count() == first.count()
    out = str(tmp_path / "frames")
    frames = publish_state_messages(spark, data_dir("sf0.001"), out_path=out)
    back = spark.read.parquet(out)
    assert back.count() == frames.count() > 0
    landed = back.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    assert decode_messages(landed).where("corrupt").count() == 0


def test_backfill_rerun_adds_no_rows(spark, tmp_path):
    from contrail.plans.ingest import poll_backfill_ingest

    hist, quarantine = str(tmp_path / "history"), str(tmp_path / "quarantine")
    rows = poll_backfill_ingest(spark, data_dir("odd"), history_path=hist, quarantine_path=quarantine)
    n = read_history_folder(spark, hist).count()
    assert n == rows.count() > 0
    poll_backfill_ingest(spark, data_dir("odd"), history_path=hist, quarantine_path=quarantine)
    assert read_history_folder(spark, hist).count() == n
    assert spark.read.parquet(quarantine).where(F.size("reasons") == 0).count() == 0


def test_backfills_of_other_responses_from_one_path_both_stay(spark, tmp_path):
    from contrail.plans.ingest import poll_backfill_ingest

    responses, hist = Tables(spark, data_dir("sf0.001")).responses, str(tmp_path / "history")
    middle = responses.agg(F.avg("time")).first()[0]
    want = 0
    for part in (F.col("time") < middle, F.col("time") >= middle):
        responses.where(part).write.mode("overwrite").parquet(str(tmp_path / "poll_responses.parquet"))
        want += poll_backfill_ingest(spark, str(tmp_path), history_path=hist).count()
    assert read_history_folder(spark, hist).count() == want


def test_upsert_goes_on_after_a_stream(spark, tmp_path):
    from contrail.plans.live import emergency_upsert
    from contrail.schema import EMERGENCY_SCHEMA

    write_version(spark.createDataFrame([], EMERGENCY_SCHEMA), str(tmp_path), 4, "stream-000000000007")
    rows = emergency_upsert(spark, data_dir("sf0.001"), table_dir=str(tmp_path))
    assert read_latest(spark, str(tmp_path), EMERGENCY_SCHEMA).count() == rows.count() > 0


def test_compacted_update_log_reads_the_same(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from contrail.sinks.tables import compact_updates

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    log, base = str(tmp_path / "log"), str(tmp_path / "base")
    append_updates(spark.createDataFrame([("a", 1), ("b", 1)], schema), log, 1)
    append_updates(spark.createDataFrame([("a", 2)], schema), log, 2)
    assert compact_updates(spark, log, schema, ["k"], base) == 2
    append_updates(spark.createDataFrame([("b", 3), ("c", 3)], schema), log, 3)

    def current(**kw):
        return {r["k"]: r["v"] for r in read_updates(spark, log, schema, ["k"], **kw).collect()}

    assert current(base_dir=base) == current() == {"a": 2, "b": 3, "c": 3}
    assert compact_updates(spark, log, schema, ["k"], base) == 3
    assert current(base_dir=base) == {"a": 2, "b": 3, "c": 3}
    plan = read_updates(spark, log, schema, ["k"], base_dir=base)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan
