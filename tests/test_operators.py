"""Operators without reference SQL: brute-force versions, round trips and error bounds."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from contrail.functions.codec import decode_messages
from contrail.operators import approx, ingest
from contrail.operators.dedup import one_per_poll
from contrail.plans import messages as M
from contrail.schema import MESSAGE_SCHEMA, RESPONSE_SCHEMA, STATE_FIELDS
from contrail.sources.tables import Tables
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir(SF))


def test_poll_responses_fixture(spark):
    # Made-up responses: a full vector, null and empty polls, short, empty-id and over-long vectors.
    rows = [
        (1782863700, [["a00001", "AAL100  ", "United States", "1782863698", "1782863699", "-74.0", "40.7", "3000.0",
                       "false", "200", "90.0", "5.0", "[11,12]", "3030.0", "0400", "false", "0"]]),
        (1782864000, None),
        (1782864300, []),
        (1782864600, [["", None], ["a00002", "DAL200  ", "Canada"],
                      ["a00003", None, "Canada", None, "1782864590", None, None, None, "true", "0.0", "0.0", None, None,
                       None, None, "false", "2", "extra"]]),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    vec = ingest.poll_state_vectors(df).orderBy("poll_time", "pos").collect()
    assert len(vec) == 4
    assert vec[0]["squawk"] == "0400" and vec[0]["sensors"] == [11, 12] and vec[0]["velocity"] == 200.0
    assert vec[2]["origin_country"] == "Canada" and vec[2]["squawk"] is None
    assert vec[3]["position_source"] == 2 and vec[3]["on_ground"] is True
    counts = {r["poll_time"]: r["aircraft_count"] for r in ingest.poll_counts(df).collect()}
    assert counts == {1782863700: 1, 1782864000: 0, 1782864300: 0, 1782864600: 3}
    first = {r["poll_time"]: r["icao24"] for r in ingest.first_aircraft(df).collect()}
    assert first == {1782863700: "a00001", 1782864600: "a00002"}


def test_bad_messages_fixture(spark):
    # Made-up payloads: malformed JSON, null, missing poll time, mistyped and over-wide fields.
    values = ['{bad', None, '{"icao24":"a00001"}', '{"icao24":"a00001","poll_time":1782864000,"velocity":"fast"}',
              '{"icao24":"a00001","poll_time":1782864000,"extra":1}',
              '{"icao24":"a00001","poll_time":1782864000,"squawk":"77000"}',
              '{"icao24":"a00001","poll_time":1782864000,"position_source":40000}']
    frames = spark.createDataFrame(
        [(None, None if v is None else bytearray(v.encode()), "t", 0, i, None, 0) for i, v in enumerate(values)],
        MESSAGE_SCHEMA)
    reasons = {r["offset"]: r["reasons"] for r in ingest.reject_report(frames).collect()}
    assert reasons == {
        0: ["corrupt", "icao24_null", "poll_time_null"],
        1: ["null_value", "icao24_null", "poll_time_null"],
        2: ["poll_time_null"],
        5: ["squawk_too_long"],
        6: ["position_source_range"],
    }
    ok = ingest.accepted_history(frames).collect()
    assert len(ok) == 2 and all(r["velocity"] is None for r in ok)


def test_decode_matches_python_json(tables):
    rows = tables.messages.select("partition", "offset", "value").distinct().collect()
    decoded = {(r["partition"], r["offset"]): r for r in
               decode_messages(tables.messages.dropDuplicates(["topic", "partition", "offset"])).collect()}
    checked = 0
    for r in rows:
        d = decoded[(r["partition"], r["offset"])]
        try:
            obj = json.loads(bytes(r["value"]).decode()) if r["value"] is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert d["corrupt"] and d["icao24"] is None
            continue
        assert not d["corrupt"]
        for f in ("icao24", "callsign", "squawk"):
            v = obj.get(f)
            assert d[f] == (v if isinstance(v, str) else None)
        pt = obj.get("poll_time")
        assert d["poll_time"] == (pt if isinstance(pt, (int, float)) and not isinstance(pt, bool) and pt == int(pt) else None)
        checked += 1
    assert checked > 1000


def test_publish_round_trip(tables):
    frames = M.publish_state_messages(tables.spark, data_dir(SF))
    back = decode_messages(frames.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
                           .withColumn("offset", F.monotonically_increasing_id()))
    want = ingest.conus_states(tables.responses)
    a = sorted(tuple(str(x) for x in r) for r in back.select(*STATE_FIELDS).collect())
    b = sorted(tuple(str(x) for x in r) for r in want.select(*STATE_FIELDS).collect())
    assert a == b
    keys = frames.select(F.decode("key", "UTF-8").alias("k"), F.get_json_object(F.col("value").cast("string"), "$.icao24").alias("i"))
    assert keys.where(~F.col("k").eqNullSafe(F.col("i"))).count() == 0


def test_republish_round_trip(tables):
    frames = M.republish_history(tables.spark, data_dir(SF))
    back = decode_messages(frames.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0))
                           .withColumn("offset", F.monotonically_increasing_id()))
    from contrail.operators.republish import distinct_states

    want = distinct_states(tables.history)
    assert back.count() == want.count()
    assert back.select(*STATE_FIELDS).exceptAll(want.select(*STATE_FIELDS)).count() == 0


def test_approx_distinct_within_bound(tables):
    est = {r["utc_date"]: r for r in approx.approx_distinct_aircraft_daily(tables.history).collect()}
    from contrail.functions.columns import utc_date

    exact = tables.history.groupBy(utc_date("poll_time").alias("d")).agg(
        F.count_distinct("icao24").alias("n"), F.count(F.lit(1)).alias("r")).collect()
    for r in exact:
        assert est[r["d"]]["reports"] == r["r"]
        assert abs(est[r["d"]]["aircraft_estimate"] - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, q, v):
    n = len(values)
    le = sum(1 for x in values if x <= v)
    ge = sum(1 for x in values if x >= v)
    return le >= (q - 0.01) * n and ge >= (1 - q - 0.01) * n


def test_velocity_quantiles_within_bound(tables):
    from contrail.functions.columns import flight_phase, nan_to_null

    got = {r["phase"]: r for r in approx.approx_velocity_quantiles(tables.history).collect()}
    chosen = one_per_poll(tables.history, ["on_ground", "velocity", "vertical_rate"])
    rows = chosen.where((F.col("on_ground") == F.lit(False)) & nan_to_null("velocity").isNotNull()).select(
        flight_phase("vertical_rate").alias("phase"), "velocity").collect()
    by = {}
    for r in rows:
        by.setdefault(r["phase"], []).append(r["velocity"])
    assert set(by) == set(got)
    for phase, vals in by.items():
        assert got[phase]["n"] == len(vals)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, got[phase][c])


def test_contact_lag_quantiles_within_bound(tables):
    got = {r["position_source"]: r for r in approx.contact_lag_quantiles(tables.history).collect()}
    rows = tables.history.where(F.col("last_contact").isNotNull()).select(
        "position_source", (F.col("poll_time") - F.col("last_contact")).alias("lag")).collect()
    by = {}
    for r in rows:
        by.setdefault(r["position_source"], []).append(r["lag"])
    for src, vals in by.items():
        assert got[src]["n"] == len(vals) and got[src]["max_lag_s"] == max(vals)
        assert _rank_ok(vals, 0.5, got[src]["p50"]) and _rank_ok(vals, 0.95, got[src]["p95"])


def _brute_pairs(pts, max_km, max_v):
    from contrail.schema import EARTH_RADIUS_KM

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, max(0.0, h))))

    out = set()
    by = {}
    for r in pts:
        by.setdefault(r[0], []).append(r)
    for t, rs in by.items():
        for i in range(len(rs)):
            for j in range(len(rs)):
                a, b = rs[i], rs[j]
                if a[1] < b[1] and hav(a[2:4], b[2:4]) < max_km and abs(a[4] - b[4]) < max_v:
                    out.add((t, a[1], b[1]))
    return out


def test_poll_preview_brute_force(tables):
    got = {(r["poll_time"], r["rank"]): (r["pos"], list(r["vector"])) for r in ingest.poll_preview(tables.responses).collect()}
    cands = {}
    for r in tables.responses.collect():
        for i, v in enumerate(r["states"] or []):
            cands.setdefault(r["time"], set()).add((i, tuple(v)))

    def key(c):
        return (c[0], [(x is None, x or "") for x in c[1]])

    want = {}
    for t, cs in cands.items():
        for rank, c in enumerate(sorted(cs, key=key)[:3], start=1):
            want[(t, rank)] = (c[0], list(c[1]))
    assert got == want


def test_history_between_prunes_partitions(spark, tables, tmp_path):
    from contrail.operators.history import history_between
    from contrail.sinks.tables import append_history, read_history_folder

    path = str(tmp_path / "history")
    append_history(tables.history, path, "t1")
    h = read_history_folder(spark, path)
    lo, hi = tables.history.agg(F.min("poll_time"), F.max("poll_time")).first()
    got = history_between(h, lo, lo + 3600)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(poll_date" in plan and "poll_date#" in plan
    want = tables.history.where(F.col("poll_time").between(lo, lo + 3600))
    assert got.count() == want.count()


def test_batch_plans_use_no_python_udf(spark):
    from contrail.plans import history, legs, live, traffic

    for job in (live.fleet_by_airline, legs.flight_legs, traffic.board_history, history.position_jumps):
        plan = job(spark, data_dir(SF))._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fastest_per_day_limits_before_shuffle(spark):
    from contrail.plans import traffic

    plan = traffic.fastest_per_day(spark, data_dir(SF))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_strict_ingest_raises_on_rejects(spark):
    from contrail.operators.ingest import RejectedRows, checked_frames, require_valid

    # Made-up frames: one valid payload and one truncated payload.
    good = bytearray(b'{"icao24":"a00001","poll_time":1782864000}')
    bad = bytearray(b'{"icao24":"a0')
    frames = spark.createDataFrame([(None, good, "t", 0, 1, None, 0), (None, bad, "t", 0, 2, None, 0)], MESSAGE_SCHEMA)
    assert require_valid(checked_frames(frames.where("offset = 1"))).count() == 1
    with pytest.raises(RejectedRows):
        require_valid(checked_frames(frames))


def test_poll_gaps_across_chunks(spark):
    from contrail.operators.traffic import poll_gaps
    from contrail.schema import HISTORY_SCHEMA

    # Made-up poll times: regular polls, a gap inside a chunk and a gap across chunk edges.
    times = [0, 300, 600, 1500, 1800, 2400, 2700, 2702]
    base = {f.name: None for f in HISTORY_SCHEMA.fields}
    rows = [tuple(dict(base, icao24="a", poll_time=t)[f.name] for f in HISTORY_SCHEMA.fields) for t in times]
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    for chunk in (1000, 86400, 7):
        got = sorted(tuple(r) for r in poll_gaps(df, chunk_s=chunk).collect())
        assert got == [(600, 1500, 900, 2), (1800, 2400, 600, 1)]


def test_decode_goes_by_json_type(spark):
    # Made-up payloads, each with the field to look at and its value.
    cases = [('{"squawk":1200}', "squawk", None), ('{"icao24":123}', "icao24", None), ('{"velocity":"NaN"}', "velocity", None),
             ('{"velocity":5}', "velocity", 5.0), ('{"poll_time":1782864000.0}', "poll_time", 1782864000),
             ('{"poll_time":1.5}', "poll_time", None), ("{'icao24':'a1'}", "corrupt", True), ('{"icao24":"a"} junk', "corrupt", True),
             ('{"icao24":"a"}]', "corrupt", True), ('{"icao24":"a"}] junk [', "corrupt", True), ('{"icao24":"a"},{"__end":1}]', "corrupt", True),
             ("[1]", "corrupt", True), ("null", "corrupt", True), ('{"icao24":"a"}', "corrupt", False)]
    frames = spark.createDataFrame([("t", 0, k, bytearray(text.encode())) for k, (text, *_) in enumerate(cases)],
                                   "topic string, partition int, offset long, value binary")
    got = {r["offset"]: r for r in decode_messages(frames).collect()}
    assert [got[k][field] for k, (_, field, _) in enumerate(cases)] == [want for *_, want in cases]
