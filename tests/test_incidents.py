"""Silent flights, emergencies, ground movements and skipped frames on small made-up histories."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from contrail.functions.columns import haversine_km, point_ahead
from contrail.operators import episodes, legs
from contrail.operators.ingest import skipped_frames
from contrail.operators.traffic import with_second_next_poll
from contrail.plans.ingest import skipped_frame_recovery
from contrail.schema import CARRIER_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA, REGION_BOX_SCHEMA
from contrail.sinks.tables import append_history, read_history_folder
from contrail.sources.tables import Tables
from tests.conftest import data_dir

T = 1782863700
NAN = float("nan")


def report(icao24, poll, **fields):
    """A made-up report ``poll`` polls after the first, cruising over the middle of the country."""
    row = dict.fromkeys(HISTORY_SCHEMA.names) | {
        "icao24": icao24, "poll_time": T + 300 * poll, "last_contact": T + 300 * poll, "on_ground": False, "latitude": 40.0,
        "longitude": -95.0, "velocity": 200.0, "true_track": 90.0, "vertical_rate": 0.0, "poll_date": dt.date(2026, 7, 1),
        "ingested_at": dt.datetime(2026, 7, 1)}
    return tuple((row | fields)[name] for name in HISTORY_SCHEMA.names)


def history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_vanished_flights(spark):
    clock = [report("clock", p, on_ground=True) for p in range(6)]
    rows = clock + [
        report("silent", 0, callsign=" UAL1  "), report("silent", 1, callsign=" UAL1  "),
        report("sinking", 1, vertical_rate=-2.1),
        report("level", 1, vertical_rate=-2.0),
        report("back", 1), report("back", 3), report("back", 5),  # single polls missed, then too near the end to judge
        report("parked", 1), report("parked", 3, on_ground=True),
        report("late", 1), report("late", 4),  # back after both polls: one leg vanished, the other has no two later polls
        report("leaving", 1, longitude=-66.95),
        report("entering", 1, longitude=-66.95, true_track=270.0),
        report("edge", 1, latitude=49.4, velocity=0.0),
        report("no_speed", 1, longitude=-66.9, velocity=NAN),
        report("no_track", 1, longitude=-66.9, true_track=None),
        report("outside", 1, longitude=-66.89, velocity=None),
        report("no_place", 1, latitude=None),
    ]
    got = {r["icao24"]: r for r in legs.vanished_flights(history(spark, rows)).collect()}
    assert set(got) == {"silent", "level", "late", "entering", "edge", "no_speed", "no_track"}
    assert (got["silent"]["first_seen"], got["silent"]["last_seen"], got["silent"]["callsign"]) == (T, T + 300, "UAL1")
    assert got["late"]["last_seen"] == T + 300


def test_second_next_poll_over_days(spark):
    day = 86400
    polls = [1, 2, 3, day + 5, 4 * day, 4 * day + 1, 9 * day]  # one day holds a single poll, others none
    got = with_second_next_poll(spark.createDataFrame([(p,) for p in polls], "poll_time long")).collect()
    assert dict(map(tuple, got)) == dict(zip(polls, polls[2:] + [None, None]))


def test_point_ahead_lies_at_its_distance(spark):
    starts = spark.createDataFrame([(40.0, -95.0, 30.0, 60.0), (-10.0, 179.9, 90.0, 50.0), (0.0, 0.0, 180.0, 0.0)],
                                   "lat double, lon double, track double, km double")
    lat, lon = point_ahead("lat", "lon", "track", "km")
    for r in starts.select("*", lat.alias("a"), lon.alias("b"), haversine_km("lat", "lon", lat, lon).alias("d")).collect():
        assert r["d"] == pytest.approx(r["km"], abs=1e-6) and -180 <= r["b"] <= 180


def test_incident_outcomes(spark):
    rows = [report("clock", p) for p in range(12)] + [
        report("lands", 0, squawk="7700", latitude=None), report("lands", 1, squawk="7700", callsign="  "),
        report("lands", 2, squawk="7700", callsign="ual12 "), report("lands", 3, squawk="1200"), report("lands", 4, on_ground=True),
        report("lands", 5, on_ground=True),
        report("lost", 0, on_ground=True), report("lost", 1, squawk="7600"), report("lost", 2), report("lost", 8, on_ground=True),
        report("stays", 8, squawk="7500", callsign="N12", latitude=60.0), report("stays", 9),  # last heard exactly 600 s before the end
        report("twice", 9, squawk="7700"), report("twice", 10, squawk="7600"), report("twice", 11, on_ground=True, squawk="7600"),
    ]
    carriers = spark.createDataFrame([("UAL", "United")], CARRIER_SCHEMA)
    boxes = spark.createDataFrame([("Middle", 30.0, 50.0, -100.0, -90.0)], REGION_BOX_SCHEMA)
    report_rows = episodes.emergency_incident_report(history(spark, rows), carriers, boxes).collect()
    got = {(r["icao24"], (r["started"] - T) // 300): (r["callsign"], r["carrier"], r["region"], r["outcome"], (r["outcome_time"] - T) // 300)
           for r in report_rows}
    assert got == {
        ("lands", 0): ("UAL12", "United", None, "on_ground", 4),
        ("lost", 1): (None, "Unknown", "Middle", "lost_contact", 2),
        ("stays", 8): ("N12", "General Aviation", None, "in_contact", 9),
        ("twice", 9): (None, "Unknown", "Middle", "on_ground", 11),
        ("twice", 10): (None, "Unknown", "Middle", "on_ground", 11),
    }


def test_skipped_frames_count_once_and_keep_retries(spark):
    def frame(offset, icao24, poll):  # made-up payload
        return (None, bytearray(json.dumps({"icao24": icao24, "poll_time": poll, "velocity": offset}).encode()), "t", 0, offset, None, 0)

    frames = spark.createDataFrame(
        [frame(0, "stored", T), frame(1, "new", T), frame(1, "new", T), frame(2, "new", T), frame(3, "stored", T + 1), frame(4, None, T)],
        MESSAGE_SCHEMA)
    got = skipped_frames(frames, history(spark, [report("stored", 0, velocity=77.0)])).collect()
    assert sorted((r["icao24"], r["poll_time"], r["velocity"]) for r in got) == [("new", T, 1.0), ("new", T, 2.0), ("stored", T + 1, 3.0)]


def test_recovery_leaves_nothing_to_recover(spark, tmp_path):
    path, root = str(tmp_path / "history"), data_dir("sf0.01")
    stored = Tables(spark, root).history
    append_history(stored, path, "ingest")
    recovered = skipped_frame_recovery(spark, root, path).count()
    assert recovered > 0 and read_history_folder(spark, path).count() == stored.count() + recovered
    assert skipped_frame_recovery(spark, root, path).count() == 0
