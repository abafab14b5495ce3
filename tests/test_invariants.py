"""Laws that hold between jobs, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators.ingest import accepted_history, distinct_frames, reject_report
from contrail.plans import legs, live, traffic
from contrail.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_sum_to_flights_in_air(spark, root):
    total = live.live_summary(spark, root).first()["flights_in_air"]
    phases = live.flight_phase_counts(spark, root).agg(F.sum("flight_count")).first()[0] or 0
    carriers = live.fleet_by_airline(spark, root).agg(F.sum("flight_count")).first()[0] or 0
    regions = live.flights_by_region(spark, root).agg(F.sum("flight_count")).first()[0] or 0
    assert phases == carriers == total and regions <= total


def test_accepted_plus_rejected_equal_distinct_frames(spark, root):
    frames = Tables(spark, root).messages
    assert accepted_history(frames).count() + reject_report(frames).count() == distinct_frames(frames).count()


def test_region_flows_cover_every_leg(spark, root):
    n = legs.flight_legs(spark, root).count()
    assert legs.region_flows(spark, root).agg(F.sum("legs")).first()[0] == n


def test_partition_rows_sum_to_history(spark, root):
    total = traffic.ingest_audit(spark, root).first()["row_count"]
    assert traffic.partition_audit(spark, root).agg(F.sum("rows")).first()[0] == total


def test_board_history_summary_equals_busiest_polls(spark, root):
    board = traffic.board_history(spark, root).where(F.col("board") == "summary")
    top = traffic.busiest_polls(spark, root, k=5).collect()
    per_poll = {r["poll_time"]: r["flight_count"] for r in board.collect()}
    assert all(per_poll[r["poll_time"]] == r["flights_in_air"] for r in top)


def test_lookups_broadcast_and_top_k_avoids_full_sort(spark):
    root = data_dir("sf0.01")
    assert "BroadcastHashJoin" in _plan(live.fleet_by_airline(spark, root))
    assert "BroadcastNestedLoopJoin" in _plan(live.flights_by_region(spark, root))
    fastest = _plan(live.fastest_aircraft(spark, root))
    assert "TakeOrderedAndProject" in fastest


def test_snapshot_filter_reaches_the_scan(spark):
    plan = _plan(live.latest_snapshot(spark, data_dir("sf0.01")))
    pushed = [line.split("PushedFilters: [")[1] for line in plan.splitlines() if "PushedFilters: [" in line]
    assert any("EqualTo(poll_time,ScalarSubquery" in filters for filters in pushed)


def test_history_scans_read_only_needed_columns(spark):
    plan = _plan(legs.flight_legs(spark, data_dir("sf0.01")))
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_frames_are_parsed_once_even_under_filters(spark):
    from contrail.plans import messages

    for job in (messages.reject_report, messages.decode_messages, messages.message_key_mismatch):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert plan.count("from_json(") == 1, job.__name__


def test_lookups_push_filters_into_the_scan(spark):
    from contrail.plans import history

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    root = data_dir("sf0.01")
    box = _plan(history.states_in_box(spark, root))
    assert "GreaterThanOrEqual(latitude,24.4)" in box and "LessThanOrEqual(longitude,-66.9)" in box
    assert "In(squawk, [7500,7600,7700])" in _plan(history.emergency_reports(spark, root))
    assert "EqualTo(icao24,a00001)" in _plan(history.aircraft_track(spark, root, icao24="a00001"))


def test_time_ranges_prune_date_partitions(spark, tmp_path):
    from contrail.operators import history
    from contrail.operators.republish import distinct_states
    from contrail.sources.tables import read_history

    folder = str(tmp_path / "history")
    Tables(spark, data_dir("sf0.001")).history.write.partitionBy("poll_date").parquet(folder)
    rows, span = read_history(spark, folder), (1782864000, 1782867600)
    for found in (history.states_in_box(rows, begin=span[0], end=span[1]), history.aircraft_track(rows, "a00001", *span),
                  history.callsign_search(rows, "AAL1", *span), distinct_states(rows, *span), history.history_between(rows, *span)):
        filters = _plan(found).split("PartitionFilters: [")[1].split("]")[0]
        assert "poll_date" in filters and ">=" in filters and "<=" in filters
