"""Hand-built polls covering every threshold, null and tie of the live tables.

The rows are made up for the test: three polls around midnight UTC on
1 July 2026 (23:55, 00:00, 00:05).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions.columns import utc_date
from contrail.operators.legs import flight_legs
from contrail.schema import HISTORY_SCHEMA, STATE_FIELDS

ROWS = [
    # poll_time, icao24, callsign, latitude, longitude, on_ground, velocity, vertical_rate, squawk
    (1782863700, "a00001", "AAL100  ", 40.7, -74.0, False, 200.0, 5.0, "7700"),
    (1782863700, "a00002", "DAL200  ", 33.6, -84.4, False, 210.0, 0.0, "7600"),
    (1782864000, "a00002", "DAL200  ", 33.7, -84.5, False, 215.0, 0.0, "7500"),
    (1782864000, "a00009", "UAL900  ", 41.0, -90.0, False, 400.0, 0.0, "1200"),
    (1782864300, "a00001", "AAL100  ", 40.9, -74.2, False, 290.0, 2.0, "1200"),
    (1782864300, "a00003", "UAL300  ", 41.9, -87.9, False, 290.1, 2.1, "0400"),
    (1782864300, "a00003", "UAL300  ", 41.9, -87.9, False, 290.1, 2.1, "0400"),
    (1782864300, "a00004", "SWA400  ", 36.1, -115.2, False, 290.0, -2.0, None),
    (1782864300, "a00005", "N512AB  ", 37.0, -104.0, False, 60.0, -2.1, "1200"),
    (1782864300, "a00006", "NKS600  ", 24.4, -80.0, False, None, None, "1200"),
    (1782864300, "a00007", None, None, None, False, 100.0, 0.0, "7700"),
    (1782864300, "a00008", "DAL800  ", 33.6, -84.4, True, 5.0, None, "7600"),
    (1782864300, "a0000a", "DAL810  ", 35.0, -100.0, None, 300.0, 0.0, "1200"),
    (1782864300, "a0000b", "AAL110  ", 49.5, -100.0, False, 150.0, 0.0, "1200"),
]
AS_OF = 1782864300

CARRIERS = [("AAL", "American"), ("DAL", "Delta"), ("UAL", "United"), ("SWA", "Southwest")]
BOXES = [("West", -90.0, 90.0, -180.0, -104.0), ("Midwest", 37.0, 90.0, -104.0, -80.5),
         ("Northeast", 39.7, 90.0, -80.5, 180.0), ("South", -90.0, 37.0, -104.0, -80.5),
         ("South", -90.0, 39.7, -80.5, 180.0)]


@pytest.fixture(scope="module")
def history(spark):
    fields = {f: None for f in STATE_FIELDS}
    data = []
    for t, icao, cs, lat, lon, ground, vel, vr, sq in ROWS:
        r = dict(fields, poll_time=t, icao24=icao, callsign=cs, latitude=lat, longitude=lon, on_ground=ground,
                 velocity=vel, vertical_rate=vr, squawk=sq)
        r["poll_date"] = dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)
        r["ingested_at"] = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
        data.append(tuple(r[f.name] for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(data, HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def carriers(spark):
    return spark.createDataFrame(CARRIERS, "prefix string, carrier string")


@pytest.fixture(scope="module")
def boxes(spark):
    return spark.createDataFrame(BOXES, "region string, lat_min double, lat_max double, lon_min double, lon_max double")


def counts(df, key, value="flight_count"):
    return {r[key]: r[value] for r in df.collect()}


def test_rows_per_utc_date(history):
    got = counts(history.groupBy(utc_date("poll_time").alias("d")).count(), "d", "count")
    assert got == {dt.date(2026, 6, 30): 2, dt.date(2026, 7, 1): 12}


def test_legs_join_at_600_and_split_after(history, spark):
    legs = flight_legs(history)
    assert legs.count() == 9
    a1 = legs.where(F.col("icao24") == "a00001").collect()
    assert len(a1) == 1 and a1[0]["n_reports"] == 2  # 600 s apart: one leg
    extra = spark.createDataFrame([("z1", 0, False), ("z1", 601, False)], "icao24 string, poll_time long, on_ground boolean")
    full = extra.select("icao24", "poll_time", "on_ground", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                              for f in HISTORY_SCHEMA.fields
                                                              if f.name not in ("icao24", "poll_time", "on_ground")])
    assert flight_legs(full.select(*[f.name for f in HISTORY_SCHEMA.fields])).count() == 2
