"""Declared schemas and fixed constants.

The state vector schema is declared once here and never inferred. Every field
is nullable on the Spark side; the ingest checks (``operators.ingest.reject_reasons``)
enforces the history table's required fields and widths.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 positional fields of a state vector, in the order the source sends them,
# followed by poll_time (the poll's epoch second) which the producer appends.
STATE_SCHEMA = StructType(
    [
        StructField("icao24", StringType()),
        StructField("callsign", StringType()),
        StructField("origin_country", StringType()),
        StructField("time_position", LongType()),
        StructField("last_contact", LongType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("baro_altitude", DoubleType()),
        StructField("on_ground", BooleanType()),
        StructField("velocity", DoubleType()),
        StructField("true_track", DoubleType()),
        StructField("vertical_rate", DoubleType()),
        StructField("sensors", ArrayType(IntegerType())),
        StructField("geo_altitude", DoubleType()),
        StructField("squawk", StringType()),
        StructField("spi", BooleanType()),
        StructField("position_source", IntegerType()),
        StructField("poll_time", LongType()),
    ]
)

STATE_FIELDS: list[str] = [f.name for f in STATE_SCHEMA.fields]
VECTOR_FIELDS: list[str] = STATE_FIELDS[:17]
DOUBLE_FIELDS: list[str] = [f.name for f in STATE_SCHEMA.fields if isinstance(f.dataType, DoubleType)]

# History (bronze) rows: the state vector plus its UTC partition date and ingest time.
HISTORY_SCHEMA = StructType(
    STATE_SCHEMA.fields
    + [StructField("poll_date", DateType()), StructField("ingested_at", TimestampType())]
)
HISTORY_FIELDS: list[str] = [f.name for f in HISTORY_SCHEMA.fields]

# Message frames as landed from the topic (the Kafka source's columns).
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A landed poll response: the poll time and one positional text array per aircraft.
RESPONSE_SCHEMA = StructType(
    [
        StructField("time", LongType()),
        StructField("states", ArrayType(ArrayType(StringType()))),
    ]
)

CARRIER_SCHEMA = StructType([StructField("prefix", StringType()), StructField("carrier", StringType())])

REGION_BOX_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("lat_min", DoubleType()),
        StructField("lat_max", DoubleType()),
        StructField("lon_min", DoubleType()),
        StructField("lon_max", DoubleType()),
    ]
)

EMERGENCY_SCHEMA = StructType(
    [
        StructField("icao24", StringType()),
        StructField("callsign", StringType()),
        StructField("squawk", StringType()),
        StructField("emergency_type", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("last_seen_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)
EMERGENCY_FIELDS: list[str] = [f.name for f in EMERGENCY_SCHEMA.fields]

# Continental US bounding box polled by the producer (degrees, edges inclusive).
CONUS_LAT_MIN, CONUS_LAT_MAX = 24.4, 49.4
CONUS_LON_MIN, CONUS_LON_MAX = -125.0, -66.9

# Emergency squawk codes and their names.
EMERGENCY_TYPES: dict[str, str] = {
    "7700": "GENERAL_EMERGENCY",
    "7600": "RADIO_FAILURE",
    "7500": "HIJACK",
}

# Position source codes, by index: 0 ADS-B, 1 ASTERIX, 2 MLAT, 3 FLARM.
POSITION_SOURCE_NAMES: list[str] = ["ADS-B", "ASTERIX", "MLAT", "FLARM"]

# Nominal poll cadence and the silence that closes a flight leg (seconds).
POLL_INTERVAL_S = 300
LEG_GAP_S = 600

# Speed above which an aircraft is flagged as likely military (m/s, strict).
MILITARY_SPEED_MS = 290.0

# Vertical rate beyond which a flight climbs or descends (m/s, strict).
PHASE_RATE_MS = 2.0

# Mean Earth radius used for great-circle distances (km).
EARTH_RADIUS_KM = 6371.0088

# Widths the history table declares (VARCHAR(n)) and the SMALLINT range.
MAX_LENGTHS: dict[str, int] = {"icao24": 10, "callsign": 20, "origin_country": 100, "squawk": 4}
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
