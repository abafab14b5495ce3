"""Batch readers for the stored tables.

Every reader declares its schema instead of inferring it, so a scan reads only
the columns a plan needs (Parquet column pruning) and pushes filters into the
row-group statistics. A table is either ``<root>/<name>.parquet`` (one file or a
folder of part files, possibly ``poll_date=``-partitioned) or any path given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import (
    CARRIER_SCHEMA,
    EMERGENCY_SCHEMA,
    HISTORY_FIELDS,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    REGION_BOX_SCHEMA,
    RESPONSE_SCHEMA,
)
from contrail.sinks.tables import is_compacted, read_history_folder


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema, fields=None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*fields) if fields else df


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """State history: 18 state fields plus ``poll_date`` and ``ingested_at``.

    A ``poll_date=`` partitioned folder is read with partition discovery, so a
    predicate on ``poll_date`` prunes whole folders; any extra partition columns a
    writer added (such as the ingest batch) are dropped. Of a compacted folder,
    partitions that were replaced are passed over.
    """
    if is_compacted(spark, path):
        return read_history_folder(spark, path)
    return _read(spark, path, HISTORY_SCHEMA, HISTORY_FIELDS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed message frames (``key, value, topic, partition, offset, timestamp, timestampType``)."""
    return _read(spark, path, MESSAGE_SCHEMA)


def read_poll_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed poll responses (``time, states``) read with the declared response schema."""
    return _read(spark, path, RESPONSE_SCHEMA)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """Callsign prefix to carrier lookup."""
    return _read(spark, path, CARRIER_SCHEMA)


def read_region_boxes(spark: SparkSession, path: str) -> DataFrame:
    """Half-open latitude/longitude boxes naming US regions."""
    return _read(spark, path, REGION_BOX_SCHEMA)


def read_emergency_board(spark: SparkSession, path: str) -> DataFrame:
    """Stored live emergency table."""
    return _read(spark, path, EMERGENCY_SCHEMA)


class Tables:
    """The tables of one folder, read on demand with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("state_history"))

    @property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("state_messages"))

    @property
    def responses(self) -> DataFrame:
        return read_poll_responses(self.spark, self.path("poll_responses"))

    @property
    def carriers(self) -> DataFrame:
        return read_carriers(self.spark, self.path("carriers"))

    @property
    def region_boxes(self) -> DataFrame:
        return read_region_boxes(self.spark, self.path("region_boxes"))

    @property
    def emergency_board(self) -> DataFrame:
        return read_emergency_board(self.spark, self.path("emergency_board"))
