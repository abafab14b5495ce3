"""Replaying stored history onto the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import nan_to_null
from contrail.operators.history import time_range
from contrail.schema import DOUBLE_FIELDS, STATE_FIELDS


def distinct_states(history: DataFrame, begin: int | None = None, end: int | None = None) -> DataFrame:
    """Distinct 18-field states (NaN as null), optionally in an inclusive poll-time range;
    rows differing only in ``poll_date`` or ``ingested_at`` become one."""
    cleaned = time_range(history, begin, end).select(*[nan_to_null(f).alias(f) if f in DOUBLE_FIELDS else F.col(f) for f in STATE_FIELDS])
    return cleaned.distinct()
