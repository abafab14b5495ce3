"""Choosing one row per key.

History repeats ``(icao24, poll_time)``: replayed batches, retried writes, and
many unset transponders reporting as ``000000`` in one poll. Every job that
needs one report per aircraft and poll uses the same deterministic choice: the
greatest ``last_contact``, then the greatest values of the remaining state
fields in schema order, nulls last at each step, NaN counted as null.

The choice is an aggregate, ``max(struct(preference..., row...))``, not a
window: Spark runs a partial aggregate before the shuffle (map-side combine),
so a key holding a large share of the rows is collapsed inside each input task
instead of landing whole in one reducer. Spark orders a null struct field below
any value, so ``max`` of the struct is "greatest first, nulls last".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import nan_to_null
from contrail.schema import DOUBLE_FIELDS, STATE_FIELDS

# Preference order after the grouping key: last_contact, then the remaining state
# fields in schema order.
TIE_BREAK_FIELDS: list[str] = ["last_contact"] + [
    f for f in STATE_FIELDS if f not in ("icao24", "poll_time", "last_contact")
]


def preferred(df: DataFrame, keys: list[str], fields: list[str] | None = None,
              lead: dict[str, Column] | None = None, tail: dict[str, Column] | None = None,
              aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by (``lead``, tie-break fields, ``tail``).

    Returns ``keys`` plus ``fields`` (default: every tie-break field) with their
    stored values (a NaN stays NaN although it orders as null), plus the ``lead``
    and ``tail`` columns of the winning row under their dict names. ``tail`` only
    separates rows equal in every field, e.g. a negated time to take the least.
    ``aggs`` are further aggregates over each key's rows, computed in the same pass.
    """
    lead, tail = dict(lead or {}), dict(tail or {})
    fields = list(TIE_BREAK_FIELDS if fields is None else fields)
    order = [c.alias(n) for n, c in lead.items()]
    order += [(nan_to_null(f) if f in DOUBLE_FIELDS else F.col(f)).alias(f) for f in TIE_BREAK_FIELDS
              if f not in keys]
    # Doubles are compared with NaN as null; their stored value rides along after.
    raw = [F.col(f).alias(f"raw_{f}") for f in TIE_BREAK_FIELDS if f in DOUBLE_FIELDS and f in fields]
    rest = [c.alias(n) for n, c in tail.items()]
    best = F.max(F.struct(*order, *raw, *rest)).alias("best")
    out = [F.col(f"best.raw_{f}" if f in DOUBLE_FIELDS else f"best.{f}").alias(f) for f in fields if f not in keys]
    aggs = dict(aggs or {})
    return df.groupBy(*keys).agg(best, *[c.alias(n) for n, c in aggs.items()]).select(
        *keys, *[F.col(f"best.{n}").alias(n) for n in lead], *out, *[F.col(f"best.{n}").alias(n) for n in tail],
        *aggs
    )


def one_per_poll(history: DataFrame, fields: list[str] | None = None,
                 aggs: dict[str, Column] | None = None) -> DataFrame:
    """The chosen report per ``(icao24, poll_time)``: keys plus ``fields`` (default all),
    plus any ``aggs`` over the rows of each key."""
    fields = [f for f in (fields or STATE_FIELDS) if f not in ("icao24", "poll_time")]
    return preferred(history, ["icao24", "poll_time"], fields, aggs=aggs)


def compact_history(history: DataFrame) -> DataFrame:
    """One history row per ``(icao24, poll_time)`` with the UTC ``poll_date`` and the
    least ``ingested_at`` among rows identical to the kept one in all 18 fields."""
    from contrail.functions.columns import utc_date

    kept = preferred(history, ["icao24", "poll_time"], TIE_BREAK_FIELDS,
                     tail={"neg_ingested_us": -F.unix_micros("ingested_at")})
    return kept.select(
        *STATE_FIELDS,
        utc_date("poll_time").alias("poll_date"),
        F.timestamp_micros(-F.col("neg_ingested_us")).alias("ingested_at"),
    )
