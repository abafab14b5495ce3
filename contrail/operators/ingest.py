"""From landed inputs to validated history rows.

Poll responses carry one positional text array per aircraft; message frames
carry one JSON object per aircraft. Both become the 18 typed state fields, then
pass the history table's constraints: required fields present, declared widths and
the SMALLINT range respected. Rejected rows keep every reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from contrail.functions.codec import decode_columns
from contrail.functions.columns import in_conus, utc_date
from contrail.schema import MAX_LENGTHS, SMALLINT_MAX, SMALLINT_MIN, STATE_FIELDS, STATE_SCHEMA, VECTOR_FIELDS



# ---------------------------------------------------------------- poll responses

def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses equal in ``time`` and ``states`` once (re-fetches repeat exactly)."""
    return responses.dropDuplicates(["time", "states"])


def typed_element(text: Column, dtype) -> Column:
    """One positional element (JSON text) as the field's type; null if it does not convert."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if isinstance(dtype, ArrayType):
        return F.from_json(text, dtype)
    return text.try_cast(dtype)


def name_state_vector(state: Column) -> list[Column]:
    """The 17 named, typed fields of a positional vector: missing elements give null,
    extra ones are ignored, strings are kept exactly."""
    return [typed_element(F.get(state, i), STATE_SCHEMA[name].dataType).alias(name)
            for i, name in enumerate(VECTOR_FIELDS)]


def poll_state_vectors(responses: DataFrame) -> DataFrame:
    """One typed row per aircraft per response: ``poll_time, pos`` and the 17 fields."""
    exploded = responses.select(F.col("time").alias("poll_time"), F.posexplode("states").alias("pos", "state"))
    return exploded.select("poll_time", F.col("pos").cast("int").alias("pos"), *name_state_vector(F.col("state")))


def poll_counts(responses: DataFrame) -> DataFrame:
    """Aircraft per distinct poll over distinct responses; empty or null polls count 0.

    Sizes are read from the arrays, so vectors are never exploded.
    """
    return distinct_responses(responses).groupBy(F.col("time").alias("poll_time")).agg(
        F.sum(F.coalesce(F.size("states"), F.lit(0))).cast("bigint").alias("aircraft_count"))


def poll_preview(responses: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` raw vectors of every poll, by position then by text.

    Only the first ``n`` positions of each response can be among a poll's first
    ``n`` candidates, so each response is sliced before exploding.
    """
    from pyspark.sql import Window

    heads = responses.where(F.col("states").isNotNull()).select(
        "time", F.posexplode(F.slice("states", 1, n)).alias("pos", "vector")).distinct()
    # Element-wise text order with nulls last: compare (is null, text) pairs.
    key = F.transform("vector", lambda e: F.struct(e.isNull().alias("n"), e.alias("t")))
    w = Window.partitionBy("time").orderBy("pos", key)
    return heads.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        F.col("time").alias("poll_time"), "rank", F.col("pos").cast("int").alias("pos"), "vector")


def first_aircraft(responses: DataFrame) -> DataFrame:
    """Per poll, the present (non-null, non-empty) aircraft id at the least position,
    ties across responses by least id. Found inside each array, without exploding."""
    tagged = F.transform("states", lambda s, i: F.struct(i.alias("pos"), F.get(s, 0).alias("icao24")))
    present = F.filter(tagged, lambda t: t["icao24"].isNotNull() & (t["icao24"] != F.lit("")))
    per_response = responses.select("time", F.array_min(present).alias("first"))
    # min ignores responses without a present id; polls with none are dropped after
    # the aggregate, so the array scan is never repeated inside a pushed-down filter.
    per_poll = per_response.groupBy(F.col("time").alias("poll_time")).agg(F.min("first").alias("first"))
    return per_poll.where(F.col("first").isNotNull()).select("poll_time", F.col("first.icao24").alias("icao24"))


def response_states(responses: DataFrame) -> DataFrame:
    """Distinct responses as 18-field state rows (``poll_time`` from the response)."""
    vectors = poll_state_vectors(distinct_responses(responses))
    return vectors.select(*VECTOR_FIELDS, "poll_time")


def conus_states(responses: DataFrame) -> DataFrame:
    """Every vector of every response (repeats kept) inside the continental box."""
    vectors = poll_state_vectors(responses).select(*VECTOR_FIELDS, "poll_time")
    return vectors.where(in_conus("latitude", "longitude"))


# ---------------------------------------------------------------- table constraints

REASONS = ["null_value", "corrupt", "icao24_null", "poll_time_null", "icao24_too_long", "callsign_too_long",
           "origin_country_too_long", "squawk_too_long", "position_source_range"]


def reject_reasons(null_value: Column | None = None, corrupt: Column | None = None) -> Column:
    """Ordered list of every table constraint a decoded row breaks (empty when valid)."""
    checks = []
    if null_value is not None:
        checks.append((null_value, "null_value"))
    if corrupt is not None:
        checks.append((corrupt, "corrupt"))
    checks += [(F.col("icao24").isNull(), "icao24_null"), (F.col("poll_time").isNull(), "poll_time_null")]
    checks += [(F.coalesce(F.length(c) > n, F.lit(False)), f"{c}_too_long") for c, n in MAX_LENGTHS.items()]
    checks.append((F.coalesce(~F.col("position_source").between(SMALLINT_MIN, SMALLINT_MAX), F.lit(False)),
                   "position_source_range"))
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def with_history_columns(states: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Adds the UTC ``poll_date`` and ``ingested_at`` (default: processing time)."""
    return states.select(*STATE_FIELDS, utc_date("poll_time").alias("poll_date"),
                         (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"))


# ---------------------------------------------------------------- message frames

FRAME_KEY = ["topic", "partition", "offset"]
# Offsets start again when a topic is created anew; the publish time tells such frames apart.
FRAME_ID = [*FRAME_KEY, "timestamp"]


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; re-read copies are equal in every column."""
    return frames.dropDuplicates(FRAME_KEY)


def checked_frames(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Frames decoded into the 18 fields plus ``reasons`` (empty when accepted)."""
    keep = FRAME_KEY + ["value"] if keep is None else keep
    flagged = frames.withColumn("__null", F.col("value").isNull())
    decoded = decode_columns(flagged, [*keep, "__null"] if "value" in keep else [*keep, "__null", "value"])
    reasons = reject_reasons(F.col("__null"), F.col("corrupt") & ~F.col("__null"))
    return decoded.select(*keep, *STATE_FIELDS, reasons.alias("reasons"))


def accepted_states(frames: DataFrame) -> DataFrame:
    """The 18 decoded fields of every frame that meets the table constraints."""
    return checked_frames(frames, []).where(F.size("reasons") == 0).select(*STATE_FIELDS)


def reject_report(frames: DataFrame) -> DataFrame:
    """Every distinct frame the ingest refuses, with its payload text and all reasons.

    Copies of a frame are equal in every column, so frames are checked first and
    only the refused ones are de-duplicated: the shuffle carries the rejects, not
    every payload.
    """
    checked = checked_frames(frames).where(F.size("reasons") > 0)
    return distinct_frames(checked).select(*FRAME_KEY, F.col("value").cast("string").alias("value_text"), "reasons")


def accepted_history(frames: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """History rows for the accepted distinct frames (decoded first, so the
    de-duplication shuffles typed fields rather than JSON payloads)."""
    ok = checked_frames(frames, FRAME_KEY).where(F.size("reasons") == 0)
    return with_history_columns(distinct_frames(ok).select(*STATE_FIELDS), ingested_at)


def skipped_frames(frames: DataFrame, history: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """History rows for the accepted distinct frames whose aircraft and poll the history lacks.

    Stored keys are reduced before the shuffle, and only the missing frames are de-duplicated.
    """
    ok = checked_frames(frames, FRAME_KEY).where(F.size("reasons") == 0)
    stored = history.select("icao24", "poll_time").distinct()
    missing = ok.join(stored, ["icao24", "poll_time"], "left_anti")
    return with_history_columns(distinct_frames(missing), ingested_at)


def validated_vectors(responses: DataFrame) -> DataFrame:
    """Distinct responses' vectors as 18 fields plus ``reasons``."""
    return response_states(responses).withColumn("reasons", reject_reasons())


def backfill_history(responses: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """History rows for every accepted vector of the distinct responses."""
    ok = validated_vectors(responses).where(F.size("reasons") == 0)
    return with_history_columns(ok, ingested_at)


class RejectedRows(ValueError):
    """Raised by strict ingest when any row breaks the table constraints."""


def require_valid(checked: DataFrame, sample: int = 5) -> DataFrame:
    """Strict mode: the rows of ``checked`` (with ``reasons``) unchanged when all are
    valid; otherwise raise with a few example reasons."""
    bad = checked.where(F.size("reasons") > 0)
    examples = bad.select("reasons").limit(sample).collect()
    if examples:
        raise RejectedRows(f"rows break the table constraints, e.g. {[r['reasons'] for r in examples]}")
    return checked.drop("reasons")
