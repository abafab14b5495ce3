"""Audits of landed message frames: decoding, key agreement, offsets and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.codec import decode_messages as _decode
from contrail.operators.ingest import FRAME_KEY, distinct_frames


# Offsets per chunk when ordering a topic partition's frames: a partition may
# hold a large share of all frames, so ordering work is split into chunks of at
# most this many offsets and only chunk boundaries are stitched afterwards.
OFFSET_CHUNK = 1 << 20


def decode_messages(frames: DataFrame) -> DataFrame:
    """Each distinct frame's 18 decoded state fields, with a ``corrupt`` flag (decoded
    first, so the de-duplication shuffles typed fields rather than JSON payloads)."""
    return distinct_frames(_decode(frames))


def message_key_mismatch(frames: DataFrame) -> DataFrame:
    """Frames whose key text is not exactly the decoded ``icao24`` (either null counts).

    Copies of a frame are equal, so only mismatching frames are de-duplicated.
    """
    decoded = _decode(frames, FRAME_KEY + ["key"]).select(
        *FRAME_KEY, F.col("key").cast("string").alias("key_text"), "icao24")
    bad = decoded.where(~F.col("key_text").eqNullSafe(F.col("icao24")) | F.col("key_text").isNull())
    return distinct_frames(bad)


def message_offset_audit(frames: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per topic partition: rows, frames, duplicates, offset span and gaps, publish-time
    span, and frames published earlier than the frame at the next lower offset."""
    part = ["topic", "partition"]
    counts = frames.groupBy(*part).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("frames"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    late = _out_of_order(distinct_frames(frames).select(*part, "offset", "timestamp"), chunk)
    return counts.join(late, part, "left").select(
        *part, "rows", "frames", (F.col("rows") - F.col("frames")).alias("duplicate_rows"), "min_offset",
        "max_offset", (F.col("max_offset") - F.col("min_offset") + 1 - F.col("frames")).alias("missing_offsets"),
        "first_timestamp", "last_timestamp", F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"))


def _out_of_order(frames: DataFrame, chunk: int) -> DataFrame:
    """Count of frames with an earlier timestamp than their predecessor by offset.

    Predecessors are found within offset chunks; the first frame of a chunk is
    compared with the last frame of the nearest earlier non-empty chunk, taken
    from a per-chunk summary (one row per chunk).
    """
    part = ["topic", "partition"]
    c = frames.withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)))
    w = Window.partitionBy(*part, "chunk").orderBy("offset")
    inner = c.withColumn("prev_ts", F.lag("timestamp").over(w))
    within = inner.where(F.col("prev_ts").isNotNull()).groupBy(*part).agg(
        F.count(F.when(F.col("timestamp") < F.col("prev_ts"), 1)).alias("n_in"))
    ends = c.groupBy(*part, "chunk").agg(
        F.min_by("timestamp", "offset").alias("first_ts"), F.max_by("timestamp", "offset").alias("last_ts"))
    wc = Window.partitionBy(*part).orderBy("chunk")
    across = ends.withColumn("prev_last", F.lag("last_ts").over(wc)).groupBy(*part).agg(
        F.count(F.when(F.col("first_ts") < F.col("prev_last"), 1)).alias("n_across"))
    return across.join(within, part, "left").select(
        *part, (F.col("n_across") + F.coalesce("n_in", F.lit(0))).alias("out_of_order"))


def hot_message_keys(frames: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most distinct frames, and their share of all distinct frames."""
    distinct = distinct_frames(frames).select("key")
    total = distinct.agg(F.count(F.lit(1))).scalar()
    per_key = distinct.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("frames"))
    order = [F.desc("frames"), F.asc("key")]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col("key").cast("string").alias("key_text"), "frames",
                      (F.col("frames") / total).alias("share"))
