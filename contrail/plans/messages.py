"""Jobs over landed message frames and poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.codec import encode_messages
from contrail.operators import ingest as I
from contrail.operators import messages as M
from contrail.sinks.external import publish_frames
from contrail.sources.tables import Tables


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct frame decoded into the typed state fields, corrupt ones marked."""
    return M.decode_messages(Tables(spark, root).messages)


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Frames whose key disagrees with the aircraft id in the payload."""
    return M.message_key_mismatch(Tables(spark, root).messages)


def message_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: duplicates, offset gaps, publish-time span and disorder."""
    return M.message_offset_audit(Tables(spark, root).messages)


def hot_message_keys(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The keys with most frames and their share."""
    return M.hot_message_keys(Tables(spark, root).messages, k)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every frame the ingest refuses, with all reasons."""
    return I.reject_report(Tables(spark, root).messages)


def poll_state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Landed poll responses flattened into one typed row per reported aircraft."""
    return I.poll_state_vectors(Tables(spark, root).responses)


def poll_counts(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft reported per poll, polls with none included."""
    return I.poll_counts(Tables(spark, root).responses)


def poll_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first three raw vectors of every poll."""
    return I.poll_preview(Tables(spark, root).responses)


def first_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """The first aircraft with an id in each poll."""
    return I.first_aircraft(Tables(spark, root).responses)


def publish_state_messages(spark: SparkSession, root: str, topic: str | None = None,
                           bootstrap_servers: str | None = None, out_path: str | None = None) -> DataFrame:
    """One keyed JSON frame per aircraft inside the continental box, from landed responses;
    written to the topic (or ``out_path`` folder) when one is given."""
    frames = encode_messages(I.conus_states(Tables(spark, root).responses))
    if topic is not None or out_path is not None:
        publish_frames(frames, topic, bootstrap_servers, out_path)
    return frames


def republish_history(spark: SparkSession, root: str, begin: int | None = None, end: int | None = None,
                      topic: str | None = None, bootstrap_servers: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Stored history as keyed JSON frames, one per distinct state, NaN as null; written
    to the topic (or ``out_path`` folder) when one is given."""
    from contrail.operators.republish import distinct_states

    frames = encode_messages(distinct_states(Tables(spark, root).history, begin, end))
    if topic is not None or out_path is not None:
        publish_frames(frames, topic, bootstrap_servers, out_path)
    return frames
