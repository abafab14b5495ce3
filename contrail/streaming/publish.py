"""Continuous publishing of landed poll responses to the message topic."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from contrail.functions.codec import encode_messages
from contrail.operators.ingest import conus_states
from contrail.streaming.jobs import TRIGGER, _trigger

log = logging.getLogger("contrail.streaming")
_METRIC = "published"


class DeliveryReport(StreamingQueryListener):
    """Reports how many messages each batch of the stream ``name`` sent, and deliveries that failed."""

    def __init__(self, name: str):
        self.name, self.run = name, None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        sent = event.progress.observedMetrics.get(_METRIC)
        if event.progress.runId == self.run and sent is not None:
            log.info("publish batch %d: %d messages", event.progress.batchId, sent["messages"])

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run and event.exception:
            log.error("delivery failed, a restart sends the batch again: %s", event.exception.splitlines()[0])


def start_response_publish(responses: DataFrame, checkpoint: str, topic: str | None = None, bootstrap_servers: str | None = None,
                           path: str | None = None, available_now: bool = False, interval: str = TRIGGER):
    """One keyed JSON message per aircraft inside the continental box, for every landed response.

    Messages go to the Kafka ``topic``, or to the folder ``path`` where no topic is given. A delivery that fails for good stops the
    stream; the checkpoint then still stands before that batch, so a restart sends all of it and loses nothing.
    """
    frames = encode_messages(conus_states(responses)).observe(_METRIC, F.count(F.lit(1)).alias("messages"))
    name = f"publish-{uuid.uuid4().hex}"
    responses.sparkSession.streams.addListener(DeliveryReport(name))
    w = frames.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    if topic is not None:
        w = w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    else:
        w = w.format("parquet").option("path", path)
    return _trigger(w, available_now, interval).start()
