"""Writers to external systems: the message topic and a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_frames(frames: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
                   path: str | None = None) -> None:
    """Write ``key, value`` frames to a Kafka topic, or to a folder when ``path`` is given
    (the same frames a topic would hold, for offline runs)."""
    if path is not None:
        frames.write.mode("append").parquet(path)
        return
    (frames.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def jdbc_url(host: str, port: int, database: str, kind: str = "postgresql") -> str:
    return f"jdbc:{kind}://{host}:{port}/{database}"
