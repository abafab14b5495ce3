"""Session helpers: checkpoint folder and a session for command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; a local session without
    it gets a fresh scratch folder so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "contrail", master: str | None = None, shuffle_partitions: int | None = None,
                  streaming: bool = False):
    """A session with the settings the jobs expect: UTC session zone, AQE on; for
    streaming jobs, state kept in RocksDB (off-heap, spills to local disk) so large
    per-aircraft and de-duplication state does not live on the JVM heap."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if streaming:
        b = b.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return b.getOrCreate()
