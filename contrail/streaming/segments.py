"""Flight legs and emergency episodes, kept current from the message stream.

Reports are stored by hour of their poll, one chosen report per aircraft and poll. A batch merges its
reports into the hours it touches and cuts these hours anew into pieces of legs or episodes. Readers put
pieces that continue over full hours together. So a batch works on the hours it holds reports for,
however long the history is; late reports of any age count; a segment that later reports contradict
disappears; and reading the same frames again, after a restart or with a fresh checkpoint, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from contrail.functions.columns import is_emergency
from contrail.operators.dedup import one_per_poll
from contrail.operators.ingest import accepted_states
from contrail.schema import LEG_GAP_S, STATE_FIELDS, STATE_SCHEMA
from contrail.sinks.files import exists, join, list_dirs
from contrail.sinks.manifest import Manifest

HOUR_S = 3600
PIECE_SCHEMA = "icao24 string, first_seen long, last_seen long, n long, squawk string, opens boolean, closes boolean"
ALERT_SCHEMA = "icao24 string, started long, squawk string, ingest_batch string"


def _hour(at: str) -> Column:
    return F.floor(F.col(at) / HOUR_S)


def _runs(rows: DataFrame, keys: list[str], time: str, starts: Column) -> DataFrame:
    """``rows`` with ``run``, which grows by one at each row that ``starts`` a new run."""
    order = Window.partitionBy(*keys).orderBy(time)
    return rows.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def hour_pieces(reports: DataFrame, kind: str, gap_s: int = LEG_GAP_S) -> DataFrame:
    """Legs or episodes within each hour, from one report per aircraft and poll.

    ``opens`` and ``closes`` tell whether a piece holds the hour's first and last report that counts.
    """
    code = F.lit(None).cast("string") if kind == "legs" else F.col("squawk")
    rows = reports.where(F.col("on_ground") == F.lit(False)) if kind == "legs" else reports
    rows = rows.select(_hour("poll_time").alias("hour"), "icao24", "poll_time", code.alias("squawk"))
    keys = ["hour", "icao24"]
    order = Window.partitionBy(*keys).orderBy("poll_time")
    before, after = F.lag("poll_time").over(order), F.lead("poll_time").over(order)
    rows = rows.withColumns({
        "first": before.isNull(), "last": after.isNull(),
        "starts": before.isNull() | (F.col("poll_time") - before > gap_s) | ~F.lag("squawk").over(order).eqNullSafe(F.col("squawk"))})
    rows = _runs(rows, keys, "poll_time", F.col("starts"))
    if kind != "legs":
        rows = rows.where(is_emergency("squawk"))
    return rows.groupBy(*keys, "run").agg(
        F.min("poll_time").alias("first_seen"), F.max("poll_time").alias("last_seen"), F.count(F.lit(1)).alias("n"),
        F.max("squawk").alias("squawk"), F.bool_or("first").alias("opens"), F.bool_or("last").alias("closes")).drop("run")


def joined_pieces(pieces: DataFrame, gap_s: int = LEG_GAP_S) -> DataFrame:
    """``icao24, first_seen, last_seen, n, squawk``: pieces that continue each other over full hours as one segment."""
    order = Window.partitionBy("icao24").orderBy("first_seen")
    before = F.lag(F.struct("last_seen", "squawk", "closes")).over(order)
    goes_on = (F.col("opens") & before["closes"] & (F.col("first_seen") - before["last_seen"] <= gap_s)
               & before["squawk"].eqNullSafe(F.col("squawk")))
    rows = _runs(pieces.withColumn("starts", ~F.coalesce(goes_on, F.lit(False))), ["icao24"], "first_seen", F.col("starts"))
    return rows.groupBy("icao24", "run").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n").alias("n"),
        F.max("squawk").alias("squawk")).drop("run")


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_segments(spark: SparkSession, path: str, since_hour: int | None = None) -> DataFrame:
    """``icao24, first_seen, last_seen, n, squawk`` of every leg or episode as of the last batch.

    With ``since_hour`` (hours since 1970) only pieces from that hour on are read.
    """
    tables = Manifest(path).read(spark)
    wanted = [f for name, folders in tables.items() for f in folders
              if name.startswith("pieces/") and (since_hour is None or int(name.split("/")[1]) >= since_hour)]
    return joined_pieces(_read(spark, wanted, _parse_datatype_string(PIECE_SCHEMA)))


def raised_alerts(spark: SparkSession, path: str) -> DataFrame:
    """``icao24, started, squawk, ingest_batch`` of every alert, with the start known when it was raised."""
    folder = join(path, "alerts")
    schema = _parse_datatype_string(ALERT_SCHEMA)
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


class SegmentBatch:
    """Per micro-batch: merge its reports into their hours and cut these hours anew."""

    def __init__(self, path: str, kind: str, tag):
        self.path, self.kind, self.tag, self.manifest = path, kind, tag, Manifest(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = self.tag(spark, batch_id)
        rows = one_per_poll(accepted_states(batch)).persist()
        try:
            hours = sorted(r[0] for r in rows.select(_hour("poll_time")).distinct().collect())
            if not hours:
                return
            version = self.manifest.version(spark, tag)
            if not self.manifest.written(spark, version, tag):
                self._merge(spark, rows, hours, version, tag)
            if self.kind == "episodes":
                self._raise_alerts(spark, hours[0], tag)
        finally:
            rows.unpersist()

    def _merge(self, spark: SparkSession, rows: DataFrame, hours: list[int], version: int, tag: str) -> None:
        tables = self.manifest.read(spark, before=version)
        stored = _read(spark, [f for h in hours for f in tables.get(f"reports/{h}", [])], STATE_SCHEMA)
        merged = one_per_poll(rows.select(*STATE_FIELDS).unionByName(stored.select(*STATE_FIELDS)))
        folder = join(self.path, f"data/{tag}")
        self._write(merged.withColumn("hour", _hour("poll_time")), join(folder, "reports"))
        reports = spark.read.schema(STATE_SCHEMA).parquet(join(folder, "reports"))
        self._write(hour_pieces(reports, self.kind), join(folder, "pieces"))
        for name in ("reports", "pieces"):
            for h in hours:
                tables.pop(f"{name}/{h}", None)
            tables |= {f"{name}/{d.split('=')[1]}": [join(folder, name, d)] for d in list_dirs(spark, join(folder, name)) if d.startswith("hour=")}
        self.manifest.write(spark, tables, version, tag)

    @staticmethod
    def _write(rows: DataFrame, folder: str) -> None:
        # Rebalancing gives each hour files of a sensible size: small hours one, large ones several.
        rows.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(folder)

    def _raise_alerts(self, spark: SparkSession, first_hour: int, tag: str) -> None:
        """Log every episode that starts in the touched hours and holds no start logged before."""
        episodes = current_segments(spark, self.path, first_hour - 1).where(F.col("first_seen") >= first_hour * HOUR_S)
        known = raised_alerts(spark, self.path).where((F.col("ingest_batch") != tag) & (F.col("started") >= first_hour * HOUR_S)).select(
            F.col("icao24").alias("of"), F.col("started").alias("at"))
        new = episodes.join(known, (F.col("icao24") == F.col("of")) & F.col("at").between(F.col("first_seen"), F.col("last_seen")), "left_anti")
        new.select("icao24", F.col("first_seen").alias("started"), "squawk").write.mode("overwrite").parquet(join(self.path, f"alerts/ingest_batch={tag}"))
