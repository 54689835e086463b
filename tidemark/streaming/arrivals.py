"""Streams that judge each reading by the watermark it met on arrival.

The feed is read in order of arrival. A reading's watermark trails the greatest
event time among the readings that arrived before it. What the next
micro-batch needs of the ones before is carried over as at most two rows, so
a verdict does not depend on where batches end or on restarts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.durations import to_ms
from tidemark.operators.lateness import classify_lateness, split_late
from tidemark.plans.sensors import RISE_DURATION_MS
from tidemark.streaming.replay import END_OF_INPUT_TS_S, Replay, bounded_delay_time
from tidemark.streaming.replicas import VersionedSnapshots

END_OF_INPUT = "\u0000end-of-input"
END_MARKER = {"sensor_id": END_OF_INPUT, "ts": END_OF_INPUT_TS_S * 1000, "ingest_ts": datetime(2100, 1, 1)}


class CarriedWatermark:
    """The greatest event time so far, apart for readings at the latest arrival time and for those before it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.rows = VersionedSnapshots(spark, folder, lambda: spark.createDataFrame([], "ts long, ingest_ts timestamp"))

    def with_earlier(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """The readings and the carried rows, which have ``carried`` set."""
        earlier = self.rows.version(batch_id - 1).withColumn("carried", F.lit(True))
        return readings.withColumn("carried", F.lit(False)).unionByName(earlier, allowMissingColumns=True)

    def carry(self, readings: DataFrame, batch_id: int) -> int | None:
        """Keep what the next batch needs; returns the greatest event time that all its readings will have behind them."""
        rows = self.with_earlier(readings, batch_id)
        arrived = F.unix_micros("ingest_ts")
        latest = rows.agg(F.max(arrived)).first()[0]
        kept = rows.groupBy((arrived == latest).alias("last")).agg(F.max("ts").alias("ts"), F.max("ingest_ts").alias("ingest_ts"))
        self.rows.write(kept.select("ts", "ingest_ts"), batch_id)
        before = self.rows.version(batch_id).orderBy("ingest_ts").collect()  # two rows at most
        return before[0]["ts"] if len(before) > 1 else None


def split_late_stream(spark: SparkSession, table_dir: str, run_id: str | None = None, max_files: int | None = None,
                      delay: str = "2 seconds") -> DataFrame:
    """Every reading as it arrives, with ``is_late`` set when it is behind the
    watermark; late ones also go to the output ``late``."""
    replay = Replay(spark, "split_late_stream", run_id)
    watermark = CarriedWatermark(spark, replay.sink("watermark"))
    sink, late = replay.sink(), replay.sink("late")

    def split(batch: DataFrame, batch_id: int) -> None:
        judged = split_late(watermark.with_earlier(batch, batch_id), "ts", "ingest_ts", delay).where("not carried")
        path = f"{sink}/batch_id={batch_id}"
        judged.select("sensor_id", "ts", "ingest_ts", "is_late").write.mode("overwrite").parquet(path)
        spark.read.parquet(path).where("is_late").write.mode("overwrite").parquet(f"{late}/batch_id={batch_id}")
        watermark.carry(batch, batch_id)

    replay.run(replay.table_stream(table_dir, "sensor_readings", max_files).writeStream.foreachBatch(split))
    return spark.read.parquet(sink).select("sensor_id", "ts", "ingest_ts", "is_late")


def window_emissions(windows: DataFrame, closed: F.Column) -> DataFrame:
    """What closed windows put out now: their first count, then one count per late reading.

    ``n`` is the count already put out, ``waiting`` and ``late`` the readings since.
    """
    first = F.when(F.col("n") > 0, F.col("n") + 1).when(F.col("waiting") > 0, F.col("waiting")).otherwise(F.lit(1).cast("long"))
    last = F.col("n") + F.col("waiting") + F.col("late")
    due = windows.where(closed & (F.col("waiting") + F.col("late") > 0))
    counts = due.select("sensor_id", "window_end", F.col("n").alias("before"), first.alias("first"), F.explode(F.sequence(first, last)).alias("n"))
    kind = F.when((F.col("before") == 0) & (F.col("n") == F.col("first")), "first").otherwise("update")
    return counts.select("sensor_id", "window_end", "n", kind.alias("kind"))


def counts_with_lateness_stream(spark: SparkSession, table_dir: str, run_id: str | None = None, close: bool = True,
                                max_files: int | None = None, size: str = "5 seconds", delay: str = "5 seconds",
                                lateness: str = "5 seconds") -> DataFrame:
    """Readings per sensor and window, put out when the window closes and again
    for each late reading; those too late for that go to the output ``dropped``.

    State holds one row per window that is open or still takes late readings.
    """
    replay = Replay(spark, "counts_with_lateness_stream", run_id)
    watermark = CarriedWatermark(spark, replay.sink("watermark"))
    windows = VersionedSnapshots(spark, replay.sink("windows"), lambda: spark.createDataFrame(
        [], "sensor_id string, window_end long, n long, waiting long, late long"))
    sink, judged, dropped = replay.sink(), replay.sink("judged"), replay.sink("dropped")

    def count(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where(F.col("sensor_id") != END_OF_INPUT)
        path = f"{judged}/batch_id={batch_id}"
        classify_lateness(watermark.with_earlier(readings, batch_id), "ts", "ingest_ts", size, delay, lateness).where(
            "not carried").drop("carried", "wm").write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
        rows.where("status = 'dropped'").write.mode("overwrite").parquet(f"{dropped}/batch_id={batch_id}")
        passed = watermark.carry(readings, batch_id)
        if not batch.where(F.col("sensor_id") == END_OF_INPUT).isEmpty():
            passed = END_OF_INPUT_TS_S * 1000
        reached = F.lit(None if passed is None else passed - to_ms(delay)).cast("long")
        new = rows.where("status != 'dropped'").select("sensor_id", "window_end", F.lit(0).cast("long").alias("n"),
                                                       *((F.col("status") == status).cast("long").alias(name) for status, name in (("on_time", "waiting"), ("late", "late"))))
        now = windows.version(batch_id - 1).unionByName(new).groupBy("sensor_id", "window_end").agg(
            *(F.sum(c).alias(c) for c in ("n", "waiting", "late")))
        closed = F.coalesce(F.col("window_end") - 1 <= reached, F.lit(False))
        window_emissions(now, closed).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        final = F.coalesce(F.col("window_end") - 1 + to_ms(lateness) <= reached, F.lit(False))
        windows.write(now.where(~final).select(
            "sensor_id", "window_end", F.when(closed, F.col("n") + F.col("waiting") + F.col("late")).otherwise(F.col("n")).alias("n"),
            F.when(closed, 0).otherwise(F.col("waiting")).cast("long").alias("waiting"), F.lit(0).cast("long").alias("late")), batch_id)

    stream = replay.with_end_marker(replay.table_stream(table_dir, "sensor_readings", max_files), END_MARKER, close)
    replay.run(stream.writeStream.foreachBatch(count))
    return spark.read.parquet(sink).select("sensor_id", "window_end", "n", "kind")


def rising_alerts_stream(spark: SparkSession, table_dir: str, run_id: str | None = None, close: bool = True,
                         max_files: int | None = None, delay: str = "15 minutes") -> DataFrame:
    """Alerts when a sensor keeps from falling for one second after a rise.

    Each sensor's timer is in the stream's state and fires once the watermark
    passes it, whether or not the sensor sends anything more.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout
    from tidemark.streaming.stateful import RISE_OUTPUT, RISE_STATE, rise_timer

    replay = Replay(spark, "rising_alerts_stream", run_id)
    stream = replay.with_end_marker(replay.table_stream(table_dir, "sensor_readings", max_files), {**END_MARKER, "temperature": 0.0}, close)
    readings = stream.where(F.col("temperature").isNotNull()).select("sensor_id", "ts", "temperature", F.timestamp_millis("ts").alias("event_time"))
    alerts = bounded_delay_time(readings, "event_time", delay).groupBy("sensor_id").applyInPandasWithState(
        rise_timer(RISE_DURATION_MS), RISE_OUTPUT, RISE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    sink = replay.sink()
    replay.run(alerts.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")))
    return spark.read.parquet(sink).select("sensor_id", "alert_ts")
