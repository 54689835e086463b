"""Billed electricity per region, kept current from the change topic.

Stored on the way: each batch's last message per key and topic partition, in a
folder of its own, and the regions' totals after it. A batch takes what its
keys counted for before off the totals and adds what they count for now, so it
writes as much as it receives. A batch repeated after a failure reads only
what earlier ones wrote and replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions import lenient_decimal
from tidemark.plans.billing import complete, metering_points
from tidemark.sources.billing import METERING_POINT_KEY, change_log, field
from tidemark.streaming.replay import Replay
from tidemark.streaming.replicas import UPSERT_OPS, VersionedSnapshots

STATE = ["ts", "kept", "DQBM", "energy"]


def billed(text: str | F.Column) -> F.Column:
    """Billed energy; text that is no number counts as 0."""
    return F.coalesce(lenient_decimal(text, 28), F.lit(0).cast("decimal(28,10)"))


def last_by_partition(changes: DataFrame) -> DataFrame:
    """The message with the greatest offset of each key in each topic partition."""
    last = changes.groupBy("id", "topic", "partition").agg(F.max_by(F.struct("offset", *STATE), "offset").alias("last"))
    return last.select("id", "topic", "partition", "last.*")


def region_totals(states: DataFrame, sign: int = 1) -> DataFrame:
    """(DQBM, points, energy) of the keys' last states; a stored point has no topic and comes before all messages."""
    last = last_by_partition(states).groupBy("id").agg(
        F.max_by(F.struct("kept", "DQBM", "energy"), F.struct("ts", "topic", "partition")).alias("last")).select("last.*")
    return last.where("kept and DQBM is not null").groupBy("DQBM").agg(
        (F.count("*") * sign).alias("points"), (F.sum("energy") * sign).cast("decimal(38,10)").alias("energy"))


def consumption_by_region(spark: SparkSession, table_dir: str, run_id: str | None = None, max_files: int | None = None) -> DataFrame:
    """Points and billed energy per region: the stored metering points with all changes that have arrived.

    Incomplete messages and those without a key change nothing. A key's last
    message replaces, adds or removes its point, whatever order messages come in.
    """
    replay = Replay(spark, "consumption_by_region", run_id)
    log = complete(change_log(replay.table_stream(table_dir, "change_messages", max_files), dedupe=False))
    changes = log.where(field(METERING_POINT_KEY).isNotNull()).select(
        field(METERING_POINT_KEY).alias("id"), "topic", "partition", "offset", "ts",
        F.coalesce(field("eventType").isin(*UPSERT_OPS), F.lit(False)).alias("kept"), field("DQBM").alias("DQBM"), billed(field("JFDL")).alias("energy"))
    empty = spark.createDataFrame([], changes.schema)
    points = metering_points(spark, table_dir).select(F.col(METERING_POINT_KEY).alias("id"), F.lit(-1).alias("offset"),
                                                      F.lit(True).alias("kept"), "DQBM", billed("JFDL").alias("energy"))
    points = empty.unionByName(points, allowMissingColumns=True)
    totals = VersionedSnapshots(spark, replay.sink("totals"), lambda: region_totals(points))
    folder = replay.sink("changes")

    def add(batch: DataFrame, batch_id: int) -> None:
        last_by_partition(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        stored = spark.read.schema(StructType([*changes.schema, StructField("batch_id", LongType())])).parquet(folder)
        new = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        earlier = points.unionByName(stored.where(F.col("batch_id") < batch_id).drop("batch_id"))
        before = earlier.join(new.select("id").distinct(), "id", "left_semi")
        moved = totals.version(batch_id - 1).unionByName(region_totals(before, -1)).unionByName(region_totals(before.unionByName(new)))
        totals.write(moved.groupBy("DQBM").agg(F.sum("points").alias("points"), F.sum("energy").cast("decimal(38,10)").alias("energy")), batch_id)

    replay.run(changes.writeStream.foreachBatch(add))
    return totals.latest().where("points > 0").select("DQBM", "points", F.col("energy").cast("decimal(38,2)").alias("energy"))
