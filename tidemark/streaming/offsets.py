"""Jobs that handle each message of a topic once, in whatever order offsets arrive.

A message is known by its topic partition and offset. The offsets handled so
far are kept as ranges that join up as gaps close, so the record grows with
the gaps, not with the messages. It is written per micro-batch as a snapshot
version: a batch repeated after a failure meets the record that it met before,
and its output replaces what the first try had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.scans import running_count
from tidemark.plans.billing import STATUS_90, TS_BUCKET_US, histogram_of, inserted_with_status
from tidemark.sources.billing import MESSAGE_ID, change_log, field, topic_order
from tidemark.sources.topic import write_topic
from tidemark.streaming.replay import Replay
from tidemark.streaming.replicas import VersionedSnapshots

#: Offsets per block; a range ends at its block's border, so that blocks can be merged side by side.
BLOCK_OFFSETS = 1 << 20
BLOCK = ["topic", "partition", "block"]


class SeenOffsets:
    """The offset ranges handled up to each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ranges = VersionedSnapshots(spark, folder, lambda: spark.createDataFrame(
            [], "topic string, partition int, block long, first long, last long"))

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages that no earlier batch has handled, copies counted once."""
        known = self.ranges.version(batch_id - 1).withColumnsRenamed({c: f"_{c}" for c in BLOCK})
        rows = messages.dropDuplicates(MESSAGE_ID).withColumn("block", _block())
        same = [F.col(c) == F.col(f"_{c}") for c in BLOCK]
        return rows.join(known, [*same, F.col("offset").between(F.col("first"), F.col("last"))], "left_anti").drop("block")

    def record(self, messages: DataFrame, batch_id: int) -> None:
        """Add the batch's offsets; ranges that touch become one."""
        new = messages.select("topic", "partition", _block().alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
        ranges = self.ranges.version(batch_id - 1).unionByName(new.distinct())
        order = Window.partitionBy(*BLOCK).orderBy("first", "last")
        reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int")
        islands = ranges.withColumn("apart", apart).withColumn("island", F.sum("apart").over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        self.ranges.write(islands.groupBy(*BLOCK, "island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("island"), batch_id)


def _block() -> F.Column:
    return F.floor(F.col("offset") / BLOCK_OFFSETS).cast("long")


def status_90_to_topic_stream(spark: SparkSession, table_dir: str, run_id: str | None = None, max_files: int | None = None,
                              topic: str = "topic_HSZTDM_90", options: dict[str, str] | None = None) -> DataFrame:
    """Inserted rows with status 90 forwarded to a topic of their own as they arrive.

    Each message is sent once and unchanged, however late it comes; its place
    in the source topic travels in the headers. ``options`` name a broker,
    which may receive a batch again after a failure, or the topic's folder.
    """
    replay = Replay(spark, "status_90_to_topic_stream", run_id)
    seen = SeenOffsets(spark, replay.sink("seen"))
    target = options or {"path": replay.sink("topic")}

    def forward(batch: DataFrame, batch_id: int) -> None:
        kept = inserted_with_status(change_log(seen.unseen(batch, batch_id), dedupe=False), STATUS_90)
        write_topic(kept.select(*(F.col(c).alias(f"source_{c}") for c in MESSAGE_ID), "value"), topic, target, key=None,
                    headers=[f"source_{c}" for c in MESSAGE_ID], batch_id=batch_id)
        seen.record(batch, batch_id)

    replay.run(replay.table_stream(table_dir, "change_messages", max_files).writeStream.foreachBatch(forward))
    if "path" not in target:
        return seen.ranges.latest()
    sent = spark.read.parquet(target["path"])
    place = F.map_from_entries("headers")
    return sent.select(place["source_topic"].cast("string").alias("source_topic"),
                       place["source_partition"].cast("string").cast("int").alias("source_partition"),
                       place["source_offset"].cast("string").cast("long").alias("source_offset"), "topic", "value")


def status_90_running_count_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Inserted rows with status 90, numbered 1, 2, 3, ... as they arrive.

    The count reached is committed with each micro-batch, so a repeated batch
    gives its messages the same numbers.
    """
    replay = Replay(spark, "status_90_running_count_stream", run_id)
    seen = SeenOffsets(spark, replay.sink("seen"))
    reached = VersionedSnapshots(spark, replay.sink("reached"), lambda: spark.createDataFrame([(0,)], "n long"))
    numbered = replay.sink()

    def number(batch: DataFrame, batch_id: int) -> None:
        before = reached.version(batch_id - 1).first()["n"]
        kept = inserted_with_status(change_log(seen.unseen(batch, batch_id), dedupe=False), STATUS_90)
        kept = kept.select(*MESSAGE_ID, "ts", field("GZDBH").alias("gzdbh"))
        counted = running_count(kept, [], [*topic_order(), "topic"], F.floor(F.unix_micros("ts") / TS_BUCKET_US))
        path = f"{numbered}/batch_id={batch_id}"
        counted.select(*MESSAGE_ID, "gzdbh", (F.col("n") + before).alias("n")).write.mode("overwrite").parquet(path)
        reached.write(spark.read.parquet(path).agg((F.count("*") + before).alias("n")), batch_id)
        seen.record(batch, batch_id)

    replay.run(replay.table_stream(table_dir, "change_messages", max_files).writeStream.foreachBatch(number))
    return spark.read.parquet(numbered).select(*MESSAGE_ID, "gzdbh", "n")


def status_histogram_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """The running status histogram over the change topic.

    Each micro-batch adds its new messages to the counts of the one before and
    writes the whole histogram under its batch id; the result is the last one.
    """
    replay = Replay(spark, "status_histogram_stream", run_id)
    seen = SeenOffsets(spark, replay.sink("seen"))
    counts = VersionedSnapshots(spark, replay.sink("counts"), lambda: spark.createDataFrame([], "status string, n long"))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = histogram_of(change_log(seen.unseen(batch, batch_id), dedupe=False))
        counts.write(counts.version(batch_id - 1).unionByName(new).groupBy("status").agg(F.sum("n").alias("n")), batch_id)
        seen.record(batch, batch_id)

    replay.run(replay.table_stream(table_dir, "change_messages", max_files).writeStream.foreachBatch(add))
    return counts.latest()
