"""Message topics: reading and publishing keyed messages.

With a broker (``kafka.bootstrap.servers`` in ``options``) the Kafka source
and sink are used; otherwise a topic is a folder of Parquet files in the
same column shape (topic, partition, offset, timestamp, key, value), which
is how the change topic is stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.sinks import write_results


def read_topic(spark: SparkSession, topic: str, options: dict[str, str] | None = None,
               start: str = "earliest", stream: bool = False) -> DataFrame:
    """Messages of ``topic`` as (topic, partition, offset, ts, key, value) text,
    from the earliest or the latest offset. Partition and offset are kept so
    that order-sensitive jobs can order each key's messages."""
    options = dict(options or {})
    if "kafka.bootstrap.servers" in options:
        reader = spark.readStream if stream else spark.read
        raw = (reader.format("kafka").options(**options).option("subscribe", topic)
                     .option("startingOffsets", start).load())
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    path = options["path"]
    if stream:
        schema = spark.read.parquet(path).schema
        return spark.readStream.schema(schema).parquet(path).where(F.col("topic") == topic)
    return spark.read.parquet(path).where(F.col("topic") == topic)


def json_to_rows(messages: DataFrame, schema: StructType, value: str = "value") -> DataFrame:
    """Bind JSON messages to a fixed record: extra fields are ignored, missing
    ones are null, and a message that does not parse gives a null record."""
    return messages.withColumn("record", F.from_json(F.col(value), schema))


def write_topic(messages: DataFrame, topic: str, options: dict[str, str] | None = None,
                key: str | None = "key", headers: list[str] | None = None, batch_id: int | None = None) -> DataFrame | None:
    """Publish each row as a JSON string (``value``), keyed when ``key`` is given.

    Rows that already carry ``value`` are sent as they are; others are
    serialised whole. A ``partition`` column, when present, picks the
    partition, so one key's messages stay in order. The columns named by
    ``headers`` travel as message headers. A stream gives each micro-batch's
    ``batch_id``: in a topic's folder, a repeated batch replaces its first try.
    """
    options = dict(options or {})
    if "value" not in messages.columns:
        messages = messages.withColumn("value", F.to_json(F.struct(*[F.col(c) for c in messages.columns])))
    cols = [F.lit(topic).alias("topic"), F.col("value")]
    if key and key in messages.columns:
        cols.append(F.col(key).cast("string").alias("key"))
    if "partition" in messages.columns:
        cols.append(F.col("partition"))
    if headers:
        cols.append(F.array(*(F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in headers)).alias("headers"))
    shaped = messages.select(*cols)
    if "kafka.bootstrap.servers" in options:
        shaped.write.format("kafka").options(**options).option("includeHeaders", bool(headers)).save()
        return None
    ordered = shaped.repartition("partition") if "partition" in shaped.columns else shaped
    if batch_id is not None:
        return write_results(ordered, f"{options['path']}/batch_id={batch_id}", mode="overwrite")
    return write_results(ordered, options["path"], mode="append")
