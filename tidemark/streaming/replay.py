"""Run a streaming job over a table folder to completion.

Streams are read from the folder with the table's own schema. For a bounded
replay, an end-of-input marker (one row far in the future of event time that
passes the job's filters) is delivered after all data: it moves the watermark
past every real window and timer, so that all of them close, and its own
window never closes, so it never reaches the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidemark.session import job_folder

END_OF_INPUT_TS_S = 4_102_444_800  # 2100-01-01 00:00:00 UTC, in epoch seconds


def arrival_time(stream: DataFrame, column: str | None = None, out: str = "arrival") -> DataFrame:
    """Time for feeds that carry no event time: the source's arrival timestamp
    when it has one, else the time the row is processed."""
    return stream.withColumn(out, F.col(column) if column else F.current_timestamp())


def sql_over_stream(stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register a (streaming or batch) DataFrame as a view and run a SQL query
    over it; the result streams when the input does."""
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query)


def in_order_time(stream: DataFrame, ts: str) -> DataFrame:
    """Event time for a feed declared ascending: the watermark trails the
    greatest time seen by one millisecond, so a row at that same time is not late."""
    return stream.withWatermark(ts, "1 millisecond")


def bounded_delay_time(stream: DataFrame, ts: str, delay: str) -> DataFrame:
    """Event time tolerating disorder up to ``delay`` behind the greatest time seen."""
    return stream.withWatermark(ts, delay)


class Replay:
    """Folders of one run of one streaming job: checkpoint, marker and sinks."""

    def __init__(self, spark: SparkSession, name: str, run_id: str | None = None):
        self.spark = spark
        self._marker = None
        self._close = False
        self.root = job_folder(spark, name, run_id)
        self.checkpoint = f"{self.root}/checkpoint"

    def sink(self, name: str = "result") -> str:
        return f"{self.root}/{name}"

    def table_stream(self, table_dir: str, table: str, max_files: int | None = None) -> DataFrame:
        """The table read as a file stream, with its stored schema.

        The table is ``<table>.parquet`` in the folder, one file or a folder
        of files, and new data arrives as further ones named
        ``<table>.part-<n>.parquet`` beside it.
        """
        path = f"{table_dir.rstrip('/')}/{table}{{.parquet,.part-*.parquet}}"
        reader = self.spark.readStream.schema(self.spark.read.parquet(path).schema).format("parquet")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(path)

    def folder_stream(self, folder: str, like: DataFrame, max_files: int | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(like.schema).format("parquet")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(folder)

    def with_end_marker(self, stream: DataFrame, marker: dict, close: bool = True) -> DataFrame:
        """``stream`` joined by an end-of-input source, empty at first.

        With ``close``, :meth:`run` places the one-row marker (the given
        values, others null) in that source after all data has been
        processed, and processes it in a further micro-batch. Without it the
        source stays empty, and a later run of the same job can add data and
        then close.
        """
        folder = f"{self.root}/end_marker"
        row = {f.name: marker.get(f.name) for f in stream.schema}
        self._marker = (self.spark.createDataFrame([row], stream.schema).coalesce(1), folder)
        self._close = close
        self._marker[0].limit(0).write.mode("ignore").parquet(folder)
        return stream.unionByName(self.folder_stream(folder, stream))

    def run(self, writer: DataStreamWriter, timeout_s: int | None = None) -> None:
        """Start with the run's checkpoint, process everything available, stop;
        then, when closing, deliver the end-of-input marker the same way.
        State is partitioned by ``spark.sql.shuffle.partitions`` as set when the
        checkpoint is created. Without ``timeout_s`` a run takes as long as it needs."""
        self._run_once(writer, timeout_s)
        marker = self._marker
        if marker is not None and self._close:
            frame, folder = marker
            if self.spark.read.parquet(folder).limit(1).count() == 0:
                frame.write.mode("append").parquet(folder)
                self._run_once(writer, timeout_s)

    def _run_once(self, writer: DataStreamWriter, timeout_s: int | None) -> None:
        query = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            query.stop()
            raise TimeoutError(f"streaming run did not finish within {timeout_s} s")
        if query.exception() is not None:
            raise query.exception()
