"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back."""
    path = job_folder(frame.sparkSession, name)
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each write inside as soon as it ends, not some time later."""
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, True)
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stored_alone(frame: DataFrame, name: str) -> DataFrame:
    """As :func:`stored`, but smaller and without the shuffle files of the write."""
    with shuffles_dropped(frame.sparkSession):
        return stored(frame, name, "zstd")


@contextmanager
def stored_for_now(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`stored_alone`, for use inside the block; the table is deleted after it."""
    spark = frame.sparkSession
    path = job_folder(spark, name)
    with shuffles_dropped(spark):
        frame.write.parquet(path, compression="zstd")
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
