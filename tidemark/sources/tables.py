"""Keyed tables: filtered scans, wide-column listings, hash-bucketed writes
and partitioned JDBC reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored table; each row is read once, with its stored types."""
    return spark.read.format(fmt).load(path)


def scan_where(table: DataFrame, equals: dict[str, str], columns: Sequence[str]) -> DataFrame:
    """ANDed equality predicates and a column list. Written as a plain filter
    and projection over the scan, both reach the Parquet reader as pushed
    filters and a pruned read schema; null never matches."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return table.where(cond).select(*columns)


def scan_cells(table: DataFrame, key: str, family: str = "info",
               columns: Sequence[str] | None = None) -> DataFrame:
    """Every non-null value of a wide table as a cell: ``row_key, family, qualifier, value``.
    The key column is listed as a cell too."""
    cols = list(columns or table.columns)
    src = table.select(F.col(key).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in cols])
    cells = src.unpivot(["row_key"], cols, "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")


def bucket_of(key: str, buckets: int) -> F.Column:
    """The bucket Spark's bucketed writer assigns: Murmur3 hash of the key modulo n."""
    return F.pmod(F.hash(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed_table(table: DataFrame, key: str, path: str, name: str, buckets: int = 3) -> DataFrame:
    """Write ``table`` bucketed by the hash of its primary key into ``buckets``
    buckets, sorted by key within each file, as an external table at ``path``.
    Every task writes its own rows, so the writing is not held to ``buckets`` tasks.
    Joins and aggregations on the key over such tables need no shuffle."""
    (table.write.format("parquet").mode("errorifexists")
          .option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return table.sparkSession.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table once, in ``partitions`` parallel ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The last row per key in ``order`` (one aggregation on the key)."""
    last = F.max_by(F.struct(*[F.col(c) for c in rows.columns]), F.col(order))
    return rows.groupBy(key).agg(last.alias("_r")).select("_r.*")
