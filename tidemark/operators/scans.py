"""Ordered scans that are split across many tasks.

A prefix computation over a long ordered sequence (a running count, the
greatest value seen so far) would force every row of a group through one task
if written as a single window. Here the order is cut into buckets: each bucket
is scanned by its own task, and a small table of per-bucket totals carries the
prefix of all earlier buckets into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``on`` treating nulls as equal (a null key is one group, as in a
    window partition); the right side's key columns are dropped."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def bucketed_prefix(df: DataFrame, group_cols: Sequence[str], bucket_col: str,
                    order_cols: Sequence[str | Column], value_col: str, out_col: str,
                    how: str = "sum", inclusive: bool = True, frame: str = "range") -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``value_col`` within each
    group in ``(bucket_col, *order_cols)`` order.

    ``inclusive`` includes every row that ties with the current one on the
    order (a range frame); otherwise only rows strictly before it count, which
    needs a single numeric order column. ``frame="rows"`` counts rows up to
    and including the current one instead, taking tied rows one at a time.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    groups = list(group_cols)
    totals = df.groupBy(*groups, bucket_col).agg(agg(value_col).alias("_bucket_total"))
    earlier = Window.partitionBy(*groups).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    carries = totals.select(*groups, bucket_col,
                            agg("_bucket_total").over(earlier).alias("_carry"))
    within = Window.partitionBy(*groups, bucket_col).orderBy(*order_cols)
    if frame == "rows":
        within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif inclusive:
        within = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        within = within.rangeBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_within", agg(value_col).over(within))
    joined = join_null_safe(scanned, carries, [*groups, bucket_col])
    if how == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_within"))
    return joined.withColumn(out_col, total).drop("_carry", "_within")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  out: str = "n") -> DataFrame:
    """Number each row 1, 2, 3, ... within its key in ``order`` (one output per input)."""
    counted = bucketed_prefix(df.withColumn("_one", F.lit(1)).withColumn("_rb", bucket), keys, "_rb",
                              order, "_one", out, frame="rows")
    return counted.withColumn(out, F.col(out).cast("long")).drop("_one", "_rb")


def running_sum(df: DataFrame, keys: Sequence[str], value: str | Column, order: Sequence[str],
                bucket: Column, out: str = "total") -> DataFrame:
    """Cumulative sum of ``value`` within each key in ``order``, one total per row;
    null values add nothing."""
    v = F.col(value) if isinstance(value, str) else value
    summed = bucketed_prefix(df.withColumn("_v", v).withColumn("_rb", bucket), keys, "_rb", order,
                             "_v", out, frame="rows")
    return summed.drop("_v", "_rb")
