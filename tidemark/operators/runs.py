"""Runs of consecutive rows per key (gaps and islands) and the alerts they raise.

A run is numbered by a running count of the rows that open a run, and a row's
position in its run is its running member count minus the count at the run's
start. Both are running sums computed per (key, time bucket) with carries
(see :mod:`tidemark.operators.scans`), so a key with very many rows is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.durations import to_ms
from tidemark.operators.scans import bucketed_prefix, join_null_safe
from tidemark.operators.sequences import with_prev

ALERT_COLUMNS = ["start_ts", "end_ts", "length"]


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], opens: Column,
                member: Column, ts: str, bucket: Column) -> DataFrame:
    """Add ``run_id``, ``position`` (1-based among members, null for non-members)
    and ``run_start`` (``ts`` of the run's first member).

    ``opens`` marks rows that begin a new run; ``member`` rows count in runs.
    """
    keys = list(keys)
    rows = (df.withColumn("_open", opens.cast("int"))
              .withColumn("_m", member.cast("int"))
              .withColumn("_b", bucket))
    rows = bucketed_prefix(rows, keys, "_b", order, "_open", "run_id", frame="rows")
    rows = bucketed_prefix(rows, keys, "_b", order, "_m", "_cnt", frame="rows")
    per_run = rows.groupBy(*keys, "run_id").agg(
        F.min(F.col("_cnt") - F.col("_m")).alias("_base"),
        F.min(F.when(F.col("_m") == 1, F.col(ts))).alias("run_start"))
    out = join_null_safe(rows, per_run, [*keys, "run_id"])
    return out.withColumn("position", F.when(F.col("_m") == 1, F.col("_cnt") - F.col("_base")).cast("int")
                          ).drop("_open", "_m", "_b", "_cnt", "_base")


def row_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, member: Column,
             bucket: Column, min_len: int = 3) -> DataFrame:
    """Alerts on adjacent member rows: a non-member row ends a run, gaps in time do not.
    Every member at position ``>= min_len`` emits ``start_ts, end_ts, length``."""
    runs = number_runs(df, keys, order, ~member, member, ts, bucket)
    return runs.where(F.col("position") >= min_len).select(
        *keys, F.col("run_start").alias("start_ts"), F.col(ts).alias("end_ts"),
        F.col("position").alias("length"))


def step_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, step: str | int,
              bucket: Column, min_len: Column | int = 3) -> DataFrame:
    """Alerts on runs whose rows follow each other exactly ``step`` apart in ``ts``
    (a duration, compared on the time line, so clock changes do not matter);
    any other difference (a gap or a repeated time) starts a new run."""
    prev = with_prev(df, keys, order, [ts], bucket=bucket)
    gap = F.unix_micros(ts) - F.unix_micros(F.col(f"_prev.{ts}"))
    opens = F.col("_prev").isNull() | (gap != F.lit(to_ms(step) * 1000))
    runs = number_runs(prev.withColumn("_opens", opens).drop("_prev"), keys, order,
                       F.col("_opens"), F.lit(True), ts, bucket).drop("_opens")
    threshold = min_len if isinstance(min_len, Column) else F.lit(min_len)
    return runs.where(F.col("position") >= threshold).select(
        *keys, F.col("run_start").alias("start_ts"), F.col(ts).alias("end_ts"),
        F.col("position").alias("length"))


def all_sub_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, member: Column,
                 bucket: Column, min_len: int = 3) -> DataFrame:
    """Every contiguous stretch of at least ``min_len`` adjacent member rows,
    including stretches inside longer runs: a run of L rows yields
    (L - min_len + 1)(L - min_len + 2)/2 rows. The output is quadratic in the
    run length by definition; each run's member times are gathered once."""
    runs = number_runs(df, keys, order, ~member, member, ts, bucket).where(F.col("position").isNotNull())
    per_run = runs.groupBy(*keys, "run_id").agg(
        F.array_sort(F.collect_list(F.struct("position", F.col(ts).alias("t")))).alias("_m"))
    ends = per_run.select(*keys, "_m", F.explode(F.sequence(F.lit(min_len), F.size("_m"))).alias("_j")
                          ).where(F.size("_m") >= min_len)
    pairs = ends.select(*keys, "_m", "_j",
                        F.explode(F.sequence(F.lit(1), F.col("_j") - F.lit(min_len - 1))).alias("_i"))
    return pairs.select(*keys, F.element_at("_m", F.col("_i"))["t"].alias("start_ts"),
                        F.element_at("_m", F.col("_j"))["t"].alias("end_ts"),
                        (F.col("_j") - F.col("_i") + 1).cast("int").alias("length"))
