"""Row-to-next-row access within a key, split into time buckets.

``lead`` over a window partitioned by the key alone would send every row of a
heavy key through one task. :func:`with_next` scans each (key, bucket) on its
own and patches the last row of every bucket with the first row of the key's
next non-empty bucket, taken from a small per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scans import join_null_safe


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
              bucket: Column | None = None, out: str = "_next") -> DataFrame:
    """Add ``out``: a struct of ``payload`` columns of the next row of the same
    key in ``order`` (ascending, nulls first), or null for the key's last row.

    ``bucket`` must be non-decreasing in ``order`` (for example the event time
    truncated to an hour). Without it the whole key is scanned in one window.
    """
    keys, order, payload = list(keys), list(order), list(payload)
    nxt = F.struct(*[F.col(c) for c in payload])
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return df.withColumn(out, F.lead(nxt).over(w))
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    scanned = df.withColumn(out, F.lead(nxt).over(w))
    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    firsts = df.groupBy(*keys, "_bucket").agg(F.min(edge).alias("_first"))
    # One row per key and bucket: the carry table grows with the time span, not the rows.
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    following = firsts.select(*keys, "_bucket", F.lead("_first").over(wb).alias("_nb"))
    joined = join_null_safe(scanned, following, [*keys, "_bucket"])
    patched = F.when(F.col("_nb").isNotNull(),
                     F.struct(*[F.col(f"_nb._p{i}").alias(c) for i, c in enumerate(payload)]))
    return joined.withColumn(out, F.coalesce(F.col(out), patched)).drop("_nb", "_bucket")


def with_prev(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str],
              bucket: Column | None = None, out: str = "_prev") -> DataFrame:
    """Add ``out``: a struct of ``payload`` columns of the previous row of the
    same key in ``order`` (ascending, nulls first), or null for the first row.
    Bucketed like :func:`with_next`."""
    keys, order, payload = list(keys), list(order), list(payload)
    prv = F.struct(*[F.col(c) for c in payload])
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        return df.withColumn(out, F.lag(prv).over(w))
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    scanned = df.withColumn(out, F.lag(prv).over(w))
    edge = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    lasts = df.groupBy(*keys, "_bucket").agg(F.max(edge).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    preceding = lasts.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_pb"))
    joined = join_null_safe(scanned, preceding, [*keys, "_bucket"])
    patched = F.when(F.col("_pb").isNotNull(),
                     F.struct(*[F.col(f"_pb._p{i}").alias(c) for i, c in enumerate(payload)]))
    return joined.withColumn(out, F.coalesce(F.col(out), patched)).drop("_pb", "_bucket")


def next_step_outcomes(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str,
                       is_start: Column, is_end: Column, within, payload: Sequence[str] = (),
                       success: str = "success", timeout: str = "TimeOut",
                       bucket: Column | None = None) -> DataFrame:
    """Strict two-step sequence per key: a start row followed directly by an end row.

    For each start row: ``success`` when the key's very next row meets
    ``is_end`` and ``next.ts - start.ts < within``; ``timeout`` when no row
    follows within ``within``; nothing when another row comes first.
    ``within`` is in the units of ``ts``. Returns the start rows with
    ``outcome`` and the ``_next`` struct (``ts``, ``_end`` flag and ``payload``).
    """
    flagged = df.withColumn("_start", is_start).withColumn("_end", is_end)
    cols = [ts, "_end", *[c for c in payload if c != ts]]
    nexted = with_next(flagged, keys, order, cols, bucket=bucket)
    gap = F.col(f"_next.{ts}") - F.col(ts)
    in_time = F.col("_next").isNotNull() & F.coalesce(gap < F.lit(within), F.lit(False))
    outcome = (F.when(in_time & F.col("_next._end"), F.lit(success))
                .when(~in_time, F.lit(timeout)))
    return (nexted.where("_start").withColumn("outcome", outcome)
                  .where(F.col("outcome").isNotNull()).drop("_start", "_end"))
