"""Late data in a replay of an arrival-ordered feed.

A row's watermark is the greatest event time among rows that arrived strictly
before it (of any key), minus the allowed delay. This is an unkeyed running
maximum in arrival order, computed per arrival-time bucket with a carry from
earlier buckets so that no single task scans the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import tumbling_end
from tidemark.functions.durations import to_ms
from tidemark.operators.scans import bucketed_prefix

ARRIVAL_BUCKET_US = 60_000_000  # one-minute arrival buckets for the watermark scan


def with_replay_watermark(df: DataFrame, ts_ms: str, arrival: str, delay: str | int,
                          out: str = "wm") -> DataFrame:
    """Add ``out``: the watermark in epoch ms each row met on arrival (null when
    nothing arrived before it, i.e. minus infinity)."""
    arrived = df.withColumn("_arr_us", F.unix_micros(arrival)).withColumn(
        "_arr_b", F.floor(F.col("_arr_us") / F.lit(ARRIVAL_BUCKET_US)))
    scanned = bucketed_prefix(arrived, [], "_arr_b", ["_arr_us"], ts_ms, "_seen", how="max",
                              inclusive=False)
    return scanned.withColumn(out, F.col("_seen") - F.lit(to_ms(delay))).drop(
        "_arr_us", "_arr_b", "_seen")


def split_late(df: DataFrame, ts_ms: str, arrival: str, delay: str | int = "2 seconds") -> DataFrame:
    """Mark rows whose event time is behind the watermark they met: ``is_late``."""
    w = with_replay_watermark(df, ts_ms, arrival, delay)
    return w.withColumn("is_late", F.coalesce(F.col(ts_ms) < F.col("wm"), F.lit(False)))


def late_for_window(df: DataFrame, ts_ms: str, arrival: str, size: str | int = "2 seconds",
                    delay: str | int = "2 seconds") -> DataFrame:
    """Rows whose tumbling window had already closed when they arrived."""
    w = with_replay_watermark(df, ts_ms, arrival, delay).withColumn(
        "window_end", tumbling_end(ts_ms, to_ms(size)))
    return w.where(F.col("window_end") - 1 <= F.col("wm"))


def classify_lateness(df: DataFrame, ts_ms: str, arrival: str, size: str | int,
                      delay: str | int, lateness: str | int) -> DataFrame:
    """Tag each row ``on_time``, ``late`` (its window closed but within the
    allowed lateness) or ``dropped``, with its ``window_end``."""
    size_ms, late_ms = to_ms(size), to_ms(lateness)
    w = with_replay_watermark(df, ts_ms, arrival, delay).withColumn(
        "window_end", tumbling_end(ts_ms, size_ms))
    m = F.col("window_end") - 1
    status = (F.when(F.col("wm").isNull() | (F.col("wm") < m), F.lit("on_time"))
               .when(F.col("wm") < m + F.lit(late_ms), F.lit("late"))
               .otherwise(F.lit("dropped")))
    return w.withColumn("status", status)


def counts_with_lateness(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Window counts as emitted by a window with allowed lateness.

    Per key and window, with ``c`` on-time rows and ``L`` counted late rows:
    ``first`` with n = c when c > 0, then one ``update`` per late row with n
    rising by one; with no on-time row the first late row gives ``first``.
    """
    per = classified.groupBy(*keys, "window_end").agg(
        F.count(F.when(F.col("status") == "on_time", 1)).alias("_c"),
        F.count(F.when(F.col("status") == "late", 1)).alias("_l"))
    per = per.where((F.col("_c") + F.col("_l")) > 0)
    first_n = F.when(F.col("_c") > 0, F.col("_c")).otherwise(F.lit(1))
    ns = F.sequence(first_n, F.col("_c") + F.col("_l"))
    out = per.select(*keys, "window_end", first_n.alias("_first"), F.explode(ns).alias("n"))
    kind = F.when(F.col("n") == F.col("_first"), F.lit("first")).otherwise(F.lit("update"))
    return out.select(*keys, "window_end", F.col("n").cast("long").alias("n"), kind.alias("kind"))


def running_extremes_by_tick(df: DataFrame, keys: Sequence[str], ts_ms: str, value: str,
                             size: str | int, tick: str | int = "1 second") -> DataFrame:
    """Extremes so far at every tick of event time holding a row, then at the window end.

    A row's tick is the next whole tick after it; rows with a null value
    still hold their tick, but the extremes ignore nulls (and are null when
    no value came before the tick). Rows are aggregated per tick first, so
    the running minimum and maximum scan at most ``size / tick`` rows per
    key and window.
    """
    size_ms, tick_ms = to_ms(size), to_ms(tick)
    rows = df.withColumn(
        "window_end", tumbling_end(ts_ms, size_ms)).withColumn(
        "tick", (F.floor(F.col(ts_ms) / F.lit(tick_ms)) + 1) * F.lit(tick_ms))
    per_tick = rows.groupBy(*keys, "window_end", "tick").agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    ends = per_tick.select(*keys, "window_end").distinct().select(
        *keys, "window_end", F.col("window_end").alias("tick"),
        F.lit(None).cast("double").alias("_lo"), F.lit(None).cast("double").alias("_hi"))
    ticks = per_tick.unionByName(ends).groupBy(*keys, "window_end", "tick").agg(
        F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    w = Window.partitionBy(*keys, "window_end").orderBy("tick").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return ticks.select(*keys, "window_end", F.col("tick").cast("long").alias("tick"),
                        F.min("_lo").over(w).alias("lo"), F.max("_hi").over(w).alias("hi"))


def keyed_history(df: DataFrame, keys: Sequence[str], items: Sequence[Column | str]) -> DataFrame:
    """Every row of each key as one list sorted by ``items`` (nulls first): ``n, readings``.

    The list is the requested output, so each key's rows meet in one task;
    the rows are projected to ``items`` before the shuffle.
    """
    entry = F.struct(*[F.col(c) if isinstance(c, str) else c for c in items])
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("readings")).select(
        *keys, F.size("readings").cast("long").alias("n"), "readings")
