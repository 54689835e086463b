"""Windowed aggregates over event time.

Windows are epoch-aligned and half-open, ``[end - size, end)``; a window is
identified by its end in epoch milliseconds, and empty windows produce no row.

Sliding windows are computed by panes: rows are first aggregated per key and
pane (the greatest common divisor of size and slide), and only those partial
results are expanded into the windows they belong to. Catalyst would
otherwise expand every input row ``size / slide`` times before the shuffle.
Sums are taken in decimal so that the result does not depend on the order in
which partial sums meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import floor_to, pane_window_ends, tumbling_end
from tidemark.functions.durations import to_ms

SUM_TYPE = "decimal(38,10)"


def _ms(df: DataFrame, ts_ms: str | Column) -> Column:
    return F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms


def tumbling_count(df: DataFrame, ts_ms: str | Column, keys: Sequence[str],
                   size: str | int = "5 seconds", name: str = "n") -> DataFrame:
    """Rows per key in tumbling windows: ``window_end, *keys, n``."""
    size_ms = to_ms(size)
    return (df.groupBy(tumbling_end(_ms(df, ts_ms), size_ms).alias("window_end"), *keys)
              .agg(F.count(F.lit(1)).alias(name)))


def tumbling_stats(df: DataFrame, ts_ms: str | Column, keys: Sequence[str], value: str,
                   size: str | int = "2 seconds") -> DataFrame:
    """Per key and tumbling window: row count, value count, decimal sum, min, max
    of the non-null values, and the least ``ts_ms``."""
    size_ms = to_ms(size)
    t = _ms(df, ts_ms)
    return (df.groupBy(tumbling_end(t, size_ms).alias("window_end"), *keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count(value).alias("n_values"),
                   F.sum(F.col(value).cast(SUM_TYPE)).alias("total"),
                   F.max(value).alias("hi"),
                   F.min(value).alias("lo"),
                   F.min(t).alias("min_ts")))


def tumbling_min_max(df: DataFrame, ts_ms: str | Column, keys: Sequence[str], value: str,
                     size: str | int = "2 seconds") -> DataFrame:
    """True extremes per key and tumbling window: ``window_end, *keys, hi, lo``."""
    return tumbling_stats(df, ts_ms, keys, value, size).select("window_end", *keys, "hi", "lo")


def tumbling_avg(df: DataFrame, ts_ms: str | Column, keys: Sequence[str], value: str,
                 size: str | int = "2 seconds") -> DataFrame:
    """Mean of the non-null values per key and tumbling window."""
    s = tumbling_stats(df, ts_ms, keys, value, size)
    return s.select("window_end", *keys, mean_of("total", "n_values").alias("avg"))


def mean_of(total: str, count: str) -> Column:
    """Decimal total divided by a count, as a double (null when the count is 0)."""
    return F.col(total).cast("double") / F.col(count)


def sliding_aggregate(df: DataFrame, ts_ms: str | Column, keys: Sequence[str],
                      size: str | int, slide: str | int,
                      partials: dict[str, Column], merges: dict[str, Column]) -> DataFrame:
    """Aggregate per key and sliding window, through panes.

    ``partials`` aggregates rows of one pane; ``merges`` combines the pane
    results of one window (they refer to the partial names). Both must form a
    decomposable aggregate: count then sum, sum then sum, min then min, ...
    """
    return merge_panes(pane_aggregate(df, ts_ms, keys, size, slide, partials), keys, size, slide, merges)


def pane_aggregate(df: DataFrame, ts_ms: str | Column, keys: Sequence[str], size: str | int, slide: str | int,
                   partials: dict[str, Column]) -> DataFrame:
    """Aggregate per key and pane, with the pane's start as ``_pane``."""
    pane_ms = gcd(to_ms(size), to_ms(slide))
    return (df.groupBy(floor_to(_ms(df, ts_ms), pane_ms).alias("_pane"), *keys)
              .agg(*[c.alias(n) for n, c in partials.items()]))


def merge_panes(panes: DataFrame, keys: Sequence[str], size: str | int, slide: str | int,
                merges: dict[str, Column]) -> DataFrame:
    """Combine pane results into those of the sliding windows: ``window_end, *keys, ...``."""
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    ends = pane_window_ends("_pane", gcd(size_ms, slide_ms), size_ms, slide_ms)
    return (panes.withColumn("window_end", F.explode(ends)).groupBy("window_end", *keys)
                 .agg(*[c.alias(n) for n, c in merges.items()]))


def sliding_count(df: DataFrame, ts_ms: str | Column, keys: Sequence[str],
                  size: str | int = "10 seconds", slide: str | int = "2 seconds",
                  name: str = "n") -> DataFrame:
    """Rows per key in sliding windows: ``window_end, *keys, n``."""
    return sliding_aggregate(df, ts_ms, keys, size, slide,
                             {name: F.count(F.lit(1))}, {name: F.sum(name)})


def sliding_sum(df: DataFrame, ts_ms: str | Column, keys: Sequence[str], value: str,
                size: str | int = "5 seconds", slide: str | int = "2 seconds",
                name: str = "total") -> DataFrame:
    """Sum of the non-null values per key and sliding window (null when none)."""
    out = sliding_aggregate(df, ts_ms, keys, size, slide,
                            {name: F.sum(F.col(value).cast(SUM_TYPE))}, {name: F.sum(name)})
    return out.withColumn(name, F.col(name).cast("double"))


def sliding_total_first(df: DataFrame, ts_ms: str | Column, label: str,
                        order: Sequence[str], size: str | int = "10 seconds",
                        slide: str | int = "2 seconds") -> DataFrame:
    """Unkeyed count per sliding window, labelled with the ``label`` of the
    window's first row in ``order``: ``window_end, first_<label>, n``."""
    first = F.struct(*[F.col(c) for c in order], F.col(label).alias("_label"))
    out = sliding_aggregate(df, ts_ms, [], size, slide,
                            {"n": F.count(F.lit(1)), "_first": F.min(first)},
                            {"n": F.sum("n"), "_first": F.min("_first")})
    return out.select("window_end", F.col("_first._label").alias(f"first_{label}"), "n")
