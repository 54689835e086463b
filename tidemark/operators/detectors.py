"""Per-key detectors: click blacklists and orders left unpaid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                      rank_col: str = "_pos") -> DataFrame:
    """Rows at positions 1..n of each group in ``order``, numbered in ``rank_col``.

    Planned as a window group limit: each task keeps only its first ``n`` rows
    per group before the shuffle, so a group holding a large share of all
    rows never reaches a single task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def click_blacklist(clicks: DataFrame, keys: Sequence[str], ts: str, limit: int = 3,
                    day: Column | None = None) -> DataFrame:
    """Per key (and day, when ``day`` is given): clicks 1 .. limit-1 pass, click
    ``limit`` is withheld and raises the one warning, later clicks are dropped.

    Returns one row per group: ``clicks, passed, warned, dropped, warn_ts``,
    where ``warn_ts`` is the ``limit``-th smallest ``ts`` (ties counted).
    """
    group = list(keys) + (["day"] if day is not None else [])
    rows = clicks.withColumn("day", day) if day is not None else clicks
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("clicks"))
    earliest = first_n_per_group(rows.select(*group, ts), group, [F.col(ts)], limit)
    warn = (earliest.where(F.col("_pos") == limit)
                    .select(*group, F.col(ts).alias("warn_ts")))
    out = counts.join(warn, group, "left")
    return out.select(
        *group, "clicks",
        F.least(F.col("clicks"), F.lit(limit - 1)).cast("long").alias("passed"),
        (F.col("clicks") >= limit).alias("warned"),
        F.greatest(F.col("clicks") - F.lit(limit), F.lit(0)).cast("long").alias("dropped"),
        F.col("warn_ts").cast("long").alias("warn_ts"))


def passing_clicks(clicks: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   limit: int = 3, day: Column | None = None) -> DataFrame:
    """The clicks a blacklist lets through: the first ``limit - 1`` of each group."""
    group = list(keys) + (["day"] if day is not None else [])
    rows = clicks.withColumn("day", day) if day is not None else clicks
    return first_n_per_group(rows, group, order, limit - 1).drop("_pos")


def unpaid_orders(events: DataFrame, key: str, action: str, ts: str, start: str = "create",
                  timeout: int = 5) -> DataFrame:
    """Keys whose first ``start`` event is not followed by any other event within
    ``timeout`` (units of ``ts``); an event before the start counts as well.

    One aggregation per key: the earliest start and the earliest other event.
    """
    per_key = events.groupBy(key).agg(
        F.min(F.when(F.col(action) == start, F.col(ts))).alias("_start"),
        F.min(F.when(F.col(action) != start, F.col(ts))).alias("_other"))
    deadline = F.col("_start") + F.lit(timeout)
    unpaid = F.col("_start").isNotNull() & (F.col("_other").isNull() | (F.col("_other") > deadline))
    return per_key.where(unpaid).select(key, deadline.cast("long").alias("deadline"))
