"""Distinct visitors per tumbling window: exact, hashed bitmap, HyperLogLog,
and the running count after every visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import multiplicative_hash, tumbling_end
from tidemark.functions.durations import to_ms
from tidemark.operators.scans import bucketed_prefix

BITMAP_HASH_SEED = 61  # multiplier of the visitor bitmap's string hash
BITMAP_BITS = 29  # the bitmap holds 2**29 bits


def _windowed(views: DataFrame, ts_ms: str | Column, size: str | int) -> DataFrame:
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return views.withColumn("window_end", tumbling_end(t, to_ms(size)))


def unique_visitors(views: DataFrame, ts_ms: str | Column, user: str = "user_id",
                    size: str | int = "10 minutes", method: str = "exact",
                    rsd: float = 0.01) -> DataFrame:
    """Distinct ``user`` values per tumbling window: ``window_end, uv``.

    * ``exact``: count of distinct users (Spark plans it as a two-stage
      distinct, so no window's users meet in one task before deduplication).
    * ``bitmap``: distinct bits set by a 29-bit multiplicative string hash of
      the user id, as a visitor bitmap stores it; collisions undercount.
    * ``hll``: HyperLogLog++ with relative standard deviation ``rsd``; memory
      per window is fixed by ``rsd`` and does not grow with the users.
    """
    w = _windowed(views, ts_ms, size)
    if method == "exact":
        agg = F.count_distinct(user)
    elif method == "bitmap":
        bit = multiplicative_hash(F.col(user).cast("string"), BITMAP_HASH_SEED, BITMAP_BITS)
        agg = F.count_distinct(bit)
    elif method == "hll":
        agg = F.approx_count_distinct(user, rsd)
    else:
        raise ValueError(f"unknown method {method!r}")
    return w.groupBy("window_end").agg(agg.cast("long").alias("uv"))


def running_visitors(views: DataFrame, ts_ms: str | Column, order: list[str],
                     user: str = "user_id", size: str | int = "10 minutes",
                     bucket_ms: int = 1000) -> DataFrame:
    """After every view, the distinct users of its window so far, in ``order``.

    Each user's first view in the window is found by aggregation; a view's
    count is the number of first views at or before it. That prefix count is
    computed per (window, time bucket) with a carry from earlier buckets, so
    no task has to hold a whole window, and a heavy user is reduced by the
    aggregation before any shuffle on the user.
    """
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    w = _windowed(views.withColumn("_t", t), "_t", size).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
    key = F.struct(F.col("_t"), *[F.col(c) for c in order])
    first = (w.groupBy("window_end", F.col(user).alias("_u"))
              .agg(F.min(key).alias("_k"))
              .select("window_end", "_k.*", F.lit(1).alias("_new"), F.lit(False).alias("_view")))
    first = first.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
    seen = w.select("window_end", "_t", *order, "_bucket",
                    F.lit(0).alias("_new"), F.lit(True).alias("_view"))
    both = first.unionByName(seen)
    counted = bucketed_prefix(both, ["window_end"], "_bucket", order, "_new", "uv")
    return counted.where("_view").drop("_t", "_bucket", "_new", "_view").withColumn(
        "uv", F.col("uv").cast("long"))
