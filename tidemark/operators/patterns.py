"""Pattern detectors over ordered rows: rule tables, adjacent-step sequences,
unkeyed adjacent pairs and rise timers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scans import bucketed_prefix
from tidemark.operators.sequences import with_next, with_prev


def match_rules(df: DataFrame, rules: dict[str, str], rule_col: str = "rule_id") -> DataFrame:
    """Apply one-step rules written as Spark SQL predicates, all in one scan.

    Each predicate is parsed once into an expression; a row yields one output
    row per rule that is true for it (null counts as not true).
    """
    hits = F.array_compact(F.array(*[F.when(F.expr(pred), F.lit(rid)) for rid, pred in rules.items()]))
    return df.select(F.explode(hits).alias(rule_col), "*")


def match_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], steps: Sequence[str],
                   payload: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Adjacent, overlapping matches of a sequence of conditions per key.

    ``steps`` are Spark SQL predicates, parsed once. A match is a row meeting
    step 1 whose next rows meet the following steps in turn. Returns one row
    per match with a struct ``step_<k>`` of ``payload`` per step; a condition
    that is null does not match.
    """
    n = len(steps)
    row = F.struct(*[F.col(c) for c in payload],
                   *[F.coalesce(F.expr(cond), F.lit(False)).alias(f"_s{k}") for k, cond in enumerate(steps)])
    cur = df.withColumn("_r0", row)
    for k in range(1, n):
        # The next row's (k-1)-th successor is this row's k-th successor.
        cur = with_next(cur, keys, order, [f"_r{k - 1}"], bucket=bucket, out="_nx")
        cur = cur.withColumn(f"_r{k}", F.col(f"_nx._r{k - 1}")).drop("_nx")
    matched = F.lit(True)
    for k in range(n):
        matched = matched & F.coalesce(F.col(f"_r{k}._s{k}"), F.lit(False))
    return cur.where(matched).select(
        *[F.struct(*[F.col(f"_r{k}.{c}").alias(c) for c in payload]).alias(f"step_{k + 1}")
          for k in range(n)])


def adjacent_pairs(df: DataFrame, order: Sequence[str], payload: Sequence[str], bucket: Column,
                   condition) -> DataFrame:
    """Every pair of adjacent rows of the whole, unkeyed sequence in ``order``
    for which ``condition(x, y)`` holds; ``x`` and ``y`` are structs of ``payload``.

    The sequence is scanned per ``bucket`` (non-decreasing in ``order``) with
    the first row of the next non-empty bucket carried back, so no single
    task holds the whole sequence.
    """
    nexted = with_next(df, [], order, payload, bucket=bucket, out="y")
    x = F.struct(*[F.col(c) for c in payload]).alias("x")
    pairs = nexted.select(x, "y").where(F.col("y").isNotNull())
    return pairs.where(condition(F.col("x"), F.col("y")))


def rising_alerts(df: DataFrame, key: str, ts: str, value: str, duration: int,
                  bucket: Column) -> DataFrame:
    """Alerts of a rise timer per key, over rows sorted by (ts, value).

    A rise over the previous row arms a deadline ``ts + duration`` unless one
    is armed; a fall disarms; an equal value changes nothing. A deadline
    fires (and disarms) when a row at or after it comes, or at the end of input.

    Falls cut each key's rows into segments. Within a segment every armed
    deadline fires except perhaps the last, which fires only when the row
    that ends the segment (the next fall) is at or after it, or when no fall
    follows. The deadlines of a segment chain greedily through its sorted
    rise times: the next deadline is armed by the first rise at or after the
    previous deadline.
    """
    rows = df.select(key, ts, value).where(F.col(value).isNotNull()).dropDuplicates()
    rows = with_prev(rows, [key], [ts, value], [value], bucket=bucket)
    prev = F.col(f"_prev.{value}")
    rows = (rows.withColumn("_rise", F.coalesce(F.col(value) > prev, F.lit(False)))
                .withColumn("_fall", F.coalesce(F.col(value) < prev, F.lit(False)).cast("int"))
                .withColumn("_b", bucket))
    rows = bucketed_prefix(rows, [key], "_b", [ts, value], "_fall", "_seg")
    segs = rows.groupBy(key, "_seg").agg(
        F.array_sort(F.collect_list(F.when(F.col("_rise"), F.col(ts)))).alias("_rises"),
        F.min(ts).alias("_start"))
    following = segs.select(key, (F.col("_seg") - 1).alias("_seg"), F.col("_start").alias("_end_ts"))
    segs = segs.join(following, [key, "_seg"], "left")
    chain = F.aggregate(
        "_rises", F.array().cast("array<long>"),
        lambda acc, r: F.when((F.size(acc) == 0) | (r >= F.element_at(acc, -1)),
                              F.array_append(acc, r + F.lit(duration))).otherwise(acc))
    segs = segs.withColumn("_dl", chain)
    last = F.element_at("_dl", -1)
    fires_last = F.col("_end_ts").isNull() | (F.col("_end_ts") >= last)
    fired = F.when(F.size("_dl") == 0, F.array().cast("array<long>")).when(
        fires_last, F.col("_dl")).otherwise(F.slice("_dl", 1, F.size("_dl") - 1))
    return segs.select(key, F.explode(fired).alias("alert_ts"))
