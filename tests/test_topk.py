"""Rankings per sliding window against a plain count of every window."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.operators.topk import contenders, dealt, hot_items, window_counts
from tidemark.operators.windows import merge_panes, pane_aggregate


@pytest.mark.parametrize("size,slide,n", [(60, 5, 3), (60, 1, 2), (10, 4, 3), (10, 8, 1), (6, 6, 3)])
def test_hot_items_equals_counting_every_window(spark, size, slide, n):
    pick = random.Random(size * slide)
    views = [(pick.choice([pick.randrange(400), pick.randrange(2_000)]), f"i{min(pick.randrange(40), pick.randrange(40))}") for _ in range(3_000)]
    counts = Counter((start + size, item) for t, item in views for start in range((t // slide) * slide, t - size, -slide))
    want = []
    for end in {end for end, _ in counts}:
        ranked = sorted((-c, item) for (e, item), c in counts.items() if e == end)[:n]
        want += [(end, i, item, -c) for i, (c, item) in enumerate(ranked, 1)]
    got = hot_items(spark.createDataFrame(views, "t long, item string"), "t", "item", n, size, slide)
    assert rows_of(got) == sorted(want, key=repr)


def test_only_contenders_are_expanded_into_windows(spark):
    # Every minute 200 items are viewed once and three others twice.
    minutes = spark.range(600).select((F.col("id") * 60_000).alias("t"), F.explode(F.expr("sequence(0, 205)")).alias("i"))
    views = minutes.select("t", F.when(F.col("i") < 6, F.floor(F.col("i") / 2)).otherwise(F.col("i") * 1000 + F.col("t") / 60_000 % 7).cast("long").alias("item"))
    panes = pane_aggregate(views, "t", ["item"], "1 hour", "1 minute", {"n": F.count(F.lit(1))})
    kept = contenders(panes, "item", 3, "1 hour", "1 minute", "n").where("_pane between 7200000 and 28800000")
    assert {r.item for r in kept.select("item").distinct().collect()} == {0, 1, 2}
    assert merge_panes(kept, ["item"], "1 hour", "1 minute", {"n": F.sum("n")}).count() < panes.count()


def test_an_item_gives_one_row_per_window_it_can_rank_in(spark):
    # Item 1 is viewed twice a minute, item 2 once; a place behind two views of item 1 an hour is too low for item 2.
    panes = spark.range(3_000).select((F.col("id") * 60_000).alias("_pane"), F.explode(F.expr("array(1L, 2L)")).alias("item"))
    panes = panes.withColumn("n", 3 - F.col("item")).withColumn("_last", F.struct(F.lit(-100).cast("long").alias("count"), F.lit(1).cast("long").alias("item")))
    counts = window_counts(panes, "item", "1 hour", "1 minute", "n", 6_000)
    minutes = {(r.window_end // 60_000, r.item): r.n for r in counts.collect()}
    assert counts.count() == len(minutes)
    assert minutes == {(end, 1): 2 * min(end, 60, 3_060 - end) for end in range(50, 3_011)}


def test_more_rows_are_dealt_to_more_tasks(spark):
    items = spark.range(10)
    assert [dealt(items, rows, "1 hour", "5 minutes", "id").rdd.getNumPartitions() for rows in (10, 50_000_000, 300_000_000)] == [8, 51, 301]
    assert dealt(items, 4_000_000, "1 hour", "1 minute", "id").rdd.getNumPartitions() == 21
