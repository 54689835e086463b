"""Top-k rankings per window and their text report."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import floor_to, pane_window_ends
from tidemark.functions.durations import to_ms

REPORT_RULE = "=" * 33  # separator line of the ranking report: 33 '=' characters
#: Rows that one task of a ranking gets, where a row lies in this many windows or fewer.
ROWS_PER_TASK, WINDOWS_PER_ROW = 1_000_000, 12
#: An item's counts are handled by stretches of time of so many window sizes.
SIZES_PER_STRETCH = 24


def top_n(counts: DataFrame, group: str, measure: str, tie: str, n: int = 3,
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``n`` rows of each group with the largest ``measure`` (ties by
    ascending ``tie``), numbered 1..n in ``rank_col``.

    ``row_number() <= n`` is planned as a window group limit: each task keeps
    only its local top ``n`` per group before the shuffle on the group.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(tie))
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)


def hot_items(views: DataFrame, ts_ms: str | Column, item: str = "item_id", n: int = 3,
              size: str | int = "1 hour", slide: str | int = "5 minutes",
              measure: str = "views", rows: int | None = None) -> DataFrame:
    """The ``n`` most frequent ``item`` values per sliding window:
    ``window_end, rank, item, measure``.

    ``rows`` is the number of views, or a number above it where that is known
    sooner; without it they are counted. It only decides how many tasks share the work.
    """
    rows = views.count() if rows is None else rows
    pane = floor_to(F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms, gcd(to_ms(size), to_ms(slide)))
    times = dealt(views.select(pane.alias("_pane"), item), rows, size, slide, "_pane", item)
    return rank_panes(times.groupBy("_pane", item).agg(F.count(F.lit(1)).alias(measure)), item, n, size, slide, measure, rows)


def rank_panes(panes: DataFrame, item: str, n: int, size: str | int, slide: str | int, measure: str,
               rows: int | None = None) -> DataFrame:
    """:func:`hot_items` from counts per item and pane (``_pane, item, measure``)."""
    rows = panes.count() if rows is None else rows
    counts = window_counts(contenders(panes, item, n, size, slide, measure, rows), item, size, slide, measure, rows)
    return top_n(counts, "window_end", measure, item, n).select(
        "window_end", F.col("rank").cast("int").alias("rank"), item, measure)


def dealt(frame: DataFrame, rows: int, size: str | int, slide: str | int, *keys: str) -> DataFrame:
    """``frame`` shuffled by ``keys`` to a number of tasks that grows with ``rows`` and the windows
    they lie in, so that the memory of one task does not."""
    windows = rows * max(WINDOWS_PER_ROW, to_ms(size) // to_ms(slide))
    least = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(max(least, windows // (WINDOWS_PER_ROW * ROWS_PER_TASK) + 1), *keys)


def place(count: str, item: str) -> Column:
    """Sorts as the ranking does: the first in rank is the least."""
    return F.struct((-F.col(count)).alias("count"), F.col(item).alias("item"))


def contenders(panes: DataFrame, item: str, n: int, size: str | int, slide: str | int, measure: str,
               rows: int | None = None) -> DataFrame:
    """The panes of items that can be among the ``n`` first of a window around them.

    Time is cut into parts so short that every window holds a whole one. The
    ``n``-th item of that part has at least this count in the window, so an
    item ranked behind it even with all its counts of the windows around a
    pane is in none of their rankings, and its pane need not be expanded into
    windows. Panes near a part with fewer than ``n`` items all stay. ``_last``
    is the place that an item must reach in any window around the pane, if known.
    """
    rows = panes.count() if rows is None else rows
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    pane_ms = gcd(size_ms, slide_ms)
    part_ms = max(pane_ms, min(size_ms // 2, size_ms - slide_ms + pane_ms) // pane_ms * pane_ms)
    # An item's panes are handled by stretches of time, each with a copy of the panes that share a window with it.
    reach, stretch_ms = size_ms - pane_ms, -(-SIZES_PER_STRETCH * size_ms // part_ms) * part_ms
    stretches = F.array_distinct(F.array(*[floor_to(F.col("_pane") + off, stretch_ms) for off in (-reach, 0, reach)]))
    own = F.col("_stretch").eqNullSafe(floor_to("_pane", stretch_ms))
    # Both uses below read this one shuffle. Spark would move a filter ahead of it, and with ``==`` a test
    # for nulls, on one side alone, and then shuffle twice.
    panes = dealt(panes.select("_pane", item, measure, F.explode(stretches).alias("_stretch")), rows, size, slide, item, "_stretch")
    parts = (panes.groupBy("_stretch", floor_to("_pane", part_ms).alias("_part"), item)
                  .agg(F.sum(F.when(own, F.col(measure))).alias(measure)).where(F.col(measure).isNotNull()))
    nth = top_n(parts, "_part", measure, item, n).where(F.col("rank") == n)
    # A window around a part holds the whole of that part, of the next one or of one that begins up to ``before`` earlier.
    before = reach // part_ms * part_ms
    around = F.sequence(F.col("_part") - part_ms, F.col("_part") + before, F.lit(part_ms).cast("long"))
    last = (nth.select(F.explode(around).alias("_part"), place(measure, item).alias("_last")).groupBy("_part")
               .agg(F.max("_last").alias("_last"), F.count(F.lit(1)).alias("_parts"))
               .where(F.col("_parts") == before // part_ms + 2).drop("_parts"))
    near = Window.partitionBy(item, "_stretch").orderBy("_pane").rangeBetween(-reach, reach)
    counted = panes.withColumn("_most", F.sum(measure).over(near)).where(own).withColumn("_part", floor_to("_pane", part_ms))
    # One row per part of the time covered, however many rows and items there are.
    judged = counted.join(F.broadcast(last), "_part", "left")
    return judged.where(F.col("_last").isNull() | (place("_most", item) <= F.col("_last"))).select("_pane", item, measure, "_last")


def window_counts(panes: DataFrame, item: str, size: str | int, slide: str | int, measure: str, rows: int) -> DataFrame:
    """``window_end, item, measure`` of the windows in which an item reaches the ``_last`` place of its panes.

    An item's count changes only where a pane enters the windows or leaves
    them. It is summed along these changes, so a pane gives two rows and not
    one per window, and only counts that can rank are written out per window.
    """
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    stretch_ms = -(-SIZES_PER_STRETCH * size_ms // slide_ms) * slide_ms
    ends = pane_window_ends("_pane", gcd(size_ms, slide_ms), size_ms, slide_ms)
    # Windows are told by their starts here: those are multiples of the slide.
    spans = panes.select(item, measure, "_last", (F.array_min(ends) - size_ms).alias("_from"),
                         (F.array_max(ends) - size_ms + slide_ms).alias("_until"))
    stretches = F.array_distinct(F.array(floor_to("_from", stretch_ms), floor_to(F.col("_until") - slide_ms, stretch_ms)))
    spans = spans.withColumn("_stretch", F.explode(stretches))
    enters = F.struct(F.greatest("_from", "_stretch").alias("at"), F.col(measure).alias("change"), F.struct("_last").alias("bound"))
    leaves = F.struct(F.least("_until", F.col("_stretch") + stretch_ms).alias("at"), (-F.col(measure)).alias("change"),
                      F.lit(None).alias("bound"))
    changes = dealt(spans.select(item, "_stretch", F.explode(F.array(enters, leaves)).alias("_c")).select(item, "_stretch", "_c.*"),
                    rows, size, slide, item, "_stretch")
    along = Window.partitionBy(item, "_stretch").orderBy("at")
    # Panes leave in the order in which they entered, so the latest one is in every window up to the next change.
    runs = changes.select(item, "at", F.lead("at").over(along).alias("_next"), F.sum("change").over(along).alias(measure),
                          F.last("bound", ignorenulls=True).over(along)["_last"].alias("_last"))
    able = F.col("_last").isNull() | (place(measure, item) <= F.col("_last"))
    starts = F.sequence("at", F.col("_next") - slide_ms, F.lit(slide_ms).cast("long"))
    return (runs.where((F.col("_next") > F.col("at")) & (F.col(measure) > 0) & able)
                .select(F.explode(starts).alias("_start"), item, measure)
                .select((F.col("_start") + size_ms).alias("window_end"), item, measure))


def ranking_report(top: DataFrame, item: str = "item_id", measure: str = "views",
                   label: str = "ItemViewCount") -> DataFrame:
    """One text block per window, ranks in ascending order:

    ``window_end=<ms>``, a rule of 33 '=', one ``Label(item,window_end,count)``
    line per rank, and a closing rule; every line ends with a newline.
    Each window holds at most ``n`` ranked rows, so the per-window list is small.
    """
    line = F.format_string(f"{label}(%s,%s,%s)\n", F.col(item).cast("string"),
                           F.col("window_end").cast("string"), F.col(measure).cast("string"))
    grouped = top.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("lines"))
    body = F.array_join(F.transform("lines", lambda r: r["line"]), "")
    report = F.concat(F.lit("window_end="), F.col("window_end").cast("string"), F.lit("\n"),
                      F.lit(REPORT_RULE + "\n"), body, F.lit(REPORT_RULE + "\n"))
    return grouped.select("window_end", report.alias("report"))
