"""Streaming jobs over the behaviour, ad-click and device tables.

Every job replays its table as a stream and returns the table its sink
wrote. Sinks are written per micro-batch under the batch id, overwriting
that batch's folder, so a batch replayed after a failure replaces its own
output instead of duplicating it.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import floor_to
from tidemark.functions.durations import to_ms
from tidemark.operators.joins import reconciled_outcome
from tidemark.operators.topk import rank_panes
from tidemark.plans.behaviour import RECONCILE_TOLERANCE_MS
from tidemark.sources.files import behavior_rows
from tidemark.streaming.replay import END_OF_INPUT_TS_S, Replay, bounded_delay_time, in_order_time
from tidemark.streaming.replicas import VersionedSnapshots

VIEW = "pv"
BEFORE_ALL_TIMES = -(1 << 62)


def _per_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(sink).select(*columns)


def _watermark(rows: DataFrame, ts_ms: str, delay: str) -> int:
    """Epoch ms that trail the greatest ``ts_ms`` by ``delay``; before all times when there is none.

    The row with the greatest time is never behind its own watermark, so what
    a job keeps of the rows ahead of the watermark is enough to find it again.
    """
    latest = rows.agg(F.max(ts_ms)).first()[0]
    return BEFORE_ALL_TIMES if latest is None else latest - to_ms(delay)


def _closed_window_ranking(spark: SparkSession, replay: Replay, rows: DataFrame, item: str, measure: str,
                           size: str, slide: str, delay: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent items per sliding window, put out in the one
    micro-batch where the watermark passes the window's end.

    Between batches the counts per item and pane are kept as a snapshot
    version per batch, one row per pane and not one per window. A row that
    comes late still counts in those of its windows that are open.
    """
    def single(some: DataFrame) -> DataFrame:
        ts_ms = F.unix_millis("ts")
        return some.select(floor_to(ts_ms, gcd(to_ms(size), to_ms(slide))).alias("_pane"), item,
                           F.lit(1).cast("long").alias(measure), ts_ms.alias("latest"))

    panes = VersionedSnapshots(spark, replay.sink("panes"), lambda: spark.createDataFrame([], single(rows).schema))
    sink = replay.sink()

    def write(batch: DataFrame, batch_id: int) -> None:
        before = panes.version(batch_id - 1)
        closed = _watermark(before, "latest", delay)
        still_open = before.unionByName(single(batch)).where(F.col("_pane") + to_ms(size) > closed)
        panes.write(still_open.groupBy("_pane", item).agg(F.sum(measure).alias(measure), F.max("latest").alias("latest")), batch_id)
        now = panes.version(batch_id)
        ranked = rank_panes(now.drop("latest"), item, n, size, slide, measure)
        due = (F.col("window_end") > closed) & (F.col("window_end") <= _watermark(now, "latest", delay))
        ranked.where(due).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    replay.run(rows.select("ts", item).writeStream.foreachBatch(write))
    return _read_batches(spark, sink, ["window_end", "rank", item, measure])


def hot_items_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                     close: bool = True, max_files: int | None = None) -> DataFrame:
    """Hot items from the click stream read as a stream with two seconds of
    disorder; each window's top three is appended once, when the window closes."""
    replay = Replay(spark, "hot_items_stream", run_id)
    raw = replay.with_end_marker(replay.table_stream(table_dir, "behavior_log", max_files),
                                 {"user_id": 0, "item_id": 0, "behavior": VIEW, "ts": END_OF_INPUT_TS_S}, close)
    views = behavior_rows(raw).rows.where((F.col("behavior") == VIEW) & F.col("item_id").isNotNull())
    return _closed_window_ranking(spark, replay, views, "item_id", "views", "1 hour", "5 minutes", "2 seconds")


def hot_urls_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                    close: bool = True, max_files: int | None = None) -> DataFrame:
    """The three most requested URLs per one-hour window sliding by one minute,
    from the raw access log read as a stream with two seconds of disorder."""
    from tidemark.sources.files import access_log_rows

    replay = Replay(spark, "hot_urls_stream", run_id)
    marker = "0.0.0.0 - - 01/01/2100:00:00:00 +0000 GET /end-of-input HTTP/1.1 200 0"
    raw = replay.with_end_marker(replay.table_stream(table_dir, "access_log", max_files), {"line": marker}, close)
    requests = access_log_rows(raw).rows
    return _closed_window_ranking(spark, replay, requests, "url", "hits", "1 hour", "1 minute", "2 seconds")


def unique_visitors_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                     close: bool = True, max_files: int | None = None) -> DataFrame:
    """Distinct visitors per ten-minute window from the click stream.

    State holds one entry per (window, user) until the window closes, so a
    user seen in several micro-batches of a window counts once; a closed
    window's users are all released in one micro-batch and counted there.
    """
    replay = Replay(spark, "unique_visitors_stream", run_id)
    raw = replay.with_end_marker(replay.table_stream(table_dir, "behavior_log", max_files),
                                 {"user_id": 0, "item_id": 0, "behavior": VIEW, "ts": END_OF_INPUT_TS_S}, close)
    views = behavior_rows(raw).rows.where((F.col("behavior") == VIEW) & F.col("item_id").isNotNull())
    visitors = (bounded_delay_time(views, "ts", "2 seconds")
                     .groupBy(F.window("ts", "10 minutes"), "user_id").agg(F.count(F.lit(1)).alias("_n")))
    sink = replay.sink()

    def write(batch: DataFrame, batch_id: int) -> None:
        per_window = batch.groupBy(F.unix_millis("window.end").alias("window_end")).agg(
            F.count(F.lit(1)).alias("uv"))
        per_window.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    replay.run(visitors.writeStream.outputMode("append").foreachBatch(write))
    return _read_batches(spark, sink, ["window_end", "uv"])


def ad_clicks_by_province_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                     close: bool = True, max_files: int | None = None) -> DataFrame:
    """Ad clicks per province in five-second windows, appended once each window closes.

    Event time is declared ascending: the watermark trails the greatest time
    seen by one millisecond, so a click at that same second is not late.
    The file sink records committed batches in its log, so each closed
    window is written exactly once across restarts.
    """
    replay = Replay(spark, "ad_clicks_by_province_stream", run_id)
    raw = replay.with_end_marker(replay.table_stream(table_dir, "ad_clicks", max_files),
                                 {"user_id": 0, "ad_id": 0, "province": "", "city": "",
                                  "ts": END_OF_INPUT_TS_S}, close)
    clicks = raw.where(F.col("province").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts"))
    counts = (in_order_time(clicks, "event_time")
                    .groupBy(F.window("event_time", "5 seconds"), "province")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select(F.unix_millis("window.end").alias("window_end"), "province", "n"))
    sink = replay.sink()
    replay.run(counts.writeStream.outputMode("append").format("parquet").option("path", sink))
    return spark.read.parquet(sink).select("window_end", "province", "n")


def click_blacklist_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                           close: bool = True, max_files: int | None = None,
                           state_slots: int = 256) -> DataFrame:
    """The per-day click blacklist as the clicks arrive.

    Counters per (user, ad, UTC day) live in checkpointed state: the warning
    is emitted once, when the third click arrives, to the warning output; the
    day's final counts are emitted once the watermark passes the end of the
    day, and the state is cleared then. Groups share ``state_slots`` hashed
    state slots (fixed once the checkpoint exists), each updated with
    vectorised pandas code, so Python is entered per slot, not per group;
    size it so a slot holds a few hundred of a day's groups.
    """
    from tidemark.streaming.stateful import BLACKLIST_OUTPUT, BLACKLIST_SLOT_STATE, blacklist_slots
    from pyspark.sql.streaming.state import GroupStateTimeout

    replay = Replay(spark, "click_blacklist_stream", run_id)
    raw = replay.with_end_marker(replay.table_stream(table_dir, "ad_clicks", max_files),
                                 {"user_id": -1, "ad_id": -1, "province": "", "city": "",
                                  "ts": END_OF_INPUT_TS_S}, close)
    clicks = (raw.withColumn("event_time", F.timestamp_seconds("ts"))
                 .withColumn("day_n", F.floor(F.col("ts") / 86400).cast("long"))
                 .withColumn("_slot", F.pmod(F.xxhash64("user_id", "ad_id", "day_n"), F.lit(state_slots)))
                 .transform(lambda s: bounded_delay_time(s, "event_time", "5 seconds")))
    out = clicks.select("_slot", "user_id", "ad_id", "day_n", "ts", "event_time").groupBy("_slot") \
        .applyInPandasWithState(blacklist_slots(3), BLACKLIST_OUTPUT, BLACKLIST_SLOT_STATE, "append",
                                GroupStateTimeout.EventTimeTimeout)
    sink, warnings = replay.sink(), replay.sink("warnings")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("kind") == "final").drop("kind").write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}")
        batch.where(F.col("kind") == "warning").drop("kind").write.mode("overwrite").parquet(
            f"{warnings}/batch_id={batch_id}")
        batch.unpersist()

    replay.run(out.writeStream.outputMode("append").foreachBatch(write))
    return _read_batches(spark, sink, ["user_id", "ad_id", "day", "clicks", "passed", "warned",
                                       "dropped", "warn_ts"])


def order_outcomes_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                          close: bool = True, max_files: int | None = None,
                          state_slots: int = 256) -> DataFrame:
    """Order timeouts detected on the stream; successes and timeouts go to
    separate outputs, and each order's events stay in state only until its
    last creation is decided. Orders share ``state_slots`` hashed state slots
    (fixed once the checkpoint exists) updated with vectorised pandas code."""
    from tidemark.streaming.stateful import ORDER_OUTPUT, ORDER_SLOT_STATE, order_timeout_slots
    from pyspark.sql.streaming.state import GroupStateTimeout

    replay = Replay(spark, "order_outcomes_stream", run_id)
    marker_id = "\u0000end-of-input"
    raw = replay.with_end_marker(replay.table_stream(table_dir, "order_events", max_files),
                                 {"order_id": marker_id, "action": "marker", "ts": END_OF_INPUT_TS_S}, close)
    events = bounded_delay_time(raw.withColumn("event_time", F.timestamp_seconds("ts")), "event_time", "5 seconds")
    slot = F.pmod(F.xxhash64("order_id"), F.lit(state_slots))
    out = events.select(slot.alias("_slot"), "order_id", "action", "tx_id", "ts", "event_time") \
        .groupBy("_slot") \
        .applyInPandasWithState(order_timeout_slots(5), ORDER_OUTPUT, ORDER_SLOT_STATE, "append",
                                GroupStateTimeout.EventTimeTimeout)
    successes, timeouts = replay.sink("successes"), replay.sink("timeouts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("outcome") == "success").write.mode("overwrite").parquet(f"{successes}/batch_id={batch_id}")
        batch.where(F.col("outcome") == "TimeOut").write.mode("overwrite").parquet(f"{timeouts}/batch_id={batch_id}")
        batch.unpersist()

    replay.run(out.writeStream.outputMode("append").foreachBatch(write))
    cols = ["order_id", "create_ts", "outcome", "pay_ts"]
    return _read_batches(spark, successes, cols).unionByName(_read_batches(spark, timeouts, cols))


def payment_reconciliation_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                     close: bool = True, max_files: int | None = None, delay: str = "5 seconds") -> DataFrame:
    """Payments and receipts reconciled as both streams arrive; unmatched
    payments and unmatched receipts go to their own outputs.

    A transaction waits with its earliest payment and receipt until the
    watermark has passed its last row by the tolerance. It is then reported
    and no longer kept: should its other side come later, that is reported
    too, and the result joins all reports of a transaction. Waiting
    transactions are kept as a snapshot version per micro-batch.
    """
    replay = Replay(spark, "payment_reconciliation_stream", run_id)
    pays = (replay.table_stream(table_dir, "order_events", max_files)
                  .where((F.col("action") == "pay") & F.col("tx_id").isNotNull())
                  .select("tx_id", (F.col("ts") * 1000).alias("pay_ts")))
    receipts = replay.with_end_marker(replay.table_stream(table_dir, "receipts", max_files),
                                      {"tx_id": "\u0000end-of-input", "ts": END_OF_INPUT_TS_S * 1000}, close)
    both = pays.unionByName(receipts.select("tx_id", F.col("ts").alias("receipt_ts")), allowMissingColumns=True)
    both = both.withColumn("latest", F.coalesce("pay_ts", "receipt_ts"))
    waiting = VersionedSnapshots(spark, replay.sink("waiting"), lambda: spark.createDataFrame([], both.schema))
    reports = replay.sink("reports")
    earliest = [F.min("pay_ts").alias("pay_ts"), F.min("receipt_ts").alias("receipt_ts")]
    outcome = reconciled_outcome(RECONCILE_TOLERANCE_MS).alias("outcome")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = waiting.version(batch_id - 1)
        passed = _watermark(before, "latest", delay)
        rows = before.unionByName(batch.where(F.col("latest") > passed))
        passed = _watermark(rows, "latest", delay)
        known = rows.groupBy("tx_id").agg(*earliest, F.max("latest").alias("latest"))
        settled = F.col("latest") + RECONCILE_TOLERANCE_MS <= passed
        known.where(settled).select("tx_id", "pay_ts", "receipt_ts", outcome).write.mode("overwrite").parquet(
            f"{reports}/batch_id={batch_id}")
        waiting.write(known.where(~settled), batch_id)

    replay.run(both.writeStream.foreachBatch(write))
    found = spark.read.parquet(reports).groupBy("tx_id").agg(*earliest).select("tx_id", "pay_ts", "receipt_ts", outcome)
    for side, alone in (("unmatched_pays", "pay_only"), ("unmatched_receipts", "receipt_only")):
        found.where(F.col("outcome").isin(alone, "apart")).write.mode("overwrite").parquet(replay.sink(side))
    return found


def graded_runs_stream(spark: SparkSession, table_dir: str, run_id: str | None = None,
                     close: bool = True, max_files: int | None = None) -> DataFrame:
    """Graded device-run alerts from raw lines arriving out of order; each alert
    is emitted once, when its hours are settled by the two-hour watermark."""
    from tidemark.plans.devices import LEVEL_MIN_LEN, SEVERITY_BOUNDS
    from tidemark.sources.files import device_line_rows
    from tidemark.streaming.stateful import RUNS_OUTPUT, RUNS_STATE, graded_run_tracker
    from pyspark.sql.streaming.state import GroupStateTimeout

    def grade(v: int):
        for level in ("A", "B", "C"):
            if v > SEVERITY_BOUNDS[level]:
                return level
        return None

    replay = Replay(spark, "graded_runs_stream", run_id)
    raw = replay.with_end_marker(replay.table_stream(table_dir, "device_lines", max_files),
                                 {"line": "\u0000end-of-input,2100010100,220"}, close)
    rows = bounded_delay_time(device_line_rows(raw).rows.withColumn("ts_ms", F.unix_millis("ts")), "ts", "2 hours")
    out = rows.groupBy("device").applyInPandasWithState(
        graded_run_tracker(grade, LEVEL_MIN_LEN, 3_600_000), RUNS_OUTPUT, RUNS_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    sink = replay.sink()
    replay.run(out.writeStream.outputMode("append").foreachBatch(_per_batch(sink)))
    return spark.read.parquet(sink).select(
        "device", "level", F.timestamp_millis("start_ms").alias("start_ts"),
        F.timestamp_millis("end_ms").alias("end_ts"), F.col("length").cast("int").alias("length"))


class RefreshingLookup:
    """A dimension table re-read once it is older than ``ttl_s`` seconds of
    processing time, so changes to the table show up in later micro-batches.
    Only the key column is kept, cached on the executors."""

    def __init__(self, spark: SparkSession, path: str, key: str, ttl_s: float = 300.0):
        import time
        self._clock = time.monotonic
        self.spark, self.path, self.key, self.ttl_s = spark, path, key, ttl_s
        self._keys: DataFrame | None = None
        self._loaded = float("-inf")
        self.loads = 0

    def keys(self) -> DataFrame:
        if self._keys is None or self._clock() - self._loaded >= self.ttl_s:
            if self._keys is not None:
                self._keys.unpersist()
            self._keys = (self.spark.read.parquet(self.path).select(F.col(self.key).alias("_k"))
                              .where(F.col("_k").isNotNull()).distinct().persist())
            self._loaded = self._clock()
            self.loads += 1
        return self._keys


def refreshing_point_lookup(spark: SparkSession, table_dir: str, run_id: str | None = None,
                            ttl_s: float = 300.0, max_files: int | None = None) -> DataFrame:
    """Meter readings kept when their work order is in the metering-point table,
    with the table re-read every five minutes while the stream runs."""
    replay = Replay(spark, "refreshing_point_lookup", run_id)
    readings = replay.table_stream(table_dir, "meter_readings", max_files=max_files)
    lookup = RefreshingLookup(spark, f"{table_dir.rstrip('/')}/metering_points.parquet", "GZDBH", ttl_s)
    sink = replay.sink()

    def write(batch: DataFrame, batch_id: int) -> None:
        keys = lookup.keys()
        kept = batch.join(keys, batch["gzdbh"] == keys["_k"], "left_semi")
        kept.select("gzdbh", "jldbh", "dfny", "zcbh").write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}")

    replay.run(readings.writeStream.foreachBatch(write))
    return _read_batches(spark, sink, ["gzdbh", "jldbh", "dfny", "zcbh"])
