"""Jobs without reference SQL, checked against brute-force models, exact
round trips and accuracy bounds."""

import json
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import java_string_hash, multiplicative_hash
from tidemark.operators.patterns import rising_alerts
from tidemark.plans import behaviour, billing, sensors
from tidemark.sources.billing import METERING_POINT_COLUMNS, change_log, field


def java_hash(s: str) -> int:
    h = 0
    for ch in s:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def bitmap_bit(s: str) -> int:
    h = 0
    for ch in s:
        h = (61 * h + ord(ch)) & 0xFFFFFFFF
    return h & ((1 << 29) - 1)


def test_string_hashes_match_models(spark):
    rnd = random.Random(7)
    words = ["", "a", "hello", "hs_jldxx0010000000212"] + [
        "".join(rnd.choice("abcXYZ0123456789_") for _ in range(rnd.randint(1, 40))) for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = df.select("s", java_string_hash("s").alias("j"), multiplicative_hash("s", 61, 29).alias("b")).collect()
    for r in got:
        assert r.j == java_hash(r.s), r.s
        assert r.b == bitmap_bit(r.s), r.s
    assert java_hash("hello") == 99162322


def rising_model(rows, duration):
    """Sequential rise timer over rows sorted by (ts, value) for one key."""
    alerts, armed, prev = [], None, None
    for ts, v in rows:
        if armed is not None and ts >= armed:
            alerts.append(armed)
            armed = None
        if prev is not None:
            if v > prev and armed is None:
                armed = ts + duration
            elif v < prev:
                armed = None
        prev = v
    if armed is not None:
        alerts.append(armed)
    return alerts


def run_rising(spark, rows):
    df = spark.createDataFrame(rows, "sensor_id string, ts long, temperature double")
    out = rising_alerts(df, "sensor_id", "ts", "temperature", 1000, F.floor(F.col("ts") / 5000))
    return sorted((r.sensor_id, r.alert_ts) for r in out.collect())


def rising_expected(rows):
    by_key = {}
    for k, ts, v in set(rows):
        if v is not None:
            by_key.setdefault(k, []).append((ts, v))
    out = []
    for k, seq in by_key.items():
        out += [(k, a) for a in rising_model(sorted(seq), 1000)]
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000).map(lambda x: x - x % 250),
                          st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0]))), max_size=40))
def test_rising_alerts_match_sequential_model(spark, rows):
    assert run_rising(spark, rows) == rising_expected(rows)


def test_rising_alerts_on_sensor_table(spark, sf_dir):
    got = sorted(tuple(r) for r in sensors.rising_alerts_job(spark, sf_dir).collect())
    pdf = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").select(
        "sensor_id", "ts", "temperature").toPandas()
    rows = [(r.sensor_id, int(r.ts), None if pd.isna(r.temperature) else float(r.temperature))
            for r in pdf.itertuples()]
    assert got and got == rising_expected(rows)


def test_approximate_visitors_within_bounds(spark, sf_dir):
    exact = {r.window_end: r.uv for r in behaviour.unique_visitors_exact(spark, sf_dir).collect()}
    approx = {r.window_end: r.uv for r in behaviour.unique_visitors_approx(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_status_histogram_json_equals_histogram(spark, sf_dir):
    doc = json.loads(billing.status_histogram_json(spark, sf_dir).collect()[0].result)
    hist = {r.status: r.n for r in billing.status_histogram(spark, sf_dir).collect()}
    assert doc == {"result": hist}


def _messages(spark, events):
    """Made-up change messages: (offset, eventType, row values) for one partition."""
    rows = []
    for offset, (event, values) in enumerate(events):
        body = {c: values.get(c) for c in METERING_POINT_COLUMNS} | {"eventType": event, "tableName": "hs_jldxx"}
        rows.append(("billing.hs_jldxx", 0, offset, None, "k", json.dumps(body)))
    return change_log(spark.createDataFrame(
        rows, "topic string, partition int, offset long, ts timestamp, key string, value string"))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50), st.integers(-3, 3)),
                min_size=1, max_size=60))
def test_bucketed_scans_equal_single_window(spark, rows):
    from pyspark.sql import Window

    from tidemark.operators.scans import bucketed_prefix
    from tidemark.operators.sequences import with_next, with_prev

    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)],
                               "k string, t long, i long, v long")
    bucket = F.floor(F.col("t") / 7)
    w = Window.partitionBy("k").orderBy("t", "i")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("i", F.sum("v").over(cum).alias("s"), F.lead("v").over(w).alias("nx"),
                     F.lag("v").over(w).alias("pv"))
    summed = bucketed_prefix(df.withColumn("_b", bucket), ["k"], "_b", ["t", "i"], "v", "s", frame="rows")
    nexted = with_next(df, ["k"], ["t", "i"], ["v"], bucket=bucket)
    preved = with_prev(df, ["k"], ["t", "i"], ["v"], bucket=bucket)
    got = (summed.select("i", "s").join(nexted.select("i", F.col("_next.v").alias("nx")), "i")
                 .join(preved.select("i", F.col("_prev.v").alias("pv")), "i"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def outcomes_model(events, within):
    """Sequential two-step model: for each start, its very next event decides."""
    out = []
    by_key = {}
    for k, t, a in sorted(set(events), key=lambda e: (e[0], e[1], e[2])):
        by_key.setdefault(k, []).append((t, a))
    for k, seq in by_key.items():
        for i, (t, a) in enumerate(seq):
            if a != "create":
                continue
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            if nxt is not None and nxt[0] - t < within:
                if nxt[1] == "pay":
                    out.append((k, t, "success", nxt[0]))
            else:
                out.append((k, t, "TimeOut", None))
    return sorted(out, key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.integers(0, 40),
                          st.sampled_from(["create", "pay", "modify"])), max_size=30))
def test_order_outcomes_match_sequential_model(spark, events):
    from tidemark.operators.sequences import next_step_outcomes

    df = spark.createDataFrame(sorted(set(events)) or [("x", 0, "none")], "order_id string, ts long, action string")
    found = next_step_outcomes(df, ["order_id"], ["ts", "action"], "ts", F.col("action") == "create",
                               F.col("action") == "pay", 5, bucket=F.floor(F.col("ts") / 10))
    got = sorted(((r.order_id, r.ts, r.outcome, r["_next"]["ts"] if r.outcome == "success" else None)
                  for r in found.collect()), key=repr)
    assert got == outcomes_model(events, 5)


def runs_model(values, min_len):
    """Alerts of adjacent abnormal readings (value other than 220) per sequential scan."""
    out, start, length = [], None, 0
    for t, v in values:
        if v != 220:
            start = t if length == 0 else start
            length += 1
            if length >= min_len:
                out.append((start, t, length))
        else:
            length = 0
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from([220, 230, 210, 290]), min_size=1, max_size=40))
def test_abnormal_runs_match_sequential_model(spark, values):
    from tidemark.operators.runs import row_runs

    rows = [("d", h * 3600, v) for h, v in enumerate(values)]
    df = spark.createDataFrame(rows, "device string, t long, value int").withColumn("ts", F.timestamp_seconds("t"))
    out = row_runs(df, ["device"], ["ts", "value"], "ts", F.col("value") != 220,
                   F.floor(F.col("t") / 86400), 3)
    got = sorted((int(r.start_ts.timestamp()), int(r.end_ts.timestamp()), r.length) for r in out.collect())
    assert got == sorted(runs_model([(t, v) for _, t, v in rows], 3))
