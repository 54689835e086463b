"""Operators on small inputs built here, with odd rows, against results
worked out by hand. Every row in this file is made up for the tests."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions import date_of_epoch_seconds, java_string_hash
from tidemark.operators.detectors import click_blacklist, unpaid_orders
from tidemark.operators.lateness import classify_lateness, counts_with_lateness
from tidemark.operators.runs import all_sub_runs, row_runs, step_runs
from tidemark.operators.sequences import next_step_outcomes
from tidemark.operators.visitors import running_visitors
from tidemark.operators.windows import tumbling_count, tumbling_min_max
from tidemark.plans.billing import seasonal_charge_audit
from tidemark.plans.devices import LEVEL_MIN_LEN, severity
from tidemark.sources.billing import change_log
from tidemark.sources.files import access_log_rows, device_line_rows


def hour_step():
    return "1 hour"


def _day(ts="ts"):
    return F.floor(F.unix_seconds(ts) / 86400)


def device_readings(spark):
    """A meter's hours 2 to 16 with a gap at 14, a second meter, and two malformed lines."""
    values = {2: 240, 3: 240, 4: 240, 5: 240, 6: 240, 7: 220, 8: 310, 9: 310, 10: 220, 11: 205, 12: 205, 13: 205,
              14: "", 15: 270, 16: 270}
    lines = [f"M-17,20250611{hour:02d},{value}" for hour, value in values.items()]
    lines += ["M-18,2025061105,220", "M-18,2025061106,220", "no reading"]
    return spark.createDataFrame([(x,) for x in lines], "line string")


def hours(rows, *cols):
    out = []
    for r in rows:
        out.append(tuple(getattr(r, c).hour if isinstance(getattr(r, c), datetime) else getattr(r, c)
                         for c in cols))
    return sorted(out)


def test_device_lines_set_malformed_lines_aside(spark):
    split = device_line_rows(device_readings(spark))
    assert split.rows.count() == 16
    assert split.rejected.count() == 2


def test_device_lines_reject_malformed_fields(spark):
    lines = ["D1,2025030301,230", "D1,2025030324,230", "D1, 2025030301,230", "D1,2025030301,230,9",
             "D1,2025030301,abc", "D1,2025030301,", "D1,2025022901,230", "D1,2025030301,-5",
             "D1,2025030301,99999999999", "D1,2025030301,230\r", "D1,2025030301,230\n", ""]
    split = device_line_rows(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r.value for r in split.rows.collect()) == [-5, 230]


def test_abnormal_and_hourly_runs(spark):
    rows = device_line_rows(device_readings(spark)).rows
    e7 = row_runs(rows, ["device"], ["ts", "value"], "ts", F.col("value") != 220, _day(), 3).collect()
    assert hours(e7, "start_ts", "end_ts") == [(2, 4), (2, 5), (2, 6), (11, 13), (11, 15), (11, 16)]
    e8 = step_runs(rows.where("value != 220"), ["device"], ["ts", "value"], "ts", hour_step(), _day(), 3).collect()
    assert hours(e8, "start_ts", "end_ts") == [(2, 4), (2, 5), (2, 6), (11, 13)]


def test_graded_runs(spark):
    rows = device_line_rows(device_readings(spark)).rows.withColumn("level", severity(F.col("value")))
    min_len = F.element_at(F.create_map(*[x for k, v in LEVEL_MIN_LEN.items() for x in (F.lit(k), F.lit(v))]),
                           F.col("level"))
    out = step_runs(rows.where("level is not null").withColumn("_min", min_len), ["device", "level"],
                    ["ts", "value"], "ts", hour_step(), _day(), F.col("_min")).collect()
    assert hours(out, "level", "start_ts", "end_ts") == [
        ("A", 8, 8), ("A", 8, 9), ("B", 15, 16), ("C", 2, 4), ("C", 2, 5), ("C", 2, 6)]


def test_repeating_matches_include_every_sub_run(spark):
    rows = device_line_rows(device_readings(spark)).rows
    out = all_sub_runs(rows, ["device"], ["ts", "value"], "ts", F.col("value") > 220, _day(), 3).collect()
    assert hours(out, "start_ts", "end_ts") == [
        (2, 4), (2, 5), (2, 6), (3, 5), (3, 6), (4, 6)]


def test_runs_edge_cases(spark):
    def lines(vals):
        return device_line_rows(spark.createDataFrame(
            [(f"D9,20250303{h:02d},{v}",) for h, v in vals] , "line string")).rows
    gap = lines([(1, 230), (2, 230), (4, 230)])
    assert row_runs(gap, ["device"], ["ts", "value"], "ts", F.col("value") != 220, _day(), 3).count() == 1
    assert step_runs(gap, ["device"], ["ts", "value"], "ts", hour_step(), _day(), 3).count() == 0
    low = lines([(1, 210), (2, 210), (3, 210)])
    assert row_runs(low, ["device"], ["ts", "value"], "ts", F.col("value") != 220, _day(), 3).count() == 1
    assert all_sub_runs(low, ["device"], ["ts", "value"], "ts", F.col("value") > 220, _day(), 3).count() == 0
    midnight = device_line_rows(spark.createDataFrame(
        [("D9,2025030322,230",), ("D9,2025030323,230",), ("D9,2025030400,230",)], "line string")).rows
    assert step_runs(midnight, ["device"], ["ts", "value"], "ts", hour_step(), _day(), 3).count() == 1
    repeated = lines([(1, 230), (2, 230), (2, 230), (3, 230)])
    assert step_runs(repeated, ["device"], ["ts", "value"], "ts", hour_step(), _day(), 3).count() == 0


def test_tumbling_counts_per_province(spark):
    clicks = spark.createDataFrame(
        [(7, 31, "Bavaria", "Munich", 12), (8, 31, "Saxony", "Leipzig", 13), (7, 40, "Bavaria", "Passau", 14),
         (9, 31, None, "Trier", 14), (7, 31, "Saxony", "Dresden", 16)],
        "user_id long, ad_id long, province string, city string, ts long")
    out = tumbling_count(clicks.where("province is not null").withColumn("ts_ms", F.col("ts") * 1000),
                         "ts_ms", ["province"], "5 seconds").collect()
    assert sorted(tuple(r) for r in out) == [(15000, "Bavaria", 2), (15000, "Saxony", 1), (20000, "Saxony", 1)]


def test_click_blacklist_counts(spark):
    clicks = spark.createDataFrame(
        [(5, 70, 100), (5, 70, 160), (5, 70, 170), (5, 70, 400), (5, 70, 401), (5, 71, 170), (5, 71, 171), (5, 70, 90000)],
        "user_id long, ad_id long, ts long")
    out = click_blacklist(clicks, ["user_id", "ad_id"], "ts", 3, day=date_of_epoch_seconds("ts"))
    got = sorted((r.ad_id, str(r.day), r.clicks, r.passed, r.warned, r.dropped, r.warn_ts) for r in out.collect())
    assert got == [(70, "1970-01-01", 5, 2, True, 2, 170), (70, "1970-01-02", 1, 1, False, 0, None),
                   (71, "1970-01-01", 2, 2, False, 0, None)]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id string, action string, tx_id string, ts long")


def test_order_outcomes_and_unpaid(spark):
    ev = _orders(spark, [("paid", "create", None, 40), ("paid", "pay", "x1", 44), ("open", "create", None, 41),
                         ("edge", "create", None, 50), ("edge", "pay", "x2", 55),
                         ("edited", "create", None, 60), ("edited", "modify", None, 61), ("edited", "pay", "x3", 62)])
    out = next_step_outcomes(ev, ["order_id"], ["ts", "action", "tx_id"], "ts",
                             F.col("action") == "create", F.col("action") == "pay", 5)
    got = sorted((r.order_id, r.outcome, r["_next"]["ts"] if r.outcome == "success" else None) for r in out.collect())
    assert got == [("edge", "TimeOut", None), ("open", "TimeOut", None), ("paid", "success", 44)]
    unpaid = unpaid_orders(ev, "order_id", "action", "ts", "create", 5).collect()
    assert sorted(tuple(r) for r in unpaid) == [("open", 46)]


def test_pay_before_create_counts_as_paid(spark):
    ev = _orders(spark, [("early", "pay", "x4", 70), ("early", "create", None, 72)])
    assert unpaid_orders(ev, "order_id", "action", "ts", "create", 5).count() == 0


def test_true_window_extremes(spark):
    r = spark.createDataFrame([("t7", 4100, -3.5), ("t7", 5900, 12.25), ("t7", 5000, None)],
                              "sensor_id string, ts long, temperature double")
    out = tumbling_min_max(r, "ts", ["sensor_id"], "temperature", "2 seconds").collect()
    assert [(x.hi, x.lo) for x in out] == [(12.25, -3.5)]


def test_running_visitors_count_repeat_visitors_once(spark):
    v = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 3), (1, 10, 3), (1, 10, 3)],
                              "user_id long, item_id long, ts long")
    out = running_visitors(v.withColumn("ts_ms", F.col("ts") * 1000), "ts_ms", ["ts", "user_id", "item_id"])
    got = sorted((r.ts, r.user_id, r.uv) for r in out.collect())
    assert got == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 1, 1), (3, 2, 2)]


def test_counts_with_lateness(spark):
    base = datetime(2025, 3, 3, tzinfo=timezone.utc)
    arrivals = [1, 2, 10, 3, 15, 4]
    rows = [("k", t * 1000, base.replace(second=i)) for i, t in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "sensor_id string, ts long, ingest_ts timestamp")
    c = classify_lateness(df, "ts", "ingest_ts", "5 seconds", "5 seconds", "5 seconds")
    assert sorted(r.ts for r in c.where("status = 'dropped'").collect()) == [4000]
    out = sorted(tuple(r) for r in counts_with_lateness(c, ["sensor_id"]).collect())
    assert out == [("k", 5000, 2, "first"), ("k", 5000, 3, "update"), ("k", 15000, 1, "first"),
                   ("k", 20000, 1, "first")]


def test_access_log_fields_kept_as_text(spark):
    # Made-up log lines for the test: a valid one, a doubled space, a bad time, a short line.
    lines = ["1.2.3.4 - - 03/03/2025:00:10:15 +0000 GET /a%20b?q=1 HTTP/1.1 200 5",
             "1.2.3.4 -  - 03/03/2025:00:10:15 +0000 GET /x HTTP/1.1 200 5",
             "1.2.3.4 - - [03/03/2025:00:10:15 +0000 GET /y HTTP/1.1 200 5",
             "1.2.3.4 - - 03/03/2025:00:10:15"]
    split = access_log_rows(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [(r.ip, r.url) for r in split.rows.collect()] == [("1.2.3.4", "/a%20b?q=1")]
    assert split.rejected.count() == 3


def test_text_around_a_json_object_makes_a_message_malformed(spark):
    values = ['{"a": "1", "b": {"c": []}}', ' {"a": "}] x"} ', "{}", '{"a": "1"} tail', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}',
              '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}, "b": 2}', '[{"a": 1}]', '{"a": ', "", None, "7"]
    rows = [("t", 0, k, value) for k, value in enumerate(values)]
    log = change_log(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"))
    assert sorted(r.offset for r in log.where("valid").collect()) == [0, 1, 2]
    assert {r.offset: r.n_keys for r in log.collect()}[0] == 2


def test_string_hash_takes_wide_characters_as_two_units(spark):
    out = spark.createDataFrame([("\U0001F600",)], "s string").select(java_string_hash("s")).first()
    assert out[0] == 0xD83D * 31 + 0xDE00


def test_billing_months_with_a_line_end_are_left_out(spark, tmp_path):
    rows = [("g", "j", month, "900") for month in ("202401", "202401\n", "2024-1")]
    spark.createDataFrame(rows, "gzdbh string, jldbh string, dfny string, dl string").write.parquet(f"{tmp_path}/charge_lines.parquet")
    assert [r.dfny for r in seasonal_charge_audit(spark, str(tmp_path)).collect()] == ["202401"]
