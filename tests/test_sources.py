"""Readers and writers on small inputs written by the test."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.sources.files import ORDER_EVENT_SCHEMA, delimited_rows, read_behavior_csv
from tidemark.sources.tables import latest_per_key, scan_table
from tidemark.sources.topic import json_to_rows, read_topic, write_topic


def test_behavior_csv_declared_schema_and_invalid_rows(spark, tmp_path):
    # Made-up click-stream lines: a good row, a row without a user, a row with text for a number.
    path = tmp_path / "behavior.csv"
    path.write_text("1,10,100,pv,1740960000\n,11,100,pv,1740960001\n2,x,100,PV,1740960002\n")
    split = read_behavior_csv(spark, str(path))
    rows = split.rows.collect()
    assert [(r.user_id, r.item_id, r.behavior) for r in rows] == [(1, 10, "pv")]
    assert rows[0].ts.timestamp() == 1740960000
    assert split.rejected.count() == 2


def test_delimited_feed(spark):
    lines = spark.createDataFrame([("o1,create,,1",), ("o1,pay,t1,3",), ("broken",)], "value string")
    required = StructType([StructField(f.name, f.dataType, f.name == "tx_id") for f in ORDER_EVENT_SCHEMA])
    split = delimited_rows(lines, required)
    assert sorted((r.order_id, r.action, r.tx_id, r.ts) for r in split.rows.collect()) == [
        ("o1", "create", None, 1), ("o1", "pay", "t1", 3)]
    assert [r.line for r in split.rejected.collect()] == ["broken"]


def test_topic_round_trip_keeps_partitions(spark, tmp_path):
    # Made-up messages for the test, one of them deliberately cut-off JSON.
    rows = spark.createDataFrame([("k1", 0, '{"a": "1"}'), ("k2", 1, '{"a": "2"}'), ("k1", 0, "{bad")],
                                 "key string, partition int, value string")
    write_topic(rows, "t", {"path": str(tmp_path / "topic")})
    back = read_topic(spark, "t", {"path": str(tmp_path / "topic")})
    assert sorted((r.key, r.partition, r.value) for r in back.collect()) == sorted(
        (r.key, r.partition, r.value) for r in rows.collect())
    bound = json_to_rows(back, StructType([StructField("a", StringType()), StructField("b", LongType())]))
    got = sorted(((r.key, r.record.a if r.record else None) for r in bound.collect()), key=repr)
    assert got == sorted([("k1", None), ("k1", "1"), ("k2", "2")], key=repr)


def test_latest_per_key_and_scan(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, seq long, v string")
    df.write.parquet(str(tmp_path / "t"))
    t = scan_table(spark, str(tmp_path / "t"))
    assert sorted((r.k, r.v) for r in latest_per_key(t, "k", "seq").collect()) == [("a", "y"), ("b", "z")]
    assert t.where(F.col("k") == "a").count() == 2
