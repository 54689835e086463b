"""Replica, history and drift of the metering points against plain loops over the tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_as_sql, rows_of
from tidemark.plans import behaviour, billing, history
from tidemark.sources.billing import METERING_POINT_COLUMNS

UPSERTS = ("INSERT", "UPDATE")


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request, sf_dir):
    return sf_dir.replace("sf0.01", request.param)


def replay(entries: list[dict]) -> tuple[dict, list[tuple], int]:
    """Rows by key after the log, all versions, and the number of changes without a key."""
    rows, versions, last, numbers, refused = {}, [], {}, {}, 0
    log = {(e["log_file"], e["log_pos"]): e for e in entries}
    for _, entry in sorted(log.items()):
        if (entry["entry_type"], entry["database"], entry["table_name"]) != ("ROWDATA", "billing", "hs_jldxx"):
            continue
        for change in entry["rows"]:
            image = {c["name"]: c["value"] for c in change["before" if entry["event_type"] == "DELETE" else "after"] or []}
            key = image.get("GZDBH")
            if key is None:
                refused += 1
                continue
            if key in last:
                last.pop(key)[2] = entry["exec_ts"]
            if entry["event_type"] in UPSERTS:
                rows[key] = image
                numbers[key] = numbers.get(key, 0) + 1
                version = [numbers[key], entry["exec_ts"], None, image]
                versions.append((key, version))
                last[key] = version
            else:
                rows.pop(key, None)
    return rows, versions, refused


def shown(image: dict) -> tuple:
    return tuple(image.get(c) for c in history.SHOWN)


def test_replica_and_history(spark, table_dir, tmp_path):
    rows, versions, refused = replay(pq.read_table(f"{table_dir}/binlog_entries.parquet").to_pylist())
    found = history.binlog_to_replica(spark, table_dir, str(tmp_path / "a"))
    assert rows_of(found) == sorted(map(shown, rows.values()), key=repr)
    whole = spark.read.parquet(str(tmp_path / "a" / "replica"))
    assert rows_of(whole) == sorted((tuple(image.get(c) for c in METERING_POINT_COLUMNS) for image in rows.values()), key=repr)
    found = history.point_history(spark, table_dir, str(tmp_path / "b"))
    times = [(key, v[0], *(t and t.replace(tzinfo=None) for t in v[1:3]), *shown(v[3])[1:]) for key, v in versions]
    assert rows_of(found) == sorted(times, key=repr)
    assert spark.read.parquet(str(tmp_path / "b" / "rejected")).count() == refused


def test_a_column_named_twice(spark, tmp_path):
    # made-up log: an image that names a column twice, and one without a key
    cell = "struct<name: string, value: string, is_key: boolean, updated: boolean>"
    schema = (f"log_pos long, log_file string, database string, table_name string, entry_type string, event_type string, exec_ts timestamp, "
              f"rows array<struct<before: array<{cell}>, after: array<{cell}>>>")
    image = [("GZDBH", "1", True, True), ("JLDBH", "old", False, True), ("JLDBH", "new", False, True)]
    log = [(1, "f", "billing", "hs_jldxx", "ROWDATA", "INSERT", None, [([], image), ([], image[1:])])]
    spark.createDataFrame(log, schema).write.parquet(str(tmp_path / "binlog_entries.parquet"))
    assert rows_of(history.binlog_to_replica(spark, str(tmp_path)).select("GZDBH", "JLDBH")) == [("1", "new")]


def text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def test_drift(spark, table_dir):
    points = {p["GZDBH"]: p for p in pq.read_table(f"{table_dir}/metering_points.parquet").to_pylist()}
    newest: dict[tuple, tuple] = {}
    for m in pq.read_table(f"{table_dir}/change_messages.parquet").to_pylist():
        try:
            fields = json.loads(m["value"])
        except ValueError:
            continue
        if isinstance(fields, dict) and fields.get("GZDBH") is not None:
            place = (fields["GZDBH"], m["topic"], m["partition"])
            if place not in newest or m["offset"] > newest[place][0]:
                newest[place] = (m["offset"], m["ts"], fields)
    last: dict[str, tuple] = {}
    for (key, topic, partition), (_, ts, fields) in newest.items():
        last[key] = max(last.get(key, ((),)), ((ts, topic, partition), fields), key=lambda x: x[0])
    want = []
    for key, (_, fields) in last.items():
        kept, stored = fields.get("eventType") in UPSERTS, points.get(key)
        differing = [c for c in sorted(METERING_POINT_COLUMNS) if text(fields.get(c)) != stored[c]] if kept and stored else []
        state = "missing" if kept and not stored else "surplus" if stored and not kept else "stale" if differing else "in_step"
        want.append((key, state, tuple(differing)))
    assert rows_of(history.replica_drift(spark, table_dir)) == sorted(want, key=repr)


def test_view_to_buy(spark, table_dir):
    assert_same_as_sql(behaviour.view_to_buy(spark, table_dir), table_dir, behaviour.VIEW_TO_BUY_SQL)


def test_billed_energy(spark, table_dir):
    assert_same_as_sql(billing.billed_energy_check(spark, table_dir), table_dir, billing.BILLED_ENERGY_CHECK_SQL)
