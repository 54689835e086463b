"""Streams over the sensor feed: where files end and a restart make no difference."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_as_sql, rows_of
from tidemark.plans import sensors
from tidemark.streaming import arrivals


def arriving(spark, sf_dir, folder, stream, order, parts=5):
    """The feed in files of uneven size, cut inside groups of readings that arrived together; the job restarts half-way."""
    feed = pq.read_table(f"{sf_dir}/sensor_readings.parquet").to_pandas().sort_values(order, kind="stable")
    if order == "ingest_ts":
        feed["ingest_ts"] = feed["ingest_ts"].dt.floor("3s")  # many readings arrive together
    cuts = [0, 7, len(feed) // 3 + 1, len(feed) // 2, len(feed) - 11, len(feed)]
    (folder / "whole").mkdir()
    feed.to_parquet(folder / "whole" / "sensor_readings.parquet", index=False)
    for k in range(parts):
        feed[cuts[k]:cuts[k + 1]].to_parquet(folder / ("sensor_readings.parquet" if k == 0 else f"sensor_readings.part-{k}.parquet"), index=False)
        if k in (2, parts - 1):
            last = {} if stream is arrivals.split_late_stream else {"close": k == parts - 1}
            result = stream(spark, str(folder), run_id="restart", max_files=1, **last)
    return result


@pytest.mark.parametrize("stream, sql", [(arrivals.split_late_stream, sensors.SPLIT_LATE_SQL),
                                         (arrivals.counts_with_lateness_stream, sensors.COUNTS_WITH_LATENESS_SQL)])
def test_lateness(spark, sf_dir, tmp_path, stream, sql):
    found = arriving(spark, sf_dir, tmp_path, stream, "ingest_ts")
    assert_same_as_sql(found, str(tmp_path / "whole"), sql)


def test_rising_alerts(spark, sf_dir, tmp_path):
    found = arriving(spark, sf_dir, tmp_path, arrivals.rising_alerts_stream, "ts")
    assert rows_of(found) == rows_of(sensors.rising_alerts_job(spark, sf_dir))


def test_a_timer_fires_without_another_reading(spark, tmp_path):
    # made-up readings: "a" rises and falls silent, "b" moves the watermark on
    rows = [("a", 1000, 1.0), ("a", 2000, 2.0), ("b", 1000, 5.0)]
    schema = "sensor_id string, ts long, temperature double, ingest_ts timestamp"
    for name, own in (("sensor_readings.parquet", rows), ("sensor_readings.part-1.parquet", [("b", 10_000_000, 5.0)])):
        frame = spark.createDataFrame([(*row, None) for row in own], schema).toPandas()
        frame.to_parquet(tmp_path / name, index=False, coerce_timestamps="us")
    found = arrivals.rising_alerts_stream(spark, str(tmp_path), close=False, max_files=1)
    assert rows_of(found) == [("a", 3000)]
