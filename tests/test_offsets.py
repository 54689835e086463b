"""Streams over the change topic when offsets arrive in reverse, copies come
late and the job restarts: every message counts exactly once."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tidemark.plans import billing
from tidemark.streaming import offsets


@pytest.fixture(scope="module")
def messages(sf_dir):
    return pq.read_table(f"{sf_dir}/change_messages.parquet").to_pandas()


def deliver(spark, folder, messages, stream, run_id):
    """The last third of the offsets, then the middle with copies of the last, then the first with copies of all."""
    cuts = [messages["offset"].quantile(q) for q in (1 / 3, 2 / 3)]
    parts = [messages[messages["offset"] > cuts[1]], messages[messages["offset"] > cuts[0]], messages]
    results = []
    for k, part in enumerate(parts):
        part.to_parquet(folder / ("change_messages.parquet" if k == 0 else f"change_messages.part-{k}.parquet"), index=False)
        if k:  # the first run meets two files, the second resumes
            results.append(stream(spark, str(folder), run_id=run_id, max_files=1))
            results[-1] = rows_of(results[-1])
    return results


@pytest.mark.parametrize("stream, batch", [(offsets.status_histogram_stream, billing.status_histogram),
                                           ])
def test_every_message_counts_once(spark, sf_dir, tmp_path, messages, stream, batch):
    assert deliver(spark, tmp_path, messages, stream, f"reverse-{stream.__name__}")[-1] == rows_of(batch(spark, sf_dir))


def wanted(messages) -> dict[tuple, str]:
    """Text of each inserted message with status 90, by its place in the topic."""
    found = {}
    for topic, partition, offset, value in zip(messages["topic"], messages["partition"], messages["offset"], messages["value"]):
        try:
            fields = json.loads(value)
        except ValueError:
            continue
        if isinstance(fields, dict) and fields.get("eventType") == "INSERT" and fields.get("HSZTDM") == "90":
            found[topic, partition, offset] = value
    return found


def test_forwarded_messages(spark, tmp_path, messages):
    first, last = deliver(spark, tmp_path, messages, offsets.status_90_to_topic_stream, "reverse-forward")
    assert set(first) <= set(last)
    assert last == sorted(((*place, "topic_HSZTDM_90", value) for place, value in wanted(messages).items()), key=repr)


def test_numbers_stay_and_leave_no_gap(spark, tmp_path, messages):
    first, last = deliver(spark, tmp_path, messages, offsets.status_90_running_count_stream, "reverse-count")
    assert set(first) <= set(last)
    assert sorted(row[-1] for row in last) == list(range(1, len(last) + 1))
    assert {row[:3]: row[3] for row in last} == {place: json.loads(value).get("GZDBH") for place, value in wanted(messages).items()}


def test_ranges_join_up_as_gaps_close(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_OFFSETS", 10)
    seen = offsets.SeenOffsets(spark, str(tmp_path / "seen"))
    arrivals = [[0, 1, 2, 5, 12], [3, 3, 9, 11], [4, 6, 7, 8, 10]]
    for batch_id, own in enumerate(arrivals):
        frame = spark.createDataFrame([("t", 0, offset) for offset in own], "topic string, partition int, offset long")
        again = frame.union(spark.createDataFrame([("t", 0, 0)], frame.schema)) if batch_id else frame
        assert sorted(r.offset for r in seen.unseen(again, batch_id).collect()) == sorted(set(own))
        seen.record(again, batch_id)
    assert sorted((r.first, r.last) for r in seen.ranges.latest().select("first", "last").collect()) == [(0, 9), (10, 12)]
