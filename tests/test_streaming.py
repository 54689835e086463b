"""Streaming jobs across micro-batches and a restart: the job is stopped after
part of the input, restarted with the same run id once the rest has arrived,
and its final output must equal the batch job over the whole input."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tidemark.plans import behaviour, devices
from tidemark.streaming import jobs as streams


def split_by_time(src: str, dst_dir, table: str, ts: str, parts: int = 3, key=None):
    """Write the table as ``parts`` files cut at time quantiles, earliest first."""
    t = pq.read_table(src).to_pandas()
    if key is not None:
        t = t.assign(_t=t[ts].map(key))
        ts = "_t"
    t = t.sort_values(ts, kind="stable")
    cuts = [t[ts].quantile(i / parts, interpolation="lower") for i in range(1, parts)]
    pieces, lo = [], None
    for c in cuts + [None]:
        sel = t[(t[ts] > lo) if lo is not None else t[ts].notna()]
        sel = sel[sel[ts] <= c] if c is not None else sel
        pieces.append(sel.drop(columns=[c for c in ["_t"] if c in sel.columns]))
        lo = c
    names = [f"{table}.parquet"] + [f"{table}.part-{i}.parquet" for i in range(1, parts)]
    return [(dst_dir / n, p) for n, p in zip(names, pieces)]


def test_graded_runs_stream_over_several_batches(spark, sf_dir, tmp_path):
    # Lines are cut by their hour text, so later files carry later hours.
    pieces = split_by_time(f"{sf_dir}/device_lines.parquet", tmp_path, "device_lines", "line", parts=3,
                           key=lambda line: (line.split(",") + ["", ""])[1])
    sizes = [len(p) for _, p in pieces]
    assert min(sizes) > 0
    for path, frame in pieces:
        frame.to_parquet(path, index=False)
    got = streams.graded_runs_stream(spark, str(tmp_path), max_files=1)
    assert rows_of(got) == rows_of(devices.graded_runs(spark, sf_dir))


def test_reconciliation_restart_equals_batch(spark, sf_dir, tmp_path):
    orders = pq.read_table(f"{sf_dir}/order_events.parquet").to_pandas()
    receipts = pq.read_table(f"{sf_dir}/receipts.parquet").to_pandas()
    cuts = [orders["ts"].quantile(q, interpolation="lower") for q in (0.33, 0.66)]
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    result = None
    for i, (lo, hi) in enumerate(bounds):
        suffix = ".parquet" if i == 0 else f".part-{i}.parquet"
        for name, frame, scale in (("order_events", orders, 1), ("receipts", receipts, 1000)):
            keep = frame["ts"].notna()
            if lo is not None:
                keep &= frame["ts"] > lo * scale
            if hi is not None:
                keep &= frame["ts"] <= hi * scale
            frame[keep].to_parquet(tmp_path / f"{name}{suffix}", index=False)
        result = streams.payment_reconciliation_stream(spark, str(tmp_path), run_id="restart-reconcile",
                                                       close=i == len(bounds) - 1, max_files=1)
    assert rows_of(result) == rows_of(behaviour.payment_reconciliation(spark, sf_dir))


def test_reconciliation_keeps_only_waiting_transactions(spark, tmp_path):
    from tidemark.session import job_folder

    # Made-up transactions: the receipt of "far" comes an hour after its payment.
    parts = [([("1", "pay", "near", 100), ("2", "pay", "far", 100), ("3", "pay", "twice", 101), ("3", "pay", "twice", 100)],
              [("near", "card", 100_500), ("alone", "card", 101_000)]),
             ([("4", "pay", "last", 3_700)], [("far", "card", 3_700_000), ("twice", "card", 3_700_000)])]
    for i, (orders, receipts) in enumerate(parts):
        end = ".parquet" if i == 0 else f".part-{i}.parquet"
        pd.DataFrame(orders, columns=["order_id", "action", "tx_id", "ts"]).to_parquet(tmp_path / f"order_events{end}", index=False)
        pd.DataFrame(receipts, columns=["tx_id", "pay_channel", "ts"]).to_parquet(tmp_path / f"receipts{end}", index=False)
        found = streams.payment_reconciliation_stream(spark, str(tmp_path), run_id="waiting-only", close=i == 1)
    assert rows_of(found) == [("alone", None, 101_000, "receipt_only"), ("far", 100_000, 3_700_000, "apart"), ("last", 3_700_000, None, "pay_only"),
                              ("near", 100_000, 100_500, "matched"), ("twice", 100_000, 3_700_000, "apart")]
    waiting = spark.read.parquet(f"{job_folder(spark, 'payment_reconciliation_stream', 'waiting-only')}/waiting")
    kept = {v: {r.tx_id for r in waiting.where(f"v = {v}").collect()} for v in (0, 1)}
    assert kept == {0: {"near", "far", "twice", "alone"}, 1: {"last", "far", "twice"}}


@pytest.mark.parametrize("table,ts,time,stream,item", [
    ("behavior_log", "ts", None, streams.hot_items_stream, "item_id"),
    ("access_log", "line", lambda line: pd.to_datetime(str(line).partition(" - - ")[2][:19], format="%d/%m/%Y:%H:%M:%S", errors="coerce"),
     streams.hot_urls_stream, "url"),
], ids=["hot_items_stream", "hot_urls_stream"])
def test_ranking_keeps_one_count_per_open_pane(spark, sf_dir, tmp_path, table, ts, time, stream, item):
    from tidemark.session import job_folder

    for path, frame in split_by_time(f"{sf_dir}/{table}.parquet", tmp_path, table, ts, parts=2, key=time):
        frame.to_parquet(path, index=False)
        stream(spark, str(tmp_path), run_id="open-panes", close=False)
    panes = spark.read.parquet(f"{job_folder(spark, stream.__name__, 'open-panes')}/panes").select("v", "_pane", item, "latest").toPandas()
    closed = panes[panes.v == 0].latest.max() - 2_000
    assert not panes.duplicated(["v", "_pane", item]).any()
    assert panes[panes.v == 0]._pane.min() + 3_600_000 <= closed < panes[panes.v == 1]._pane.min() + 3_600_000
