"""Keyed state machines for streams, run with ``applyInPandasWithState``.

Each function receives one key's new rows of a micro-batch (or a timeout)
and its state, and returns output rows. Timers are event-time timeouts: a
state is revisited once the watermark passes the earliest pending deadline,
and rows behind the watermark never reach the function, so everything at
or before the watermark is settled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

DAY_MS = 86_400_000

BLACKLIST_OUTPUT = StructType([
    StructField("kind", StringType()),
    StructField("user_id", LongType()),
    StructField("ad_id", LongType()),
    StructField("day", DateType()),
    StructField("clicks", LongType()),
    StructField("passed", LongType()),
    StructField("warned", BooleanType()),
    StructField("dropped", LongType()),
    StructField("warn_ts", LongType()),
])


ORDER_OUTPUT = StructType([
    StructField("order_id", StringType()),
    StructField("create_ts", LongType()),
    StructField("outcome", StringType()),
    StructField("pay_ts", LongType()),
])


RUNS_STATE = StructType([
    StructField("ts", ArrayType(LongType())),
    StructField("value", ArrayType(LongType())),
    StructField("open_level", ArrayType(StringType())),
    StructField("open_last", ArrayType(LongType())),
    StructField("open_start", ArrayType(LongType())),
    StructField("open_len", ArrayType(LongType())),
])
RUNS_OUTPUT = StructType([
    StructField("device", StringType()),
    StructField("level", StringType()),
    StructField("start_ms", LongType()),
    StructField("end_ms", LongType()),
    StructField("length", LongType()),
])


def graded_run_tracker(grade, min_len: dict[str, int], step_ms: int):
    """Per device: buffer out-of-order readings, settle those at or before the
    watermark in (time, value) order, and extend one open run per severity
    level; a reading whose time is not exactly one step after the level's
    previous reading starts a new run. Alerts are emitted once, when settled."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (device,) = key
        buf: list[tuple[int, int]] = []
        runs: dict[str, list[int]] = {}
        if state.exists:
            ts, val, lv, last, start, length = state.get
            buf = list(zip(ts, val))
            runs = {lv[i]: [last[i], start[i], length[i]] for i in range(len(lv))}
        if not state.hasTimedOut:
            for pdf in batches:
                buf.extend(zip((int(t) for t in pdf["ts_ms"]), (int(v) for v in pdf["value"])))
        wm = state.getCurrentWatermarkMs()
        buf.sort()
        settled = [e for e in buf if e[0] <= wm]
        pending = [e for e in buf if e[0] > wm]
        alerts = []
        for t, v in settled:
            level = grade(v)
            if level is None:
                continue
            run = runs.get(level)
            if run is not None and t - run[0] == step_ms:
                run[0], run[2] = t, run[2] + 1
            else:
                run = [t, t, 1]
                runs[level] = run
            if run[2] >= min_len[level]:
                alerts.append((device, level, run[1], t, run[2]))
        levels = sorted(runs)
        state.update(([e[0] for e in pending], [e[1] for e in pending], levels,
                      [runs[k][0] for k in levels], [runs[k][1] for k in levels], [runs[k][2] for k in levels]))
        if pending:
            state.setTimeoutTimestamp(min(e[0] for e in pending))
        if alerts:
            yield pd.DataFrame(alerts, columns=[f.name for f in RUNS_OUTPUT])

    return step


BLACKLIST_SLOT_STATE = StructType([
    StructField("user_id", ArrayType(LongType())),
    StructField("ad_id", ArrayType(LongType())),
    StructField("day", ArrayType(LongType())),
    StructField("clicks", ArrayType(LongType())),
    StructField("earliest", ArrayType(ArrayType(LongType()))),
    StructField("warned", ArrayType(BooleanType())),
])
_GROUP = ["user_id", "ad_id", "day"]


def blacklist_slots(limit: int):
    """The click blacklist with many (user, ad, day) groups per state slot.

    Groups are hashed into a fixed number of slots; each slot's state holds
    the open groups' counters column-wise, and every call updates all its
    groups with vectorised pandas operations, so Python runs once per slot
    and micro-batch rather than once per group. Per group: the click count,
    the ``limit`` earliest click times, and whether the warning has gone out.
    A group's final row is emitted, and the group dropped, once the watermark
    has passed the end of its day. The slot's timer is its earliest open day end.
    """

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        if state.exists:
            uid, ad, day, clicks, earliest, warned = state.get
            groups = pd.DataFrame({"user_id": uid, "ad_id": ad, "day": day, "clicks": clicks,
                                   "earliest": [list(e) for e in earliest], "warned": warned})
        else:
            groups = pd.DataFrame({"user_id": pd.Series(dtype="int64"), "ad_id": pd.Series(dtype="int64"),
                                   "day": pd.Series(dtype="int64"), "clicks": pd.Series(dtype="int64"),
                                   "earliest": pd.Series(dtype="object"), "warned": pd.Series(dtype="bool")})
        frames = [] if state.hasTimedOut else [b for b in batches if len(b)]
        out = []
        if frames:
            new = pd.concat(frames, ignore_index=True)[["user_id", "ad_id", "day_n", "ts"]].rename(
                columns={"day_n": "day"})
            old_times = groups[_GROUP + ["earliest"]].explode("earliest").dropna().rename(
                columns={"earliest": "ts"})
            times = pd.concat([old_times.astype({"ts": "int64"}), new[_GROUP + ["ts"]]], ignore_index=True)
            first = (times.sort_values("ts", kind="stable").groupby(_GROUP, sort=False).head(limit)
                          .groupby(_GROUP, sort=False)["ts"].agg(list).rename("earliest"))
            counts = new.groupby(_GROUP, sort=False).size().rename("new_clicks")
            merged = groups.drop(columns=["earliest"]).set_index(_GROUP).join(
                counts, how="outer").join(first, how="left").reset_index()
            merged["clicks"] = merged["clicks"].fillna(0).astype("int64") + merged["new_clicks"].fillna(0).astype("int64")
            merged["warned"] = merged["warned"].astype("boolean").fillna(False).astype(bool)
            groups = merged.drop(columns=["new_clicks"])
            newly = groups[(groups["clicks"] >= limit) & ~groups["warned"]]
            if len(newly):
                out.append(_blacklist_rows(newly, "warning", limit))
                groups.loc[newly.index, "warned"] = True
        day_end = (groups["day"] + 1) * DAY_MS
        done = groups[day_end <= wm]
        if len(done):
            out.append(_blacklist_rows(done, "final", limit))
        groups = groups[day_end > wm]
        if len(groups):
            state.update((groups["user_id"].tolist(), groups["ad_id"].tolist(), groups["day"].tolist(),
                          groups["clicks"].tolist(), [list(map(int, e)) for e in groups["earliest"]],
                          groups["warned"].tolist()))
            state.setTimeoutTimestamp(int(((groups["day"] + 1) * DAY_MS).min()))
        elif state.exists:
            state.remove()
        for frame in out:
            yield frame

    return step


def _blacklist_rows(groups: pd.DataFrame, kind: str, limit: int) -> pd.DataFrame:
    clicks = groups["clicks"].astype("int64")
    warn_ts = [int(e[limit - 1]) if c >= limit else None for e, c in zip(groups["earliest"], clicks)]
    return pd.DataFrame({
        "kind": kind, "user_id": groups["user_id"].astype("int64").values,
        "ad_id": groups["ad_id"].astype("int64").values,
        "day": pd.to_datetime(groups["day"].astype("int64"), unit="D").dt.date.values,
        "clicks": clicks.values, "passed": clicks.clip(upper=limit - 1).values,
        "warned": (clicks >= limit).values, "dropped": (clicks - limit).clip(lower=0).values,
        "warn_ts": pd.array(warn_ts, dtype="Int64")})


ORDER_SLOT_STATE = StructType([
    StructField("order_id", ArrayType(StringType())),
    StructField("ts", ArrayType(LongType())),
    StructField("action", ArrayType(StringType())),
    StructField("tx_id", ArrayType(StringType())),
])


def order_timeout_slots(within_s: int, start: str = "create", end: str = "pay"):
    """Order timeouts with many orders per state slot, updated with vectorised
    pandas code. Each slot buffers the events of its orders in flight; once
    the watermark passes a creation's deadline, the creation is decided from
    the order's very next event (events ordered by time, action, transaction
    id with nulls first; copies counted once): success when it is a payment
    within the deadline, a timeout when nothing comes in time, nothing when
    another event comes first. Decided creations and the events before them
    are dropped, so a slot holds only orders still in flight."""
    columns = ["order_id", "ts", "action", "tx_id"]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        wm_s = wm / 1000.0
        frames = []
        if state.exists:
            frames.append(pd.DataFrame(dict(zip(columns, state.get))))
        if not state.hasTimedOut:
            frames += [b[columns] for b in batches if len(b)]
        if not frames:
            return
        ev = pd.concat(frames, ignore_index=True).astype({"ts": "int64"})
        ev["tx_id"] = ev["tx_id"].where(ev["tx_id"].notna(), None)
        ev = ev.drop_duplicates(columns)
        ev["_has_tx"] = ev["tx_id"].notna()
        ev = ev.sort_values(["order_id", "ts", "action", "_has_tx", "tx_id"], kind="stable",
                            na_position="first").reset_index(drop=True)
        by_order = ev.groupby("order_id", sort=False)
        nxt_ts = by_order["ts"].shift(-1)
        nxt_action = by_order["action"].shift(-1)
        is_start = ev["action"] == start
        decided = is_start & (ev["ts"] + within_s <= wm_s)
        in_time = nxt_ts.notna() & ((nxt_ts - ev["ts"]) < within_s)
        success = decided & in_time & (nxt_action == end)
        timeout = decided & ~in_time
        out = pd.DataFrame({
            "order_id": ev["order_id"][success | timeout],
            "create_ts": ev["ts"][success | timeout].astype("int64"),
            "outcome": ["success" if s else "TimeOut" for s in success[success | timeout]],
            "pay_ts": pd.array(nxt_ts[success | timeout].where(success[success | timeout]), dtype="Int64")})
        pos = by_order.cumcount()
        last_decided = pos.where(decided).groupby(ev["order_id"]).transform("max")
        after_decided = last_decided.isna() | (pos > last_decided)
        undecided_start = is_start & ~decided
        seen_undecided = undecided_start.astype(int).groupby(ev["order_id"]).cumsum() > 0
        keep = after_decided & (seen_undecided | (ev["ts"] > wm_s))
        rest = ev[keep]
        if len(rest):
            state.update((rest["order_id"].tolist(), rest["ts"].astype("int64").tolist(),
                          rest["action"].tolist(), [None if x is None else str(x) for x in rest["tx_id"]]))
            wake = ((rest["ts"] + within_s) * 1000).where(rest["action"] == start, rest["ts"] * 1000)
            state.setTimeoutTimestamp(int(wake[wake > wm].min()))
        elif state.exists:
            state.remove()
        if len(out):
            yield out

    return step


RISE_STATE = StructType([
    StructField("ts", ArrayType(LongType())),
    StructField("value", ArrayType(DoubleType())),
    StructField("last", DoubleType()),
    StructField("deadline", LongType()),
])
RISE_OUTPUT = StructType([
    StructField("sensor_id", StringType()),
    StructField("alert_ts", LongType()),
])


def rise_timer(duration_ms: int):
    """Per sensor: a rise arms a deadline unless one is armed, a fall disarms
    it, and it fires once the watermark has passed it. Readings wait until
    the watermark passes them, and are then taken in order of (time, value)."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, last, deadline = [], None, None
        if state.exists:
            times, values, last, deadline = state.get
            waiting = list(zip(times, values))
        if not state.hasTimedOut:
            for rows in batches:
                waiting += zip(rows["ts"].tolist(), rows["temperature"].tolist())
        watermark = state.getCurrentWatermarkMs()
        waiting.sort()
        settled = bisect_right(waiting, watermark, key=lambda reading: reading[0])
        fired = []
        for ts, value in waiting[:settled]:
            if deadline is not None and ts >= deadline:
                fired.append(deadline)
                deadline = None
            if last is not None and value > last and deadline is None:
                deadline = ts + duration_ms
            elif last is not None and value < last:
                deadline = None
            last = value
        if deadline is not None and deadline <= watermark:
            fired.append(deadline)
            deadline = None
        waiting = waiting[settled:]
        state.update(([ts for ts, _ in waiting], [value for _, value in waiting], last, deadline))
        wake = [ts for ts in (deadline, waiting[0][0] if waiting else None) if ts is not None]
        if wake:
            state.setTimeoutTimestamp(min(wake))
        if fired:
            yield pd.DataFrame({"sensor_id": key[0], "alert_ts": fired})

    return step
