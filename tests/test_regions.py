"""Energy per region from stored points and changes, against a plain model."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tests.test_offsets import deliver
from tidemark.streaming.regions import consumption_by_region


def energy(text: str | None) -> Decimal:
    try:
        number = Decimal((text or "").strip())
    except InvalidOperation:
        return Decimal(0)
    return number if number.is_finite() else Decimal(0)


def modelled(table_dir: str) -> list[tuple]:
    points = {r["GZDBH"]: r for r in pq.read_table(f"{table_dir}/metering_points.parquet", columns=["GZDBH", "DQBM", "JFDL"]).to_pylist()}
    last: dict[str, dict] = defaultdict(dict)
    for m in sorted(pq.read_table(f"{table_dir}/change_messages.parquet").to_pylist(), key=lambda m: m["offset"]):
        try:
            row = json.loads(m["value"])
        except ValueError:
            continue
        if isinstance(row, dict) and len(row) >= 135 and row.get("GZDBH") is not None:
            last[row["GZDBH"]][m["topic"], m["partition"]] = (m["ts"], m["topic"], m["partition"], row)
    for key, messages in last.items():
        row = max(messages.values(), key=lambda m: m[:3])[3]
        points.pop(key, None)
        if row.get("eventType") in ("INSERT", "UPDATE"):
            points[key] = row
    found = defaultdict(list)
    for row in points.values():
        if row.get("DQBM") is not None:
            found[row["DQBM"]].append(energy(row.get("JFDL")))
    return sorted(((region, len(x), sum(x).quantize(Decimal("0.01"), ROUND_HALF_UP)) for region, x in found.items()), key=repr)


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_consumption_by_region(spark, request, name):
    table_dir = request.getfixturevalue(name)
    assert rows_of(consumption_by_region(spark, table_dir)) == modelled(table_dir)


def test_totals_outlast_restarts_and_reversed_offsets(spark, sf_dir, tmp_path):
    (tmp_path / "metering_points.parquet").symlink_to(f"{sf_dir}/metering_points.parquet")
    messages = pq.read_table(f"{sf_dir}/change_messages.parquet").to_pandas()
    assert deliver(spark, tmp_path, messages, consumption_by_region, "regions-restart")[-1] == modelled(sf_dir)
