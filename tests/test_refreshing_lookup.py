"""The metering-point lookup of a stream, while its table changes."""

from __future__ import annotations

import pandas as pd
import pytest

from tidemark.streaming.jobs import RefreshingLookup


def write_points(folder, *keys: str) -> None:
    pd.DataFrame({"GZDBH": list(keys)}).to_parquet(folder / "points.parquet", index=False)


@pytest.mark.parametrize("ttl_s, seen", [(0, {"2", "3"}), (3600, {"1", "2"})])
def test_lookup_sees_table_changes_once_its_time_is_up(spark, tmp_path, ttl_s, seen):
    write_points(tmp_path, "1", "2")
    lookup = RefreshingLookup(spark, str(tmp_path / "points.parquet"), "GZDBH", ttl_s)
    assert {r._k for r in lookup.keys().collect()} == {"1", "2"}
    write_points(tmp_path, "2", "3")
    assert {r._k for r in lookup.keys().collect()} == seen
