"""A pair of outputs: rows that passed and rows set aside."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Split(NamedTuple):
    """Main output and the side output of rows that were set aside."""

    rows: DataFrame
    rejected: DataFrame
