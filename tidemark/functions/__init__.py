"""Column expressions shared by the operators."""

from tidemark.functions.columns import (
    ceil_to,
    date_of_epoch_seconds,
    epoch_ms,
    floor_to,
    java_string_hash,
    lenient_decimal,
    multiplicative_hash,
    ntz_as_utc,
    pane_window_ends,
    parse_utc,
    tumbling_end,
    whole_number,
)

__all__ = [
    "ceil_to", "date_of_epoch_seconds", "epoch_ms", "floor_to", "java_string_hash",
    "lenient_decimal", "multiplicative_hash", "ntz_as_utc", "pane_window_ends",
    "parse_utc", "tumbling_end", "whole_number",
]
