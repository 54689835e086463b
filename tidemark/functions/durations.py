"""Durations given as text ("5 seconds", "1 hour") or as milliseconds."""

from __future__ import annotations

_UNITS_MS = {
    "millisecond": 1, "milliseconds": 1, "ms": 1,
    "second": 1000, "seconds": 1000, "s": 1000,
    "minute": 60_000, "minutes": 60_000, "min": 60_000,
    "hour": 3_600_000, "hours": 3_600_000, "h": 3_600_000,
    "day": 86_400_000, "days": 86_400_000, "d": 86_400_000,
}


def to_ms(duration: str | int) -> int:
    """Milliseconds in ``duration``; integers are taken as milliseconds already."""
    if isinstance(duration, int):
        return duration
    parts = duration.strip().split()
    if len(parts) != 2 or parts[1].lower() not in _UNITS_MS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(float(parts[0]) * _UNITS_MS[parts[1].lower()])
