"""Column expressions: time arithmetic, string hashes and lenient parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM. None of it depends on the session
time zone: epoch values are converted with explicit UTC rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a ``timestamp`` column."""
    return F.unix_millis(_col(ts))


def ntz_as_utc(ts: str | Column) -> Column:
    """Read a ``timestamp_ntz`` wall clock as UTC, giving a ``timestamp``."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_NTZ_EPOCH}, {_sql(ts)})")
    return F.timestamp_micros(micros)


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def floor_to(x: str | Column, step: int) -> Column:
    """Greatest multiple of ``step`` not above ``x`` (exact integer arithmetic)."""
    x = _col(x)
    return x - F.pmod(x, F.lit(step))


def ceil_to(x: str | Column, step: int) -> Column:
    """Least multiple of ``step`` not below ``x``."""
    x = _col(x)
    return x + F.pmod(-x, F.lit(step))


def tumbling_end(ts_ms: str | Column, size_ms: int) -> Column:
    """End, in epoch ms, of the epoch-aligned window ``[end - size, end)`` holding ``ts_ms``."""
    return floor_to(ts_ms, size_ms) + F.lit(size_ms)


def pane_window_ends(pane_start_ms: str | Column, pane_ms: int, size_ms: int,
                     slide_ms: int) -> Column:
    """Ends of every sliding window ``[s, s + size)`` (s a multiple of ``slide``)
    that contains the whole pane ``[pane_start, pane_start + pane)``.

    ``pane`` must divide both size and slide; every row of a pane then belongs
    to exactly these windows, so rows can be counted per pane first and the
    counts expanded, instead of expanding every row.
    """
    p = _col(pane_start_ms)
    first_end = ceil_to(p + F.lit(pane_ms - size_ms), slide_ms) + F.lit(size_ms)
    last_end = floor_to(p, slide_ms) + F.lit(size_ms)
    return F.sequence(first_end, last_end, F.lit(slide_ms).cast("long"))


def date_of_epoch_seconds(ts_s: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(ts_s) / 86400).cast("int"))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """Parse text with a datetime pattern as a UTC wall clock; null when it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def _wrapped_polynomial_hash(text: Column, multiplier: int, modulus: int) -> Column:
    def step(h: Column, unit: Column) -> Column:
        return F.pmod(h * F.lit(multiplier) + unit, F.lit(modulus))

    def add(h: Column, char: Column) -> Column:
        code = F.ascii(char).cast("long")
        beyond = code - 0x10000  # such characters are two UTF-16 units
        return F.when(code < 0x10000, step(h, code)).otherwise(
            step(step(h, F.shiftright(beyond, 10) + 0xD800), beyond.bitwiseAND(F.lit(0x3FF)) + 0xDC00))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add)


def java_string_hash(text: str | Column) -> Column:
    """Java's ``String.hashCode``: ``h = 31*h + char``, 32-bit signed wrap-around.

    Characters are taken as UTF-16 code units. Null text hashes as the empty
    string, 0.
    """
    text = F.coalesce(_col(text), F.lit(""))
    unsigned = F.when(F.length(text) == 0, F.lit(0).cast("long")).otherwise(
        _wrapped_polynomial_hash(text, 31, 1 << 32))
    return F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)


def multiplicative_hash(text: str | Column, multiplier: int, bits: int) -> Column:
    """Low ``bits`` bits of ``h = h*multiplier + char`` over the text, from 0.

    The low bits of the 32-bit wrapped value equal the value taken modulo
    ``2**bits`` throughout, so the arithmetic never overflows.
    """
    text = _col(text)
    return F.when(F.length(text) == 0, F.lit(0).cast("long")).otherwise(
        _wrapped_polynomial_hash(text, multiplier, 1 << bits))


def lenient_decimal(text: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """Text read as a decimal number; empty, null or non-numeric text gives null."""
    return F.trim(_col(text)).try_cast(f"decimal({precision},{scale})")


def whole_number(text: str | Column) -> Column:
    """Text read as a whole number (optional sign and digits); anything else gives null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]{1,38}\z"), t.try_cast("decimal(38,0)"))
