"""Word hashes of whole Arrow text columns, computed with numpy.

Texts are read from the column's UTF-8 buffer in slices of a few MB (or one
text, if it is longer), so memory stays small however many rows a batch holds.
A word's hash depends on its bytes alone and is the same on every machine.
ASCII capitals count as their small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15

#: Bytes of words that white space separates.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[first:last + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    letters[0x41:0x5B] += np.uint64(0x20)
    return mix((letters + np.uint64(1)) * np.uint64(BASE))


BYTE_VALUES = byte_values()


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, 1, ... 2**bits - 1, modulo 2**64."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the rows' texts in them) of each slice; null texts are empty."""
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each text's first word (one entry more than texts)."""
    inside = word_bytes[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    return starts, np.flatnonzero(inside & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in order, and each text's first word (one entry more than texts)."""
    starts, ends, first = word_bounds(data, offsets, word_bytes)
    bits = max(21, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, bits)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), bits)[starts]), first


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive words."""
    many = max(0, len(hashes) - n + 1)
    joined = hashes[:many]
    for k in range(1, n):
        joined = mix(joined * np.uint64(BASE) + hashes[k:k + many])
    return joined


def shingles_by_text(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of the text's n-word runs in order); a text with fewer words, but some, is one run."""
    for row, data, offsets in text_slices(column):
        hashes, first = word_hashes(data, offsets, SPACED)
        runs = runs_of(hashes, n)
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            yield row + k, runs[a:b - n + 1] if b - a >= n else runs_of(hashes[a:b], b - a) if b > a else hashes[:0]


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)
