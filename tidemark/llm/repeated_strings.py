"""Bytes of strings that already stand in an earlier document, or earlier in the same one.

A string of ``length`` bytes is repeated when it also starts earlier; its bytes
are removed. To decide this for the string at every byte, texts are first cut
into stretches. A stretch holds the neighbouring strings that share an anchor,
the place inside them whose hash is smallest; equal strings have equal anchors.
A stretch seen before is repeated as a whole, and one whose anchor no other
stretch shares has no repeated string. The rest is cut finer, down to
single strings.

These are indexed in batches, in order of the documents' ids. Each new batch
gets a suffix array (its distinct suffixes, sorted), which is merge-scanned
against the existing ones and keeps what is new. Arrays of equal size merge, so
their number grows with the logarithm of the batches'. Suffixes are compared by
a fingerprint of their first ``length`` bytes, which is all that matters here.

Null texts are empty. Texts shorter than a string keep all their bytes. Rows
that equal each other in id and text are one document and get the same result;
rows that share only the id follow each other by a hash of their texts. A null id comes first.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored_alone, stored_for_now
from tidemark.llm.words import BASE, SLICE_BYTES, mix, powers, signed, text_slices

#: Strings in one piece of the second cut.
PIECE = 8
KEY = ["owner", "twin"]  # an id, the least number for null, and a hash that tells rows with one id apart
SPANS = "array<struct<first_byte: long, n_bytes: long>>"
BYTE_HASHES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(BASE))
#: A run of strings as one number: first byte, anchor's distance from it, number of strings.
SHIFT_BITS, MANY_BITS = 12, 12


def packed(start: np.ndarray, shift: np.ndarray, many: np.ndarray) -> np.ndarray:
    return (start << (SHIFT_BITS + MANY_BITS)) | (shift << MANY_BITS) | many


def unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> (SHIFT_BITS + MANY_BITS), (run >> MANY_BITS) & ((1 << SHIFT_BITS) - 1), run & ((1 << MANY_BITS) - 1)


class Hashes:
    """Hashes of any stretch of the data, from running sums."""

    def __init__(self, data: np.ndarray):
        bits = max(22, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[data] * powers(BASE, bits)[:len(data)], out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 1 << 64), bits)

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.inverse[first])


def segments(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, first byte, data, offsets): slices of texts; a very long text comes in parts that overlap by a string."""
    for row, data, offsets in text_slices(column):
        if len(data) <= SLICE_BYTES:
            yield row, 0, data, offsets
        else:
            for at in range(0, len(data), SLICE_BYTES):
                part = data[at:at + SLICE_BYTES + length - 1]
                yield row, at, part, np.array([0, len(part)])


def anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first byte in the data, anchor's distance, number of strings, anchor hash, hash of all) of every stretch."""
    anchor_bytes = max(1, length // 4)
    choices = length - anchor_bytes + 1
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    hashes = Hashes(data)
    places = np.arange(len(data) - anchor_bytes + 1)
    anchors = hashes.between(places, places + anchor_bytes)
    least, width = (anchors & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), 1
    while 2 * width <= choices:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < choices:
        least = np.minimum(least[:width - choices], least[choices - width:])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(chosen)] == text[length - 1:]
    change = np.flatnonzero((chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1]) | (text[1:len(chosen)] != text[:len(chosen) - 1])) + 1
    first, last = np.append(0, change), np.append(change, len(chosen)) - 1
    first, last = first[whole[first]], last[whole[first]]
    shift = chosen[first] - first
    inside = hashes.between(first, last + length) + mix((shift << MANY_BITS | last - first).astype(np.uint64))
    return text[first], first, shift, last - first + 1, anchors[chosen[first]], inside


def cut_finer(hashes: Hashes, start: np.ndarray, shift: np.ndarray, many: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Runs of strings cut at multiples of ``width`` before the anchor: (run, first byte, anchor's distance, number, hash of
    what all strings of a whole piece share, hash of all)."""
    run = np.repeat(np.arange(len(start)), many)
    within = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    place, distance = start[run] + within, shift[run] - within
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (distance[1:] // width != distance[:-1] // width)
    first = np.flatnonzero(new)
    number = np.diff(np.append(first, len(run)))
    first_place, distance = place[first], distance[first]
    piece = (distance // PIECE) * PIECE
    anchor = first_place + distance
    core = hashes.between(anchor - piece, anchor - piece - PIECE + 1 + length) + mix(piece.astype(np.uint64))
    inside = hashes.between(first_place, first_place + number - 1 + length) + mix((distance << MANY_BITS | number).astype(np.uint64))
    return run[first], first_place, distance, number, core, inside


def pieces(documents: DataFrame, length: int, width: int | None = None) -> DataFrame:
    """(shared, inside, doc_id, twin, run): stretches of whole texts, or pieces of the texts' ``runs``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if width:
                ends = batch["runs"].offsets.to_numpy()
                runs = batch["runs"].values.to_numpy(zero_copy_only=False)
            for row, at, data, offsets in segments(batch["text"], length):
                if width:
                    many = np.diff(ends[row:row + len(offsets)])
                    text = np.repeat(np.arange(len(many)), many)
                    start, shift, number = unpacked(runs[ends[row]:ends[row + len(many)]])
                    mine = (start >= at) & (start - at < SLICE_BYTES) if len(offsets) == 2 else slice(None)
                    text, start, shift, number = text[mine], start[mine], shift[mine], number[mine]
                    if not len(text):
                        continue
                    run, *found = cut_finer(Hashes(data), start - at + offsets[text], shift, number, length, width)
                    text = text[run]
                else:
                    text, *found = anchored(data, offsets, length)
                first, shift, number, shared, inside = found
                own = pa.array(row + text)
                yield pa.record_batch([pa.array(signed(shared)), pa.array(signed(inside)), batch["owner"].take(own), batch["twin"].take(own),
                                       pa.array(packed(first - offsets[text] + at, shift, number))], ["shared", "inside", *KEY, "run"])
    columns = ["text", *KEY, *(["runs"] if width else [])]
    return documents.select(*columns).mapInArrow(read, "shared long, inside long, owner long, twin long, run long")


def first_places(found: DataFrame) -> DataFrame:
    """The earliest place of each distinct piece."""
    return found.groupBy("shared", "inside").agg(F.min(F.struct(*KEY, "run")).alias("at")).select("shared", "inside", "at.*")


def firsts_and_open(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The earliest place of each distinct piece; and of these, the pieces that share a part with
    different ones, and so may hold a repeated string."""
    with stored_for_now(first_places(found), "pieces") as firsts:
        several = firsts.groupBy("shared").agg(F.min("inside").alias("low"), F.max("inside").alias("high")).where("low < high")
        several = stored_alone(several.select("shared"), "shared-parts")
        return (stored_alone(firsts.select(*KEY, "run"), "first-places"),
                stored_alone(firsts.join(several, "shared", "left_semi").select(*KEY, "run"), "open-pieces"))


def remaining(text: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each text without those that finer ones replace; these are listed again with all bits turned."""
    sign, runs = np.where(runs < 0, -1, 1), np.where(runs < 0, ~runs, runs)
    order = np.lexsort((runs, text))
    text, runs, sign = text[order], runs[order], sign[order]
    heads = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (runs[1:] != runs[:-1]))[:len(runs)])
    kept = heads[np.add.reduceat(sign, heads) > 0] if len(heads) else heads
    return text[kept], runs[kept]


def runs_by_text(found: DataFrame) -> DataFrame:
    return found.groupBy(*KEY).agg(F.collect_list("run").alias("runs"))


def beside_texts(documents: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Adds the runs of each text; texts without any have null, or leave with an inner join."""
    return documents.join(runs, KEY, how)


class SuffixLevels:
    """Suffix arrays of all batches so far, each twice as large as the next or more."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def array(suffixes: DataFrame) -> DataFrame:
        return stored_alone(suffixes.repartition("shared", "inside").sortWithinPartitions("shared", "inside"), "suffix-array")

    def add(self, batch: DataFrame) -> None:
        """Index the suffixes of later documents; those that an array holds already are repeats and stay out."""
        new = first_places(batch)
        for _, level in self.levels:
            new = new.join(level.select("shared", "inside").hint("merge"), ["shared", "inside"], "left_anti")
        self.levels.append((1, self.array(new)))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, late), (_, early) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self.array(early.union(late))))

    def suffixes(self) -> DataFrame:
        """Every distinct suffix at its earliest place."""
        found = self.levels[0][1]
        for _, level in self.levels[1:]:
            found = found.union(level)
        return found


def removed(offsets: np.ndarray, text: np.ndarray, start: np.ndarray, many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, end) of what the strings outside the given runs cover, joined where they meet."""
    sizes = np.diff(offsets)
    ends = np.maximum(sizes - length + 1, 0)  # no whole string starts from here on
    first = np.concatenate([start + offsets[text], ends + offsets[:-1]])
    last = np.concatenate([start + many + offsets[text], offsets[1:]])
    order = np.lexsort((last, first))
    first, last = first[order], np.maximum.accumulate(np.append(0, last[order]))
    gap = np.flatnonzero(first > last[:-1])
    begin, end = last[gap], first[gap] + length - 1
    owner = np.searchsorted(offsets, begin, "right") - 1
    heads = np.flatnonzero(np.append(True, (begin[1:] > end[:-1]) | (owner[1:] != owner[:-1]))[:len(begin)])
    begin, end, owner = begin[heads], end[np.append(heads[1:], len(end))[:len(heads)] - 1], owner[heads]
    return owner, begin - offsets[owner], end - offsets[owner]


def without_repeats(documents: DataFrame, length: int = 100, batches: int = 4) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: the repeated bytes' spans, and the text's other bytes."""
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1 << 63)).alias("owner"))
    shared_ids = rows.groupBy("owner").count().where("count > 1")
    rows = rows.withColumn("twin", F.lit(0).cast("long") if shared_ids.isEmpty() else F.xxhash64("text"))

    whole, open_runs = firsts_and_open(pieces(rows, length))
    finer, finer_open = firsts_and_open(pieces(beside_texts(rows, runs_by_text(open_runs), "inner"), length, PIECE))
    suffixes = stored_alone(pieces(beside_texts(rows, runs_by_text(finer_open), "inner"), length, 1), "suffixes")
    bounds = sorted(set(suffixes.approxQuantile("owner", [k / batches for k in range(1, batches)], 0.01)))
    levels = SuffixLevels()
    later = [F.lit(True), *(F.col("owner") > bound for bound in bounds), F.lit(False)]
    for own, after in zip(later, later[1:]):
        levels.add(suffixes.where(own & ~after))

    runs = levels.suffixes().select(*KEY, "run")
    for found, replaced in ((whole, open_runs), (finer, finer_open)):
        runs = runs.union(found).union(replaced.select(*KEY, F.bitwise_not("run")))
    runs = runs_by_text(runs)
    kinds = pa.list_(pa.struct([("first_byte", pa.int64()), ("n_bytes", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch["runs"].fill_null([])
            ends, values = listed.offsets.to_numpy(), listed.values.to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch["text"]):
                many = np.diff(ends[row:row + len(offsets)])
                text, own = remaining(np.repeat(np.arange(len(many)), many), values[ends[row]:ends[row + len(many)]])
                start, _, number = unpacked(own)
                spans: list[list[dict]] = [[] for _ in many]
                kept = [[] for _ in many]
                done = offsets[:-1].tolist()
                for text, first, end in zip(*(x.tolist() for x in removed(offsets, text, start, number, length))):
                    spans[text].append({"first_byte": first, "n_bytes": end - first})
                    kept[text].append(data[done[text]:offsets[text] + first])
                    done[text] = int(offsets[text]) + end
                rest = [b"".join([*parts, data[at:end]]) for parts, at, end in zip(kept, done, offsets[1:].tolist())]
                yield pa.record_batch([batch["doc_id"].slice(row, len(many)), pa.array(np.diff(offsets)), pa.array(spans, kinds), pa.array(rest, pa.binary())],
                                      ["doc_id", "n_bytes", "spans", "kept"])
    return beside_texts(rows, runs, "left").select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id long, n_bytes long, spans {SPANS}, kept binary")
