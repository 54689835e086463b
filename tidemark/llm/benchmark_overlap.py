"""Verbatim benchmark passages in training texts, found with suffix arrays.

The training texts are indexed shard by shard (a few MB each) and every suffix
of every benchmark item is binary-searched in each shard. A suffix that
matches for a whole window gives the places of all its occurrences; matches
that continue each other are joined into the longest ones.

Words are runs of ASCII letters and digits and of characters beyond ASCII,
with A-Z in lower case. An item's windows are its runs of ``window``
consecutive words; an item of fewer words, but some, is one window. Only
training suffixes whose first words all occur in the benchmark can match, so
the suffix arrays leave the others out.

Items are the query set: they are read in blocks of at most ``BLOCK_WORDS``
words, each broadcast by itself. Null or blank texts and items have no words
and match nothing. Items without an id still match but are listed as null.
Repeated items count once by their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import ALPHANUMERIC, text_slices, word_hashes

BLOCK_WORDS = 2_000_000
MATCHES = "array<struct<item_id: string, first_word: int, n_words: int>>"


class ItemBlock:
    """Benchmark items as word numbers, grouped by window length."""

    def __init__(self, ids: list[str | None], texts: list[str], window: int):
        hashes, firsts, self.ids = [], [0], ids
        for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            found, first = word_hashes(data, offsets, ALPHANUMERIC)
            hashes.append(found)
            firsts += (first[1:] + firsts[-1]).tolist()
        words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        groups: dict[int, list] = {}
        for item, (a, b) in enumerate(zip(firsts, firsts[1:])):
            if b > a:
                size = min(window, b - a)
                groups.setdefault(size, []).extend((item, k - a, k) for k in range(a, b - size + 1))
        #: window length -> (item, place in the item, words) of every suffix long enough
        self.suffixes = {}
        for size, rows in groups.items():
            item, place, start = np.array(rows, np.int64).T
            self.suffixes[size] = item, place, numbers[start[:, None] + np.arange(size)] + 1

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the items' vocabulary; 0 if it is not there."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(window length, item, place in item, place in shard) of all windows that occur in a shard of texts."""
        stops = np.union1d(np.flatnonzero(words == 0), first[1:])
        known = np.flatnonzero(words)
        length = stops[np.searchsorted(stops, known, "right")] - known if len(known) else known
        for size, (item, place, patterns) in self.suffixes.items():
            suffixes = known[length >= size]
            if not len(suffixes):
                continue
            suffixes = suffixes[np.lexsort([words[suffixes + k] for k in range(size - 1, -1, -1)])]
            low, high = suffix_ranges(words, suffixes, patterns)
            many = high - low
            if not many.any():
                continue
            each = np.repeat(np.arange(len(many)), many)
            within = np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)
            yield size, item[each], place[each], suffixes[low[each] + within]


def suffix_ranges(words: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the sorted suffixes that begin with each pattern: one binary search per word, within the range so far."""
    rank = np.zeros(len(suffixes), np.int64)
    found = np.arange(len(patterns))
    low, high = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
    at = np.zeros(len(patterns), np.int64)
    for k in range(patterns.shape[1]):
        keys = (rank << 32) | words[suffixes + k]
        wanted = (at << 32) | patterns[found, k]
        left, right = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        alive = right > left
        found, left, right = found[alive], left[alive], right[alive]
        rank = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        at = rank[left]
    low[found], high[found] = left, right
    return low, high


def longest(size: int, item: np.ndarray, place: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that continue each other: (item, first word, number of words)."""
    order = np.lexsort((at, at - place, item))
    item, shift, at = item[order], (at - place)[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at)) - 1
    return item[begin], at[begin], at[end] - at[begin] + size


def item_blocks(benchmark: DataFrame, window: int) -> list:
    """The items in blocks of bounded size, each a broadcast of its own."""
    context, blocks, ids, texts, words = benchmark.sparkSession.sparkContext, [], [], [], 0
    for row in benchmark.selectExpr("cast(item_id as string) as item_id", "coalesce(text, '') as text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        words += len(row.text) // 2 + 1
        if words >= BLOCK_WORDS:
            blocks.append(context.broadcast(ItemBlock(ids, texts, window)))
            ids, texts, words = [], [], 0
    return [*blocks, context.broadcast(ItemBlock(ids, texts, window))] if ids else blocks


def scan(column: pa.Array, blocks: list) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[tuple]]]]:
    """Per slice of texts: words, words inside matches, and the matches of each text."""
    for _, data, offsets in text_slices(column):
        hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
        change = np.zeros(len(hashes) + 1, np.int64)
        matches: list[list[tuple]] = [[] for _ in first[1:]]
        for block in blocks:
            for found in block.value.occurrences(block.value.number(hashes), first):
                item, begin, many = longest(*found)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + many, -1)
                text = np.searchsorted(first, begin, "right") - 1
                for t, i, b, m in zip(text.tolist(), item.tolist(), (begin - first[text]).tolist(), many.tolist()):
                    matches[t].append((block.value.ids[i], b, m))
        hit = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
        yield np.diff(first), hit[first[1:]] - hit[first[:-1]], matches


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, matches) of every row; matches are the longest ones, with their places in words."""
    blocks = item_blocks(benchmark, window)
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for words, hit, matches in scan(batch["text"], blocks):
                found = [[{"item_id": i, "first_word": b, "n_words": m} for i, b, m in x] for x in matches]
                yield pa.record_batch([batch["doc_id"].slice(row, len(words)), pa.array(words, pa.int64()),
                                       pa.array(hit, pa.int64()), pa.array(found, kind)],
                                      ["doc_id", "n_words", "n_hit", "matches"])
                row += len(words)
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, n_hit long, matches {MATCHES}")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window; all columns stay."""
    blocks = item_blocks(benchmark, window)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [hit for _, hit, _ in scan(batch["text"], blocks)]
            if hits:
                yield batch.filter(pa.array(np.concatenate(hits) == 0))
    return documents.mapInArrow(clean, documents.schema)
