"""SentencePiece encoding and decoding of whole text columns.

The distinct new words of a batch are joined into one text and indexed with a
suffix array. Every piece is binary-searched for its range of occurrences,
which gives the edges of a lattice; sorted by position they are relaxed from
left to right. A byte-pair vocabulary has one encoding per prefix: an edge is
taken if its piece and the one before it are what merging their joined
characters gives. Words seen before keep their ids.

Characters without a piece become their UTF-8 bytes. A null or empty text has
no ids. Decoding gives back the text, with U+2581 read as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Pieces never cross the start of a run of spaces or a line end.
WORD = re.compile(r" *[^ \n]+|\n| +")
#: Words whose ids are kept, characters encoded at a time, and characters of new words indexed at a time.
CACHED_WORDS, BATCH_CHARS, INDEXED_CHARS = 1_000_000, 1_000_000, 300_000


def vectorised_bisect(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """Insertion place of each wanted value within its own sorted range of values."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = values[np.minimum(middle, len(values) - 1)]
        below = open_ & ((at <= wanted) if right else (at < wanted))
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def big_endian(data: np.ndarray, shift: int, many: int) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    return np.ndarray((many,), ">u8", data.data, shift, (1,)).astype(np.uint64)


@dataclass
class Pieces:
    """A byte-pair vocabulary: text, score and id of each piece, and the ids of single bytes."""

    texts: list[str]
    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    #: Number of each known word; word k has the ids from starts[k] to starts[k + 1].
    words: dict[str, int] = field(default_factory=dict)
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    #: Whether piece b can follow piece a, by a * (number of pieces + 2) + b.
    pairs: dict[int, bool] = field(default_factory=dict)

    def __post_init__(self):
        self.names = sorted(self.scores)
        encoded = [name.encode() for name in self.names]
        self.lengths = np.array([len(x) for x in encoded])
        self.single = np.array([len(name) == 1 for name in self.names])
        self.width = max(2, -(-int(self.lengths.max()) // 8))
        self.lowest, self.highest = (
            np.frombuffer(b"".join(x.ljust(8 * self.width, fill) for x in encoded), ">u8").reshape(-1, self.width).astype(np.uint64)
            for fill in (b"\0", b"\xff"))
        self.raw = [text.encode() for text in self.texts]
        for byte, k in enumerate(self.byte_ids):
            self.raw[k] = bytes([byte])
        self.raw_bytes = np.frombuffer(b"".join(self.raw), np.uint8)
        self.raw_ends = np.cumsum([0, *map(len, self.raw)])

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        texts, scores, byte_ids = [], {}, [model.unk_id()] * 256
        for k in range(model.get_piece_size()):
            text = model.id_to_piece(k).replace(SPACE, " ")
            if model.is_byte(k):
                byte_ids[int(text[3:-1], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                if " " in text.lstrip(" ") or "\n" in text[1:] or "\n" in text[:-1]:
                    raise ValueError(f"piece {k} crosses a word border")
                scores[text] = model.get_score(k), k
            texts.append(text)
        return cls(texts, scores, byte_ids)

    def merged(self, text: str) -> list[str]:
        """Merge neighbouring symbols, best score first and leftmost of equals, until no pair is a piece."""
        symbols: list[str] = list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))

        def pair(k: int) -> tuple[float, int, str] | None:
            joined = k >= 0 and after[k] < len(symbols) and symbols[k] + symbols[after[k]]
            return (-self.scores[joined][0], k, joined) if joined and joined in self.scores else None

        heap = [p for k in range(len(symbols)) if (p := pair(k))]
        heapify(heap)
        while heap:
            _, k, joined = heappop(heap)
            if not symbols[k] or (other := after[k]) >= len(symbols) or symbols[k] + symbols[other] != joined:
                continue
            symbols[k], symbols[other], after[k] = joined, "", after[other]
            if after[k] < len(symbols):
                before[after[k]] = k
            for place in (before[k], k):
                if p := pair(place):
                    heappush(heap, p)
        return [s for s in symbols if s]

    def follows(self, last: int, piece: int) -> bool:
        """Whether merging the characters of both pieces gives just these pieces; -1 stands for a word's start or a character without a piece."""
        names = [self.names[k] for k in (last, piece) if k >= 0]
        return self.merged("".join(names)) == names

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece number) of all occurrences of pieces in the text's bytes, by start."""
        many = len(data)
        padded = np.concatenate([data, np.zeros(8 * self.width, np.uint8)])
        keys = [big_endian(padded, 8 * k, many) for k in range(self.width)]
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        suffixes = starts[np.lexsort((keys[1][starts], keys[0][starts]))]
        first, second = keys[0][suffixes], keys[1][suffixes]
        low, high = np.searchsorted(first, self.lowest[:, 0]), np.searchsorted(first, self.highest[:, 0], "right")
        long = np.flatnonzero((self.lengths > 8) & (high > low))
        begin, end = low[long], high[long]
        low[long] = vectorised_bisect(second, begin, end, self.lowest[long, 1], False)
        high[long] = vectorised_bisect(second, begin, end, self.highest[long, 1], True)
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        start = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + low[piece]]
        exact = np.ones(len(piece), bool)
        beyond = np.flatnonzero(self.lengths[piece] > 16)
        for k in range(2, self.width):
            at = keys[k][start[beyond]]
            exact[beyond] &= (at >= self.lowest[piece[beyond], k]) & (at <= self.highest[piece[beyond], k])
        piece, start = piece[exact], start[exact]
        order = np.argsort(start, kind="stable")
        return start[order], (start + self.lengths[piece])[order], piece[order]

    def lattice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The edges of pieces, and one numbered -1 for each character that has no piece."""
        starts, ends, found = self.edges(data)
        lone = (data & 0xC0) != 0x80
        lone[starts[self.single[found]]] = False
        lone[data == 10] = False
        others = np.flatnonzero(lone)
        sizes = np.select([data[others] < 0x80, data[others] < 0xE0, data[others] < 0xF0], [1, 2, 3], 4)
        starts = np.concatenate([starts, others])
        order = np.argsort(starts, kind="stable")
        return (starts[order], np.concatenate([ends, others + sizes])[order],
                np.concatenate([found, np.full(len(others), -1)])[order])

    def learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        encoded = [word.encode() for word in words]
        data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
        begin = np.cumsum([0] + [len(x) + 1 for x in encoded])[:-1].tolist()
        open_, many, pairs = -2, len(self.names) + 2, self.pairs
        last, came = [open_] * (len(data) + 1), [0] * (len(data) + 1)
        for at in begin:
            last[at] = -1
        for start, end, piece in zip(*(x.tolist() for x in self.lattice(data))):
            before = last[start]
            if before != open_ and last[end] == open_:
                fits = piece < 0 or pairs.get(key := before * many + piece)
                if fits is None:
                    fits = pairs[key] = self.follows(before, piece)
                if fits:
                    last[end], came[end] = piece, start
        numbers = [self.scores[name][1] for name in self.names]
        out, sizes = [], []
        for word, at, raw in zip(words, begin, encoded):
            if word[:2] == "  " or word == "\n":  # equal scores of space runs: merge them as they stand
                ids = [k for p in self.merged(word) for k in
                       ([self.scores[p][1]] if p in self.scores else [self.byte_ids[b] for b in p.encode()])]
            else:
                ids, end = [], at + len(raw)
                while end > at:
                    piece, start = last[end], came[end]
                    if piece >= 0:
                        ids.append(numbers[piece])
                    else:
                        ids += [self.byte_ids[b] for b in reversed(raw[start - at:end - at])]
                    end = start
                ids.reverse()
            self.words[word] = len(self.words)
            out += ids
            sizes.append(len(ids))
        self.ids = np.concatenate([self.ids, np.array(out, np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin (one entry more than texts)."""
        split = [WORD.findall(f" {text}".replace(SPACE, " ")) if text else [] for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words, self.ids, self.starts = {}, self.ids[:0], self.starts[:1]
        words = list(chain.from_iterable(split))
        new, size = [], 0
        for word in set(words) - self.words.keys():
            new.append(word)
            size += len(word)
            if size >= INDEXED_CHARS:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        number = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        sizes = self.starts[number + 1] - self.starts[number]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[number] - ends[:-1], sizes)]
        return ids, ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]

    def decode_all(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of many texts' ids at once, each with the space that encoding puts first."""
        first = self.raw_ends[ids]
        sizes = self.raw_ends[ids + 1] - first
        places = np.concatenate(([0], np.cumsum(sizes)))
        data = self.raw_bytes[np.arange(places[-1]) + np.repeat(first - places[:-1], sizes)].tobytes()
        borders = places[ends].tolist()
        return [data[a:b] for a, b in zip(borders, borders[1:])]


def slices(column: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of about BATCH_CHARS characters."""
    texts, size = [], 0
    for text in column:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= BATCH_CHARS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def round_trips(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, n_ids, same) of every row; same tells whether the decoded ids give the text."""
    pieces = documents.sparkSession.sparkContext.broadcast(Pieces.load(model or default_model()))  # the vocabulary

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch["text"]):
                ids, ends = pieces.value.encode(texts)
                same = [found == (f" {text}".replace(SPACE, " ").encode() if text else b"")
                        for text, found in zip(texts, pieces.value.decode_all(ids, ends))]
                yield pa.record_batch([batch["doc_id"].slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                                       pa.array(np.diff(ends)), pa.array(same)], ["doc_id", "ids", "n_ids", "same"])
                row += len(texts)
    return documents.select("doc_id", "text").mapInArrow(both, "doc_id long, ids array<int>, n_ids long, same boolean")


def encoded(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids) of every row."""
    pieces = documents.sparkSession.sparkContext.broadcast(Pieces.load(model or default_model()))  # the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch["text"]):
                ids, ends = pieces.value.encode(texts)
                yield pa.record_batch([batch["doc_id"].slice(row, len(texts)),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))], ["doc_id", "ids"])
                row += len(texts)
    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(encodings: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids)."""
    pieces = encodings.sparkSession.sparkContext.broadcast(Pieces.load(model or default_model()))  # the vocabulary

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = [pieces.value.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in part["ids"]]
                yield pa.record_batch([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return encodings.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
