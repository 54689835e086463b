"""Personal data in texts: fixed patterns, and what a conditional random field adds to them.

The patterns find e-mail and IP addresses, card numbers with a valid check
digit and international phone numbers. The field is a linear chain over word
shapes, trained from a small table of marked examples; it adds spans that the
patterns miss, such as a local phone number or a card number with a slip in it. Chains
run over the words around digits and at signs, the only places where its
examples hold such data, and are decoded by Viterbi in numpy batches.

Spans are code points, end exclusive. A null text is empty and has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind number, end

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, by start and then kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            spans.append((start, 0, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for found in NUMBERS.finditer(text):
        parts, start = found[0].split("."), found.start()
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:3] or 0) <= 255 for p in parts[k:k + 4]):
                spans.append((start, 1, end))
            start = end + 1
    for found in DIGITS.finditer(text):
        digits = re.sub(r"[\x20-]", "", found[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in PHONE.finditer(text):
        if 10 <= sum(c.isdecimal() for c in found[0]) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


# Marked examples to learn from, all made up: contexts crossed with values.
CONTEXTS = ["call {} before noon", "{}", "write to {}, please.", "the entry was {} | ok", "sent from {} today", "(see {})", "id: {};",
            "THE LINE {}!! SAYS", "reach me at {} or later", "und dann {} noch", "avec {} et", "por {} para"]
VALUES = {
    "email": ["ann.lee@mail.example.org", "bob_7@post.example.com", "c.d+news@example.net", "x.81@mail3.example.com"],
    "ip": ["10.20.30.40", "192.0.2.17", "203.0.113.250", "8.1.77.6"],
    "card": ["4000123412341234", "5100 1234 1234 1234", "2221-0000-1111-2222", "7086638319846190"],
    "phone": ["+1 (212) 555-0147", "(212) 555-0198", "+44 20 7946 0958", "212-555-0123", "+49 30 5550199"],
    "": ["version 2.0", "4.0.", "2025-03-04", "12:45", "1,250.00", "chapter 12", "a1b2c3d4e5f60718", "token = \"9f86d081884c7d65\"", "ae356cbefecdd3232fa5489b", "key 7c9e6679f42de944", "no. 48213",
         "50%", "3 of 4", "1999", "@home", "item-42", "0.5", "2.0.1", "page 7", "1000000", "12 34", "20250304", "x = 3", "3.", "[12]", "$45.99"],
}

WORD = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_|\d")
LABELS = 1 + 2 * len(KINDS)  # outside; begin and inside of each kind
AROUND = range(-3, 4)


def shape(word: str, joined: bool) -> str:
    kind = f"9{min(len(word), 20)}" if word[0] in "0123456789" else "a" if word[0].isalpha() else word
    return f"{kind}{'' if joined else '_'}"


class Field:
    """Linear-chain conditional random field; a word's features are the shapes around it."""

    def __init__(self) -> None:
        self.shapes: dict[str, int] = {"": 0}
        self.emit = np.zeros((len(AROUND), 1, LABELS))
        self.step = np.zeros((LABELS, LABELS))

    def numbers(self, words: list[re.Match]) -> np.ndarray:
        """Shape numbers around each word; 0 outside the chain and for shapes not seen in training."""
        ends = [-1] + [w.end() for w in words[:-1]]
        own = [self.shapes.get(shape(w[0], w.start() == end), 0) for w, end in zip(words, ends)]
        padded = np.array([0] * 3 + own + [0] * 3)
        return np.lib.stride_tricks.sliding_window_view(padded, len(AROUND))

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        return self.emit[np.arange(len(AROUND)), numbers].sum(axis=-2)

    def train(self, rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> Field:
        """Gradient ascent on the examples' log-likelihood, with steps scaled by past gradients."""
        texts = [(context.split("{}"), value, kind) for kind, values in VALUES.items() for value in values for context in CONTEXTS]
        chains = []
        for (before, after), value, kind in texts:
            words = list(WORD.finditer(before + value + after))
            inside = [bool(kind) and len(before) <= w.start() < len(before) + len(value) for w in words]
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            labels = [first + (k > 0 and inside[k - 1]) if now else 0 for k, now in enumerate(inside)]
            ends = [-1] + [w.end() for w in words[:-1]]
            for w, end in zip(words, ends):
                self.shapes.setdefault(shape(w[0], w.start() == end), len(self.shapes))
            chains.append((words, np.array(labels)))
        self.emit = np.zeros((len(AROUND), len(self.shapes), LABELS))
        data = [(self.numbers(words), labels) for words, labels in chains]
        squares = [np.full_like(x, 1e-6) for x in (self.emit, self.step)]
        for _ in range(rounds):
            slopes = [-decay * len(data) * x for x in (self.emit, self.step)]
            for numbers, labels in data:
                single, double = self.expected(self.scores(numbers))
                single[np.arange(len(labels)), labels] -= 1
                for k in range(len(AROUND)):
                    np.subtract.at(slopes[0][k], numbers[:, k], single)
                slopes[1] -= double
                np.add.at(slopes[1], (labels[:-1], labels[1:]), 1)
            for weights, slope, square in zip((self.emit, self.step), slopes, squares):
                square += slope ** 2
                weights += rate * slope / np.sqrt(square)
        return self

    def expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and expected count of each label pair."""
        move, emit = np.exp(self.step), np.exp(scores - scores.max(axis=1, keepdims=True))
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[0] = emit[0] / emit[0].sum()
        for k in range(1, len(emit)):
            ahead[k] = ahead[k - 1] @ move * emit[k]
            ahead[k] /= ahead[k].sum()
        for k in range(len(emit) - 2, -1, -1):
            behind[k] = move @ (emit[k + 1] * behind[k + 1])
            behind[k] /= behind[k].sum()
        double = np.zeros_like(move)
        for k in range(1, len(emit)):
            pair = ahead[k - 1][:, None] * move * (emit[k] * behind[k])
            double += pair / pair.sum()
        single = ahead * behind
        return single / single.sum(axis=1, keepdims=True), double

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """Best labels of each chain, all chains at once."""
        sizes = np.array([len(c) for c in chains])
        numbers = np.zeros((len(chains), sizes.max(), len(AROUND)), np.int64)
        for k, chain in enumerate(chains):
            numbers[k, :len(chain)] = chain
        scores = self.scores(numbers)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.step
            back[:, t] = paths.argmax(axis=1)
            best = np.where((t < sizes)[:, None], paths.max(axis=1) + scores[:, t], best)
        labels = np.zeros(scores.shape[:2], np.int64)
        now = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, -1, -1):
            inside = t < sizes
            labels[inside, t] = now[inside]
            now = np.where(inside, back[np.arange(len(chains)), t, now], now)
        return [row[:size] for row, size in zip(labels, sizes)]


@cache
def trained() -> Field:
    return Field().train()


MARK = re.compile(r"[0-9@]")


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text within 40 characters of a digit or an at sign."""
    start = end = -1
    for found in MARK.finditer(text):
        at = found.start()
        if at - 40 > end:
            if end >= 0:
                yield start, end
            start = max(0, at - 40)
        end = min(len(text), at + 40)
    if end >= 0:
        yield start, end


def added_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """What the field finds in each text."""
    chains, owners = [], []
    for k, text in enumerate(texts):
        for start, end in stretches(text):
            if words := list(WORD.finditer(text, start, end)):
                chains += [field.numbers(part) for part in (words[n:n + 400] for n in range(0, len(words), 400))]
                owners += [(k, words[n:n + 400]) for n in range(0, len(words), 400)]
    spans: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(chains), 2000):
        for (k, words), labels in zip(owners[first:first + 2000], field.decode(chains[first:first + 2000])):
            open_: Span | None = None
            for word, label in zip(words, labels.tolist()):
                if label and open_ and label == 2 * open_[1] + 2:
                    open_ = open_[0], open_[1], word.end()
                    continue
                spans[k] += [open_] if open_ else []
                open_ = (word.start(), (label - 1) // 2, word.end()) if label else None
            spans[k] += [open_] if open_ else []
    return spans


def all_spans(texts: list[str], field: Field) -> Iterator[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text; an added span never touches a pattern's."""
    for text, added in zip(texts, added_spans(texts, field)):
        base = pattern_spans(text)
        free = [s for s in added if all(s[2] <= b[0] or s[0] >= b[2] for b in base)]
        yield base, sorted(base + free)


def batches_of_texts(column: pa.Array) -> Iterator[list[str]]:
    for row in range(0, len(column), 1000):
        yield [text or "" for text in column.slice(row, 1000).to_pylist()]


SPANS = "array<struct<start: int, kind: string, end: int>>"


def found_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row: the patterns' spans, and all."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    field = trained()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in batches_of_texts(batch["text"]):
                columns = zip(*(([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans] for spans in both)
                                for both in all_spans(texts, field)))
                yield pa.record_batch([batch["doc_id"].slice(row, len(texts)), *(pa.array(c, kind) for c in columns)],
                                      ["doc_id", "base", "spans"])
                row += len(texts)
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {SPANS}, spans {SPANS}")


def masked(documents: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind, as in ``<email>``; n_chars follows the new text."""
    field = trained()

    def mask(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                out += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, texts = batch.schema.get_field_index("text"), []
            for part in batches_of_texts(batch["text"]):
                texts += [mask(text, spans) for text, (_, spans) in zip(part, all_spans(part, field))]
            new = pa.array(texts, batch["text"].type, mask=batch["text"].is_null().to_numpy(zero_copy_only=False))
            yield batch.set_column(place, batch.schema.field(place), new)
    changed = documents.mapInArrow(replace, documents.schema)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed
