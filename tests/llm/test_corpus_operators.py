"""Repeated strings, collocations and hard negatives against plain models, over rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute import lower
from tidemark.llm import collocations, hard_negatives, repeated_strings
from tidemark.llm.words import SLICE_BYTES

DOCUMENT = "doc_id long, text string, lang string, n long, run long, owner string"


def made_up_texts(seed: int) -> list[str | None]:
    chance = random.Random(seed)
    words = [f"wörd{k}" if k % 7 == 0 else f"w{k}" for k in range(60)]
    line = " ".join(chance.choices(words, k=40))
    texts: list[str | None] = [None, "", " ", "short", "é" * 300, "ab" * 400, line, line, line[:99], line[:100], line[1:101]]
    for _ in range(40):
        own = chance.choices(words, k=chance.randrange(5, 90))
        at = chance.randrange(len(own))
        texts.append(" ".join(own[:at]) + chance.choice(["\n", " ", "x", ", "]) + line[chance.randrange(60):] + " ".join(own[at:]))
    return texts


def without_repeats(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    """(size, removed bytes, spans, kept bytes) of each text, in the order given."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(data[k:k + length])
        out.append((len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("length, batches", [(100, 4), (24, 5)])
def test_texts_without_repeats(spark, length, batches):
    texts = made_up_texts(3)
    rows = [(None if k == 0 else 3 * k, text, None, 1, 2, "x") for k, text in enumerate(texts[4:] + texts[:4])]
    want = sorted(zip([row[0] for row in rows], without_repeats([row[1] for row in rows], length)), key=repr)
    random.Random(1).shuffle(rows)
    found = repeated_strings.without_repeats(spark.createDataFrame(rows, DOCUMENT).repartition(3), length, batches).collect()
    assert sorted(((r.doc_id, (r.n_bytes, sum(s.n_bytes for s in r.spans), len(r.spans), bytes(r.kept))) for r in found), key=repr) == want


def test_a_text_longer_than_a_slice(spark):
    chance = random.Random(5)
    passage = "".join(chance.choices("abcd ", k=900))
    text = passage + "".join(chance.choices("efgh ", k=SLICE_BYTES - 1400)) + passage + "-" + passage[50:] + "".join(chance.choices("efgh ", k=5000))
    got = repeated_strings.without_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_bytes, bytes(got.kept)) == (len(text), without_repeats([text], 100)[0][3])


def test_rows_that_share_an_id(spark):
    long, other = "".join(map(str, range(90))), "".join(map(str, range(90, 150)))
    rows = [(1, long), (1, long), (1, other), (2, long + "!")]
    found = repeated_strings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in found) == sorted([long, long, other, "!"])


def phrases(rows: list[tuple], top: int, least: int, absorbed: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        known = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inner = {p[k:k + n] for p, a in known.items() for n in range(2, len(p)) for k in range(len(p) - n + 1)
                 if 100 * a >= absorbed * known[p[k:k + n]]}
        scores = []
        for p, a in known.items():
            if p not in inner:
                score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_collocations(spark, top):
    chance = random.Random(8)
    words = ["The", "the", "New", "York", "é", "x", *(f"v{k}" for k in range(12))]
    texts = [None, "", ".,;", "alone", "a\tb  c \t d. a b c d"]
    for _ in range(150):
        own = chance.choices(words, weights=range(len(words), 0, -1), k=chance.randrange(1, 60))
        texts.append("".join(word + chance.choice([" "] * 9 + ["\t", "  ", ", ", "\n"]) for word in own) + chance.choice(["", "in the long run", "San Salvador de Bahia"]))
    rows = [(k, text, chance.choice(["en", "en", "en", None, "fr"]), 1, 2, "x") for k, text in enumerate(texts)]
    found = collocations.collocations(spark.createDataFrame(rows, DOCUMENT).repartition(3), top, least=6)
    assert sorted(map(tuple, found.collect())) == phrases(rows, top, 6, 80)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    chance = random.Random(2)
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for k in range(400):
        vector = [x + chance.gauss(0, 0.4) for x in chance.choice(centres)]
        rows.append((k, vector[:5] if k % 90 == 3 else vector, chance.randrange(4), "x"))
    rows += [(400, rows[0][1], 0, "x"), (410, rows[0][1], 1, "x"), (420, None, 1, "x"), (430, [1.0, None], 1, "x"), (440, [float("nan")] * 6, 1, "x"),
             (450, [float("inf")] * 6, 2, "x"), (460, [1.0] * 6, None, "x"), (470, [], 1, "x"), (480, [3e5] * 6, 1, "x"), (490, [1.0] * 6, 77, "x")]
    used = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, v, label in used:
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in used if j != i]
            for score, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
                fits = sorted((s, j) for s, j, other in scores if other != label and 50 * -score <= 100 * -s <= 95 * -score)
                want += [(i, positive, rank + 1, j, -score, -s) for rank, (s, j) in enumerate(fits[:3])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, vector string").repartition(3)
    found = hard_negatives.hard_negatives(frame.union(frame.where("vec_id < 5")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENT)
    assert repeated_strings.without_repeats(documents).collect() == []
    assert collocations.collocations(documents).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect() == []
