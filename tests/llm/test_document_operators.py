"""Operators on documents against plain models, over texts made up here.

The rows include nulls, empty and very long texts, repeated rows, missing ids
and columns whose names the operators use themselves.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tidemark.llm import benchmark_overlap, personal_data, pieces, quality_rules, repeated_passages, similar_texts

PASSAGE = " ".join(f"shared{k}" for k in range(60))
#: Made-up personal data, some of it touching or broken.
PERSONAL = ["a.b+c@mail.example.com, x@y", "x@@example.org. q@a.b@c.d.e", "10.0.0.1.2.3.4.5 999.1.1.1 1.2.3", "4000001234567899 0000 0000 0000 00",
            "call +1 (212) 555-0147 or +4915112345678.", "é +44 20 7946 0958 10.20.30.40", "5.5.5.5 4539-1488-0343-6467-1"]


def changed(words: list[str], many: int, chance: random.Random) -> str:
    words = list(words)
    for _ in range(many):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    chance = random.Random(11)
    texts: list[str | None] = [None, "", " \n\t", "one", "One two", "one two", "one\ttwo three", "x " * 30_000]
    for _ in range(14):
        words = [f"w{chance.randrange(300)}" for _ in range(chance.randrange(40, 220))]
        texts += [changed(words, many, chance) for many in (0, 0, 1, 2, 4, 9)]
    texts += [" ".join([*(f"lead{own}_{k}" for k in range(9)), PASSAGE, *(f"end{own}_{k}" for k in range(30))]) for own in range(3)]
    texts += ["a b c d e f\nA line\nA line\n#$ a b c d e f g a b c d e", *PERSONAL]
    out = [(3 * k, text) for k, text in enumerate(texts)]
    chance.shuffle(out)
    return [*out, out[0], out[5], (None, texts[8]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    frame = spark.createDataFrame(rows, brute.ROW).repartition(3)
    return frame.withColumns({name: F.lit("extra") for name in ("id", "_set", "words", "lines", "n_words", "document", "matches", "size")}).cache()


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_similar_groups(documents, rows):
    found = similar_texts.similar_groups(documents, n=3, percent=90).select("doc_id", "n_shingles", "component_id")
    assert ordered(found.collect()) == ordered(brute.similar(rows, 3, 90))


def test_one_document_of_each_group_stays(documents, rows):
    kept = similar_texts.one_of_each_group(documents)
    assert kept.columns == documents.columns
    model = brute.similar(rows, 5, 80)
    wordless = [own for own, size, _ in model if not size]
    groups = {least for _, size, least in model if size}
    assert ordered([(r.doc_id,) for r in kept.collect()]) == ordered([(x,) for x in [*wordless, *groups]])


def test_benchmark_matches(documents, rows):
    long = [text for _, text in rows if text and len(text.split()) > 50]
    items = [("i1", " ".join(long[0].split()[5:30]) + " other words"), ("i2", "Two, three!"), ("i3", ""), ("i4", None), ("i1", "one TWO"),
             (None, "line a line"), ("i5", " ".join(long[3].split()[:9]))]
    benchmark = documents.sparkSession.createDataFrame(items, "item_id string, text string")
    found = benchmark_overlap.benchmark_matches(documents, benchmark).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches if m.item_id})) for r in found]
    model = brute.contaminated(rows, items, 10)
    assert ordered(got) == ordered(model)
    clean = benchmark_overlap.without_benchmark(documents, benchmark)
    assert ordered([(r.doc_id,) for r in clean.collect()]) == ordered([(own,) for own, _, hit, _ in model if not hit])


def test_text_counts(documents, rows):
    found = quality_rules.judged(documents, documents.sparkSession.createDataFrame([], "doc_id long, quality long"))
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()]
    assert ordered(got) == ordered([(own, *brute.text_counts(text)) for own, text in rows])
    assert all(r.kept != r.base_failed for r in found.collect())


def test_rules_learned_from_labels_hold_on_other_texts(spark):
    chance = random.Random(5)
    rows = []
    for k in range(900):
        words = [f"w{chance.randrange(5000)}" for _ in range(chance.randrange(20, 60))]
        rows.append((k, " ".join(f"{w}###" if k % 3 == 0 and chance.random() < 0.7 else w for w in words), int(k % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()
    judged = quality_rules.judged(table.drop("quality"), table.where("doc_id < 600").select("doc_id", "quality"))
    right = judged.join(table, "doc_id").where("doc_id >= 600 and kept = (quality = 1)").count()
    assert right >= 285


def test_pattern_spans_and_masking(documents, rows):
    found = personal_data.found_spans(documents).collect()
    got = [(r.doc_id, [(s["kind"], s["start"], s["end"]) for s in r.base]) for r in found]
    assert ordered(got) == ordered([(own, brute.personal_spans(text)) for own, text in rows])
    assert all(set(r.base) <= set(r.spans) for r in found)
    masked = {r.text for r in personal_data.masked(documents).collect()}
    assert {"call <phone> or <phone>.", None, "one"} <= masked


def test_field_finds_what_the_patterns_miss():
    field = personal_data.trained()
    text = "You may ring (646) 555-0172 this week, chapter 7 of 1999."  # made up
    assert personal_data.added_spans([text], field) == [[(13, 3, 27)]]


def test_repeated_passages(documents, rows):
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(documents).collect() if r.doc_id is not None}
    holders = [own for own, text in rows if text and PASSAGE in text]
    for own in holders:
        assert len(found[own].passages) == 1, found[own].passages
        passage = found[own].passages[0]
        assert (passage.first_word, passage.n_words) == (9, 60) and passage.other_doc_id in holders and passage.other_doc_id != own
    short = [own for own, text in rows if own is not None and len((text or "").split()) < 50]
    assert all(found[own].n_repeated == 0 for own in short)


def words(name: str, many: int) -> list[str]:
    return [f"{name}_{k}" for k in range(many)]


def repeats(spark, texts: list[list[str]]) -> dict[int, list[tuple[int, int]]]:
    """(first word, words) of the passages found in each text."""
    documents = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], brute.ROW)
    return {r.doc_id: [(p.first_word, p.n_words) for p in r.passages] for r in repeated_passages.repeated_passages(documents).collect()}


def test_passages_around_a_common_line_are_all_found(spark):
    texts = [words(f"lead{k}", 20) + words("line", 45) + words(f"pair{k // 2}", 6) + words(f"end{k}", 20) for k in range(24)]
    assert repeats(spark, texts) == {k: [(20, 51)] for k in range(24)}


def test_every_copy_of_a_passage_is_found(spark):
    texts, expected = [], {}
    for k in range(8):
        passage = words(f"shared{k}", 60)
        expected |= {len(texts): [(20, 60)], len(texts) + 1: [(40, 60), (130, 60)]}
        texts += [words(f"lead{k}", 20) + passage,
                  passage[25:35] + words(f"between{k}", 30) + passage + words(f"more{k}", 30) + passage + words(f"end{k}", 9)]
    assert repeats(spark, texts) == expected


def test_passages_with_a_changed_word_are_found(spark):
    texts, expected = [], {}
    for k in range(80):
        passage = words(f"shared{k}", 50 + k % 11)
        other = [*passage]
        other[5 + k % 40] = "changed"
        expected |= {len(texts) + side: [(9, len(passage))] for side in (0, 1)}
        texts += [words(f"a{k}", 9) + passage + words(f"b{k}", 30), words(f"c{k}", 9) + other + words(f"d{k}", 30)]
    assert repeats(spark, texts) == expected


def test_each_round_reads_only_the_texts_it_compares(spark, monkeypatch):
    read, keep = [], repeated_passages.stored_alone

    def watched(frame, name):
        kept = keep(frame, name)
        if name == "compared-texts":
            read.append(kept.count())
        return kept

    monkeypatch.setattr(repeated_passages, "stored_alone", watched)
    texts = [words(f"lead{k}", 20) + words("line", 45) + words(f"pair{k // 2}", 6) + words(f"end{k}", 20) for k in range(24)]
    alone = [words(f"alone{k}", 90) for k in range(30)]
    assert repeats(spark, texts + alone) == {k: [(20, 51)] if k < 24 else [] for k in range(54)}
    assert len(read) > 1 and read[0] <= 24 and read[1] < read[0]


def test_pieces_round_trip(documents, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    found = pieces.encoded(documents)
    assert ordered((r.doc_id, r.ids) for r in found.collect()) == ordered((own, library.encode(text or "")) for own, text in rows)
    assert all(r.same and len(r.ids) == r.n_ids for r in pieces.round_trips(documents).collect())
    back = pieces.decoded(found).collect()
    assert ordered((r.doc_id, r.text) for r in back) == ordered((own, text or "") for own, text in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], brute.ROW)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for frame in (similar_texts.similar_groups(none), similar_texts.one_of_each_group(none), benchmark_overlap.benchmark_matches(none, items),
                  quality_rules.good_documents(none, labels), personal_data.masked(none), repeated_passages.repeated_passages(none), pieces.encoded(none)):
        assert frame.count() == 0
