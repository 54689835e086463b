"""Collocations: phrases of two to four words that occur together far more often than apart.

A phrase's score compares its count with those of the two parts it can be cut
into. An extension occurs at most as often as the phrase it extends, so the
count of a prefix bounds the scores of everything that begins with it. The
search grows phrases best first: for each language it takes the prefixes whose
bound reaches a threshold, counts their extensions in the texts, and lowers the
threshold until enough phrases at or above it survive. No phrase below a
threshold can then rank among them.

Texts are read anew for each count; only phrases that pass a filter of fixed
size leave the tasks. The filter may let others through but never holds one
back, and all counts are exact.

Null texts are empty, null languages are ``und``. Repeated rows count each
time. Languages with fewer phrases list them all; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.words import mix, runs_of, signed, text_slices, word_bounds, word_hashes

#: Bytes that end a piece; phrases do not run across them.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
WORD_BYTES = ~PIECE_ENDS
WORD_BYTES[[0x20, 0x09]] = False
LONGEST = 4
#: Bits of the phrase filter (4 MB), as a power of two.
FILTER_BITS = 25


class Words(NamedTuple):
    """The words of a slice of texts, in order."""
    data: bytes  # in small letters
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    tab: np.ndarray  # whether a tab follows the word
    hashes: np.ndarray  # of the word and its text's language

    def runs(self, n: int) -> np.ndarray:
        """First words of all runs of n words within a piece."""
        many = max(0, len(self.starts) - n + 1)
        return np.flatnonzero(self.piece[:many] == self.piece[n - 1:])

    def phrases(self, first: np.ndarray, n: int) -> pa.Array:
        """The runs of n words from the given first ones, each with single spaces."""
        found = [self.data[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first + n - 1].tolist())]
        wide = np.append(self.starts[1:] - self.ends[:-1] != 1, False) | self.tab
        for k in np.flatnonzero(np.any([wide[first + k] for k in range(n - 1)], axis=0)) if n > 1 else ():
            found[k] = b" ".join(found[k].split())
        return pa.array(found, pa.binary()).cast(pa.string())


def words_of(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[Words, pa.Array]]:
    """Slices of the column's words, each with the languages of all texts."""
    langs = pc.fill_null(langs, "und")
    names = langs.dictionary_encode()
    seeds = np.array([zlib.crc32(name.encode()) for name in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
    for row, data, offsets in text_slices(texts):
        starts, ends, first = word_bounds(data, offsets, WORD_BYTES)
        hashes, _ = word_hashes(data, offsets, WORD_BYTES)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        stops = np.concatenate(([0], np.cumsum(PIECE_ENDS[data])))
        tab = np.append(data, 0)[ends] == 0x09
        yield Words(data.tobytes().lower(), starts, ends, stops[starts] + text, row + text, tab, mix(hashes + seeds[row + text])), langs


def phrase_filter(hashes: DataFrame) -> Broadcast:
    """A bit table of fixed size with a bit for every value of the column ``hash``."""
    cells = hashes.groupBy(F.expr(f"shiftrightunsigned(hash, {64 - FILTER_BITS + 6})").alias("cell")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def phrase_hashes(phrases: DataFrame, n: int) -> DataFrame:
    """The hash of each phrase of n words, as the counts below use it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in words_of(batch["phrase"], batch["lang"]):
                yield pa.record_batch([pa.array(signed(runs_of(words.hashes, n)[::n]))], ["hash"])
    return phrases.select("lang", "phrase").mapInArrow(read, "hash long")


def selected_runs(words: Words, n: int, table: np.ndarray | None, select: str) -> np.ndarray:
    """First words of the runs that are in the filter (``whole``), or one or both of whose shorter parts are."""
    first = words.runs(n)
    if table is None or not len(first):
        return first
    if select == "whole":
        return first[passes(table, runs_of(words.hashes, n)[first])]
    known = passes(table, runs_of(words.hashes, n - 1))
    return first[known[first] & known[first + 1] if select == "both" else known[first] | known[first + 1]]


def frequent_hashes(documents: DataFrame, n: int, known: Broadcast, least: int) -> DataFrame:
    """Hashes of the runs of n words that may occur ``least`` times, given a filter of the frequent shorter ones."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _ in words_of(batch["text"], batch["lang"]):
                found, many = np.unique(runs_of(words.hashes, n)[selected_runs(words, n, known.value, "both")], return_counts=True)
                yield pa.record_batch([pa.array(signed(found)), pa.array(many, pa.int64())], ["hash", "n"])
    counts = documents.select("text", "lang").mapInArrow(read, "hash long, n long")
    return counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def phrase_counts(documents: DataFrame, n: int, known: Broadcast | None, select: str, least: int) -> DataFrame:
    """(lang, phrase, n) of the selected phrases of n words that occur ``least`` times or more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, langs in words_of(batch["text"], batch["lang"]):
                first = selected_runs(words, n, known and known.value, select)
                _, place, many = np.unique(runs_of(words.hashes, n)[first], return_index=True, return_counts=True)
                first = first[place]
                yield pa.record_batch([langs.take(pa.array(words.text[first])), words.phrases(first, n), pa.array(many, pa.int64())],
                                      ["lang", "phrase", "n"])
    counts = documents.select("text", "lang").mapInArrow(read, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Adds the lowest-scoring cut, as (score, k, l, r), and the bound on the scores of all extensions.

    Counts are multiplied as decimals, so that large ones stay exact.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("*", words.alias("words"), F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "n", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("head"),
                       F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = "cast({} as decimal(20, 0))"
    score = f"({exact.format('n')} * 2000000) div ({exact.format('l')} + {exact.format('{}')})"
    return (cuts.withColumn("score", F.expr(score.format("r"))).withColumn("bound", F.expr(score.format("n")))
            .groupBy("lang", "phrase", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("bound").alias("bound")))


def shorter_parts(phrases: DataFrame) -> DataFrame:
    """Each phrase without its last and without its first word."""
    parts = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))
    return phrases.select("lang", F.explode(parts).alias("phrase"), "n")


def grown(documents: DataFrame, words: DataFrame, pairs: DataFrame, thresholds: DataFrame, least: int, absorbed: int) -> DataFrame:
    """All phrases that score at or above their language's threshold and that no longer phrase absorbs.

    A phrase that absorbs another occurs nearly as often, and so does the one
    between them; looking one word further is enough.
    """
    def above(phrases: DataFrame, column: str) -> DataFrame:
        return phrases.join(thresholds, "lang").where(F.col(column) >= F.col("threshold")).drop("threshold")

    known, level, found, longer = words.union(pairs.select("lang", "phrase", "n")), pairs, [pairs], []
    for n in range(3, LONGEST + 1):
        frontier = phrase_filter(phrase_hashes(above(level, "bound"), n - 1))
        counts = stored(phrase_counts(documents, n, frontier, "either", least), "phrases")
        longer.append(counts)
        if n > 3:  # parts that the frontier did not reach
            parts = phrase_filter(phrase_hashes(shorter_parts(counts), n - 1))
            known = stored(known.union(phrase_counts(documents, n - 1, parts, "whole", least)).distinct(), "phrases")
        level = stored(scored(counts, known), "scored-phrases")
        known = known.union(counts)
        found.append(level)
    extended = shorter_parts(longer[0].union(longer[1])).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return (above(found[0].union(found[1]).union(found[2]), "cut.score").join(extended, ["lang", "phrase"], "left")
            .where(F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {absorbed} * cast(n as decimal(20, 0))")).drop("longer"))


def collocations(documents: DataFrame, top: int = 2000, least: int = 30, absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its lowest-scoring
    cut, ``n`` all words of the language. Phrases need ``least`` occurrences;
    one inside a longer phrase with ``absorbed`` percent of them is left out.
    """
    words = stored(phrase_counts(documents, 1, None, "whole", 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    words = words.where(F.col("n") >= least)
    likely = phrase_filter(frequent_hashes(documents, 2, phrase_filter(phrase_hashes(words, 1)), least))
    pairs = stored(scored(phrase_counts(documents, 2, likely, "whole", least), words), "scored-phrases")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    place = F.row_number().over(best)
    wanted, waiting, done = 2 * top, pairs, []
    while not done or not waiting.isEmpty():
        thresholds = stored(waiting.withColumn("place", place).where(F.col("place") <= wanted).groupBy("lang").agg(
            F.when(F.count("*") == wanted, F.min("cut.score")).otherwise(0).alias("threshold")), "thresholds")
        ranked = stored(grown(documents, words, waiting, thresholds, least, absorbed)
                        .withColumn("rank", place).where(F.col("rank") <= top), "collocations")
        settled = thresholds.join(ranked.groupBy("lang").agg(F.count("*").alias("many")), "lang", "left").where(
            F.expr(f"threshold = 0 or many = {top}")).select("lang")
        done.append(ranked.join(settled, "lang", "left_semi"))
        waiting = stored(waiting.join(settled, "lang", "left_anti"), "scored-phrases")
        wanted *= 8
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                                              F.col("total").alias("n"), "cut.score")
