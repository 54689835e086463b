"""Passages that repeat, word for word or nearly so, across documents.

A text's tokens are its five-word runs. Under each of several hash functions
the smallest token of a stretch is the root of a Cartesian tree; the stretches
that share it form one compact window. Near-equal passages agree on most of
these smallest tokens. Each text is compared with one centre per token, the
text with the smallest id, and only where several functions agree on one
stretch.

Where the centre shares less than a passage, the text goes on under a longer
mark: the token and the place where the shared run breaks off. Texts that
share more with each other meet again there; those with nothing but a short
line in common do not. Each text thus meets a few centres, never all texts of
a group, and each round's shared runs are longer than the last one's. A round
reads the texts that still take part in it, not the whole table.

The hash functions leave a small chance of missing a near-equal passage of the
least length. Word-for-word copies agree on all functions.

Equal texts are handled once. Null texts and texts shorter than a passage have
no passages. A repeat within one text alone does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored, stored_alone
from tidemark.llm.words import BASE, SPACED, mix, runs_of, shingles_by_text, signed, text_slices, word_bounds

TOKEN_WORDS = 5
#: Hash functions, and how many of them must agree on a stretch before texts are compared.
HASHES, AGREE = 6, 2
#: Tokens in a mark, from the one with the smallest hash on; lines shorter than this bring no texts together.
MARK_TOKENS = 3
#: Tokens marked at once, or one text's, if it has more.
GROUP_TOKENS = 1 << 16
#: The bits of a value that hold its place; a hash fills those above.
PLACE = np.uint64((1 << 32) - 1)
#: Tokens that a chain may skip or shift by between two unbroken runs.
SLACK = 2 * TOKEN_WORDS
#: Token matches held in memory at once.
MATCHES = 1 << 20


def compact_windows(order: np.ndarray, least: int) -> np.ndarray:
    """(first, place, last) of every node of the Cartesian tree over distinct values that spans ``least`` values or more.

    The value at ``place`` is the smallest of all stretches within first..last
    that hold it. The outermost values count as borders and must be the smallest.
    """
    low, size = order, 1
    while 2 * size <= least:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < least:
        low = np.minimum(low[:size - least], low[least - size:])
    # A node whose subtree is long enough is the minimum of some stretch of the least length, and so are its ancestors.
    values = low[np.flatnonzero(np.append(True, low[1:] != low[:-1]))] if len(low) else low
    places = (values & PLACE).astype(np.int64)
    inner = values > PLACE
    around = []
    for step in (-1, 1):
        parent = np.where(inner, np.arange(len(values)) + step, np.arange(len(values)))
        while (higher := values[parent] > values).any():
            parent[higher] = parent[parent[higher]]
        around.append(places[parent] - step)
    return np.stack([around[0], places, around[1]], axis=1)[inner]


def window_marks(tokens: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(mark, place, first, last) of the hash functions' windows over texts with a zero before, between and after them.

    Stretches of the least length that begin from first to last have the mark
    in common: the token with the smallest hash and those right after it.
    """
    runs = np.append(runs_of(tokens, MARK_TOKENS), np.zeros(MARK_TOKENS - 1, np.uint64))
    border, places, found = tokens == 0, np.arange(len(tokens), dtype=np.uint64), []
    for seed in mix(np.arange(1, HASHES + 1, dtype=np.uint64)):
        order = (tokens * (seed | np.uint64(1)) | (PLACE + np.uint64(1))) & ~PLACE
        order[border] = 0
        first, place, last = compact_windows(order | places, least).T
        found.append((mix(runs[place] ^ seed), place, np.maximum(first, place - least + 1), np.minimum(place, last - least + 1)))
    return tuple(np.concatenate(x) for x in zip(*found))


def windows(texts: DataFrame, least: int) -> DataFrame:
    """(id, mark, place, first, last) of every text of ``least`` tokens or more."""
    def marked(group: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        border = np.zeros(1, np.uint64)
        many = np.array([len(tokens) for _, tokens in group])
        starts = np.cumsum(many + 1) - many
        mark, place, first, last = window_marks(np.concatenate([border, *(x for _, tokens in group for x in (tokens, border))]), least)
        text = np.searchsorted(starts, place, "right") - 1
        columns = [np.array([own for own, _ in group])[text], signed(mark), *(x - starts[text] for x in (place, first, last))]
        return pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["id", "mark", "place", "first", "last"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, held, ids = [], 0, batch["id"].to_numpy()
            for row, tokens in shingles_by_text(batch["text"], TOKEN_WORDS):
                if len(tokens) >= least:
                    group.append((int(ids[row]), np.maximum(tokens, np.uint64(1))))
                    held += len(tokens)
                if held >= GROUP_TOKENS:
                    yield marked(group)
                    group, held = [], 0
            if group:
                yield marked(group)
    return texts.select("id", "text").mapInArrow(read, "id long, mark long, place long, first long, last long")


def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's number of tokens in place of the text."""
    for batch in batches:
        many = [np.diff(word_bounds(data, offsets, SPACED)[2]) for _, data, offsets in text_slices(batch["text"])]
        tokens = np.concatenate([np.empty(0, np.int64), *many]) - TOKEN_WORDS + 1
        yield pa.record_batch([batch["doc_id"], batch["id"], pa.array(tokens)], ["doc_id", "id", "tokens"])


def centred(marks: DataFrame) -> DataFrame:
    """Rows of marks that several texts hold, with the smallest of their ids as ``centre``; the centre's own rows go."""
    return marks.withColumn("centre", F.min("id").over(Window.partitionBy("mark"))).where("id != centre")


def agreeing(own: DataFrame) -> DataFrame:
    """(id, centre, marks) of pairs for which ``AGREE`` hash functions or more agree on one stretch of the text.

    Windows of one function never share a stretch, so the windows over a stretch count the functions.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = pc.greater_equal(pa.array(most_at_once(batch["windows"])), AGREE)
                batch = batch.filter(kept)
                ends, inner = batch["windows"].offsets, batch["windows"].values
                marks = pa.StructArray.from_arrays([inner.field("mark"), inner.field("place")], ["mark", "place"])
                yield pa.record_batch([batch["id"], batch["centre"], pa.ListArray.from_arrays(ends, marks)], ["id", "centre", "marks"])

    return own.groupBy("id", "centre").agg(F.collect_set(F.struct("mark", "place", "first", "last")).alias("windows")).mapInArrow(
        read, "id long, centre long, marks array<struct<mark: long, place: long>>")


def most_at_once(lists: pa.ListArray) -> np.ndarray:
    """The largest number of each list's first..last stretches that lie over one place; no list is empty."""
    ends = lists.offsets.to_numpy().astype(np.int64)
    first, last = (lists.values.field(k).to_numpy()[ends[0]:ends[-1]] for k in ("first", "last"))
    row = np.repeat(np.arange(len(lists)), np.diff(ends)) << 32
    # Sorted by list and place; the last bit tells a start from an end, which comes before it.
    steps = np.sort(np.concatenate([(row + first) * 2 + 1, (row + last + 1) * 2]))
    return np.maximum.reduceat(np.cumsum((steps & 1) * 2 - 1), 2 * (ends[:-1] - ends[0]))


def longer_marks(tokens: np.ndarray, runs: np.ndarray, marks: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mark, place) for the texts that share more around each place than the compared text does.

    A mark takes up the token at which the shared run breaks off, on either side.
    """
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 0]))]
    ends = runs[:, 0] + runs[:, 2]
    outer = np.flatnonzero(np.diff(np.maximum.accumulate(ends), prepend=0) > 0)
    first, ends = np.append(runs[outer, 0], len(tokens)), ends[outer]
    run = np.searchsorted(ends, places, "right")
    inside = first[run] <= places
    marks, places, run = marks[inside], places[inside], run[inside]
    breaks = np.concatenate([first[run] - 1, ends[run]])
    marks, places = np.tile(marks, 2), np.tile(places, 2)
    kept = (breaks >= 0) & (breaks < len(tokens))
    marks, places, breaks = marks[kept], places[kept], breaks[kept]
    return marks + mix(tokens[breaks] + (breaks - places).astype(np.uint64) * np.uint64(BASE)), places


def unbroken_runs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(first token in a, first token in b, length) of every longest unbroken run that a and b share, by place in a."""
    order = np.argsort(b, kind="stable")
    low, high = (np.searchsorted(b[order], a, side) for side in ("left", "right"))
    total = np.cumsum(high - low)
    starts, ends, at = [], [], 0
    while at < len(a):
        done = int(total[at - 1]) if at else 0
        until = max(at + 1, int(np.searchsorted(total, done + MATCHES, "right")))
        many = (high - low)[at:until]
        p = np.repeat(np.arange(at, until), many)
        q = order[np.arange(len(p)) - np.repeat(total[at:until] - many - done, many) + np.repeat(low[at:until], many)]
        first = (p == 0) | (q == 0) | (a[p - 1] != b[q - 1])
        last = (p == len(a) - 1) | (q == len(b) - 1) | (a[(p + 1) % len(a)] != b[(q + 1) % len(b)])
        starts.append(np.stack([p[first], q[first]]))
        ends.append(np.stack([p[last], q[last]]))
        at = until
    (p, q), (p_end, q_end) = (np.concatenate(x, axis=1) for x in (starts, ends))
    opening, closing = np.lexsort((p, q - p)), np.lexsort((p_end, q_end - p_end))
    runs = np.stack([p[opening], q[opening], p_end[closing] - p[opening] + 1], axis=1)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def chains(runs: np.ndarray, least: int) -> list[np.ndarray]:
    """Several runs over ``least`` tokens that follow each other in both texts at nearly the same distance."""
    found: list[list] = []
    latest: dict[int, list] = {}
    for run in runs.tolist():
        p, q, many = run
        band = (q - p) // (SLACK + 1)
        chain, repeated = None, False
        for other in (band, band - 1, band + 1):
            near = latest.get(other)
            if near is None:
                continue
            last_p, last_q, last_many = near[-1]
            if abs(last_q - last_p - q + p) <= SLACK:
                if 0 <= p - last_p - last_many <= SLACK and 0 <= q - last_q - last_many <= SLACK:
                    chain = near
                    break
                repeated |= p + many <= last_p + last_many
        if chain is None:
            if repeated:
                continue  # a repeat inside a longer run
            chain = []
            found.append(chain)
        chain.append(run)
        latest[band] = chain
    return [np.array(chain) for chain in found
            if len(chain) > 1 and max(chain[-1][0] - chain[0][0], chain[-1][1] - chain[0][1]) + chain[-1][2] >= least]


def outermost(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The (first, last) spans that no other one contains."""
    kept: list[tuple[int, int]] = []
    for first, last in sorted(set(spans), key=lambda s: (s[0], -s[1])):
        if not kept or last > kept[-1][1]:
            kept.append((first, last))
    return kept


def common_passages(runs: np.ndarray, least: int, percent: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(first, last) token of the near-equal passages in one text, and of those in the other, from their unbroken runs.

    Every copy counts. So do unbroken runs by themselves, and any part of a chain of runs
    of whose union ``percent`` is shared; parts that overlap are one passage.
    """
    found = [(p, p + n - 1, q, q + n - 1) for p, q, n in runs[runs[:, 2] >= least].tolist()]
    for chain in chains(runs, least):
        p, q, many = chain.T
        shared = np.cumsum(many)
        # Runs k to m share enough if gain[m] >= cost[k]; the last such m makes the longest part.
        gain = (100 + percent) * shared - percent * (p + q + 2 * many)
        cost = (100 + percent) * (shared - many) - percent * (p + q)
        best = np.maximum.accumulate(gain[::-1])
        last = len(chain) - 1 - np.searchsorted(best, cost)
        ends = np.maximum(last, 0)
        long = np.maximum(p[ends] + many[ends] - p, q[ends] + many[ends] - q) >= least
        parts: list[list[int]] = []  # first and last run
        for k in np.flatnonzero((last > np.arange(len(chain))) & long).tolist():
            if parts and k <= parts[-1][1]:
                parts[-1][1] = max(parts[-1][1], int(last[k]))
            else:
                parts.append([k, int(last[k])])
        found += [(int(p[k]), int(p[m] + many[m] - 1), int(q[k]), int(q[m] + many[m] - 1)) for k, m in parts]
    return outermost([f[:2] for f in found]), outermost([f[2:] for f in found])


def repeated_passages(documents: DataFrame, passage: int = 50, percent: int = 80) -> DataFrame:
    """(doc_id, n_repeated, passages) of every row.

    Passages list the first word, the number of words and the smallest id of a
    document found to hold the passage as well; n_repeated counts the words in them.
    """
    least = passage - TOKEN_WORDS + 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            owners: list[int] = []
            longer = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
            ids, others, ends = (x.to_numpy() for x in (batch["a"], batch["b"], batch["marks"].offsets))
            marks, places = (batch["marks"].values.field(k).to_numpy() for k in ("mark", "place"))
            texts = zip(shingles_by_text(batch["a_text"], TOKEN_WORDS), shingles_by_text(batch["b_text"], TOKEN_WORDS))
            for (row, a), (_, b) in texts:
                own, other = int(ids[row]), int(others[row])
                runs = unbroken_runs(a, b)
                in_a, in_b = common_passages(runs, least, percent)
                found += [(own, *span, other) for span in in_a] + [(other, *span, own) for span in in_b]
                mark, place = (x[ends[row]:ends[row + 1]] for x in (marks, places))
                if in_a:
                    first, last = np.array(in_a).T
                    left = np.append(-1, last)[np.searchsorted(first, place, "right")] < place
                    mark, place = mark[left], place[left]
                longer.append(longer_marks(a, runs, mark.view(np.uint64), place))
                owners.append(own)
            spans = np.array(found, np.int64).reshape(-1, 4).T
            mark, place = (np.concatenate(x) for x in zip(*longer))
            owner = np.repeat(np.array(owners, np.int64), [len(x) for x, _ in longer[1:]])
            none = [pa.nulls(n, pa.int64()) for n in (len(mark), len(found))]
            columns = [pa.array(np.concatenate([spans[0], owner])), *(pa.concat_arrays([pa.array(x), none[0]]) for x in spans[1:]),
                       *(pa.concat_arrays([none[1], pa.array(x)]) for x in (signed(mark), place))]
            yield pa.record_batch(columns, ["id", "first", "last", "other", "mark", "place"])

    texts = documents.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("id"))
    rows = texts.select("doc_id", "id")
    kind = texts.schema["doc_id"].dataType.simpleString()
    nodes = stored(texts.mapInArrow(lengths, f"doc_id {kind}, id long, tokens long").where(F.col("tokens") >= least).groupBy("id").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("twin"), F.count("*").alias("copies"), F.min("tokens").alias("tokens")), "texts")
    pairs = stored_alone(agreeing(stored_alone(centred(windows(texts, least)), "shared-marks")), "pairs")
    ids = pairs.select(F.explode(F.array("id", "centre")).alias("key")).distinct()
    one = nodes.join(ids, F.col("id") == F.col("key"), "left_semi").select(F.col("id").alias("key"), F.col("doc_id").alias("key_doc"))
    held = texts.join(one, (F.col("id") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("key_doc"))).select("id", "text")
    found = None
    while found is None or not pairs.isEmpty():
        held = stored_alone(held, "compared-texts")
        sides = [held.select(F.col("id").alias(s), F.col("text").alias(f"{s}_text")) for s in "ab"]
        new = stored_alone(pairs.withColumnsRenamed({"id": "a", "centre": "b"}).join(sides[0], "a").join(sides[1], "b").mapInArrow(
            compare, "id long, first long, last long, other long, mark long, place long"), "found")
        passages = new.where("mark is null").select("id", "first", "last", "other")
        found = passages if found is None else found.union(passages)
        pairs = stored_alone(centred(new.where("mark is not null").select("id", "mark", "place")).groupBy("id", "centre").agg(
            F.collect_set(F.struct("mark", "place")).alias("marks")), "pairs")
        held = held.join(pairs.select(F.explode(F.array("id", "centre")).alias("id")), "id", "left_semi")
    found = (found.join(nodes.select(F.col("id").alias("other"), F.col("doc_id").alias("other_doc_id")), "other").drop("other")
             .union(nodes.where("copies > 1").select("id", F.lit(0).cast("long"), F.col("tokens") - 1, "doc_id"))
             .groupBy("id", "first", "last").agg(F.min("other_doc_id").alias("other_doc_id")))
    passages = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("first").alias("first_word"), (F.col("last") - F.col("first") + TOKEN_WORDS).alias("n_words"), "other_doc_id"))).alias("passages"))
    inside = F.reduce("passages", F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")), lambda s, p: F.struct(
        (s["words"] + F.greatest(F.lit(0), p["first_word"] + p["n_words"] - F.greatest(s["end"], p["first_word"]))).alias("words"),
        F.greatest(s["end"], p["first_word"] + p["n_words"]).alias("end")))["words"]
    twins = nodes.where("copies > 1").select("id", "twin")  # names another copy to the one with the smallest id
    other = "transform(passages, p -> struct(p.first_word, p.n_words, if(p.other_doc_id = doc_id, twin, p.other_doc_id) as other_doc_id))"
    return (rows.join(passages.join(twins, "id", "left"), "id", "left").withColumn("passages", F.coalesce(F.expr(other), F.array()))
            .select("doc_id", F.coalesce(inside, F.lit(0)).alias("n_repeated"), "passages"))
