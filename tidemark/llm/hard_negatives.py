"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Anchors are a stated set of query rows, scored against all rows. Both sides are
packed into blocks of bounded size, and each pair of blocks is one row of a
join. The anchors of a block form a minimum spanning tree. An anchor's score
differs from its parent's by at most the edge's length times the candidate's
norm; only candidates whose bounds meet a wanted window are scored again.

Vectors are scaled and rounded down to integers, so scores are exact. Rows
without an id, a label or a vector, with a component that is null or not
finite, or too long for a 64-bit score take no part. A missing component at the end of a
shorter vector counts as zero. Of rows that share an id, the one with the
smallest label and vector counts. Equal scores go by the smaller id. No rows,
or no rows of a second label, give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BLOCK_ROWS = 8192
BLOCK_ANCHORS = 256
BLOCK = "block long, ids binary, labels binary, vectors binary"
TREE = f"{BLOCK}, nodes binary, parents binary, edges binary"
#: Relative room for rounding in the bounds.
ROUNDING = 1e-9


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double") * scale) + 1, F.lit(2)))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return (rows.where(usable & (length < 2.0 ** 62)).select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes in the order they join the tree, each one's parent and the length of the edge to it."""
    def distances(k: int) -> np.ndarray:
        return np.sqrt(np.square(vectors - vectors[k], dtype=np.float64).sum(axis=1))

    nearest, parent = distances(0), np.zeros(len(vectors), np.int64)
    nodes, waiting = [0], np.ones(len(vectors), bool)
    waiting[0] = False
    while waiting.any():
        node = int(np.where(waiting, nearest, np.inf).argmin())
        nodes.append(node)
        waiting[node] = False
        near = distances(node)
        closer = waiting & (near < nearest)
        nearest[closer], parent[closer] = near[closer], node
    nodes = np.array(nodes)
    return nodes, parent[nodes], nearest[nodes]


def packed(rows: DataFrame, block: Column, tree: bool) -> DataFrame:
    """One row per block, with its ids, labels and vectors, and its spanning tree if asked."""
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        vectors = table["vector"].to_pylist()
        matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        parts = [table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix, *(spanning_tree(matrix.astype(np.float64)) if tree else ())]
        columns = [pa.array([key[0].as_py()], pa.int64()), *(pa.array([part.tobytes()], pa.binary()) for part in parts)]
        return pa.table(columns, ["block", "ids", "labels", "vectors", "nodes", "parents", "edges"][:len(columns)])
    return rows.withColumn("block", block.cast("long")).groupBy("block").applyInArrow(pack, TREE if tree else BLOCK)


class Side(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, prefix: str = "") -> Side:
        ids, labels, vectors = (np.frombuffer(batch[prefix + name][row].as_py(), np.int64) for name in ("ids", "labels", "vectors"))
        vectors = vectors.reshape(len(ids), -1)
        floats = vectors.astype(np.float64)
        norms = np.sqrt(np.square(floats).sum(axis=1))
        # below this length floating-point products are exact, and much faster
        return cls(ids, labels, floats if norms.max() < 2 ** 26 else vectors, norms)


def products(vectors: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products; the shorter vectors end in zeros."""
    many = min(vectors.shape[-1], anchors.shape[-1])
    if vectors.dtype != anchors.dtype:
        vectors, anchors = vectors.astype(np.int64), anchors.astype(np.int64)
    return (vectors[..., :many] @ anchors[..., :many].T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, many: int) -> np.ndarray:
    """The given rows with the highest scores, ties by the smaller id."""
    if len(rows) > 8 * many:
        least = np.partition(scores[rows], len(rows) - many)[len(rows) - many]
        rows = rows[scores[rows] >= least]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:many]]


def block_pairs(anchors: DataFrame, rows: DataFrame, blocks: int) -> DataFrame:
    """Every block of anchors beside every block of rows; the rows are dealt once and stay where they are."""
    queries = anchors.select("*", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("other"))
    others = rows.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "labels", "vectors")))
    return queries.repartition(4 * blocks, "other").join(others.repartition(4 * blocks, "other").hint("shuffle_hash"), "other")


def best_positives(pairs: DataFrame, many: int) -> DataFrame:
    """(block, place, positive_id, score): the best other rows of each anchor's label."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                anchors, others, out = Side.read(batch, row), Side.read(batch, row, "other_"), []
                for label in np.unique(anchors.labels):
                    same, places = np.flatnonzero(others.labels == label), np.flatnonzero(anchors.labels == label)
                    for place, scores in zip(places.tolist(), products(anchors.vectors[places], others.vectors[same])):
                        found = best(scores, others.ids[same], np.flatnonzero(others.ids[same] != anchors.ids[place]), many)
                        out += [(place, i, s) for i, s in zip(others.ids[same][found].tolist(), scores[found].tolist())]
                columns = [pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 3)]
                yield pa.record_batch([pa.array([batch["block"][row].as_py()] * len(out), pa.int64()), *columns],
                                      ["block", "place", "positive_id", "score"])
    found = pairs.mapInArrow(search, "block long, place long, positive_id long, score long")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "positive_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many).drop("rank")


def window_matches(anchors: Side, tree: list[np.ndarray], others: Side, positives: dict[int, list[tuple[int, int]]],
                   window: tuple[int, int], many: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, positive, its score, negative, its score), walking the tree from parent to child."""
    low = np.zeros((len(anchors.ids), len(others.ids)))
    high = np.zeros_like(low)
    for step, (node, parent, edge) in enumerate(zip(*(x.tolist() for x in tree))):
        asked = [(i, score, -(-window[0] * score // 100), window[1] * score // 100) for i, score in positives.get(node, [])]
        if step:
            room = others.norms * (edge * (1 + ROUNDING) + ROUNDING * anchors.norms[node])
            low[node], high[node] = low[parent] - room, high[parent] + room
            near = np.zeros(len(others.ids), bool)
            for _, _, first, last in asked:
                near |= (low[node] <= last) & (high[node] >= first)
            rows = np.flatnonzero(near & (others.labels != anchors.labels[node]))
        else:
            rows = np.arange(len(others.ids))
        scores = products(others.vectors[rows], anchors.vectors[node])
        low[node, rows] = high[node, rows] = scores
        ids, different = others.ids[rows], others.labels[rows] != anchors.labels[node]
        for positive, score, first, last in asked:
            for k in best(scores, ids, np.flatnonzero(different & (scores >= first) & (scores <= last)), many).tolist():
                yield int(anchors.ids[node]), positive, score, int(ids[k]), int(scores[k])


def hard_negatives(embeddings: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchor`` selects.

    Each anchor's ``positives`` best other rows of its label get up to
    ``negatives`` rows of other labels each, best first, that score within
    ``window`` percent of the positive.
    """
    vectors = stored(integer_vectors(embeddings, scale), "vectors")
    chosen = vectors.where(anchor)
    deal = F.xxhash64("vec_id")
    blocks, anchor_blocks = -(-vectors.count() // BLOCK_ROWS) or 1, -(-chosen.count() // BLOCK_ANCHORS) or 1
    rows = stored(packed(vectors, F.pmod(deal, F.lit(blocks)), tree=False), "vector-blocks")
    queries = stored(packed(chosen, F.pmod(deal, F.lit(anchor_blocks)), tree=True), "anchor-blocks")
    known = best_positives(block_pairs(queries.drop("nodes", "parents", "edges"), rows, blocks), positives)
    known = known.groupBy("block").agg(F.collect_list(F.struct("place", "positive_id", "score")).alias("positives"))
    queries = stored(queries.join(known, "block"), "anchor-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked: dict[int, list[tuple[int, int]]] = {}
                for known in batch["positives"][row].as_py():
                    asked.setdefault(known["place"], []).append((known["positive_id"], known["score"]))
                tree = [np.frombuffer(batch[name][row].as_py(), kind) for name, kind in (("nodes", np.int64), ("parents", np.int64), ("edges", np.float64))]
                out = list(window_matches(Side.read(batch, row), tree, Side.read(batch, row, "other_"), asked, window, negatives))
                yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 5)],
                                      ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    found = block_pairs(queries, rows, blocks).mapInArrow(
        search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
