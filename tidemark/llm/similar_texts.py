"""Similarity join of texts on the Jaccard index of their word n-grams.

Two texts link when ``percent`` of the union of their n-gram sets is shared.
Sets are ordered rare-first by document frequency; similar sets must share an
n-gram within a short prefix of that order, so texts are joined on prefix
n-grams only. Length and position filters, and a Hamming bound over hashed
parities that stands for the suffix filter, drop pairs that cannot link, and
each pair left is verified once on the whole texts.

Groups of copies are never expanded into all pairs. Equal sets are one node.
For each shared n-gram every node is first compared with one centre; later
only pairs whose nodes are still in different components are candidates, which
loses no component. Frequencies come from a hashed table of fixed size over
all texts, so the order is a good guess at rarity and always consistent.

Null and blank texts have no n-grams, link with nothing and keep their own id.
Repeated rows link with each other. A null id takes part and is reported with
the smallest id it reaches, or null if there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.pair_texts import with_texts
from tidemark.llm.storage import stored
from tidemark.llm.words import mix, shingles_by_text, signed

#: Entries of the hashed frequency table, and how many travel in one row.
TABLE_BITS, CHUNK_BITS = 20, 14
PARITY = ["p0", "p1", "p2", "p3"]


def set_id(grams: np.ndarray) -> int:
    """Order-free 64-bit hash of a set of n-gram hashes; 0 for the empty set."""
    return int(signed(mix(grams ^ np.uint64(len(grams))).sum(keepdims=True, dtype=np.uint64))[0]) if len(grams) else 0


def profiles(documents: DataFrame, n: int) -> DataFrame:
    """(doc_id, id, size, parities) of each text's n-gram set."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bits = [], [], np.zeros((len(batch), 256), np.uint8)
            for row, grams in shingles_by_text(batch["text"], n):
                grams = np.unique(grams)
                ids.append(set_id(grams))
                sizes.append(len(grams))
                bits[row] = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
            packed = np.packbits(bits, axis=1).view(np.int64)
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                   *(pa.array(packed[:, k].copy()) for k in range(4))],
                                  ["doc_id", "id", "size", *PARITY])
    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, id long, size long, p0 long, p1 long, p2 long, p3 long")


def frequency_levels(documents: DataFrame, n: int) -> np.ndarray:
    """Logarithmic document frequency of each hash bucket, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for _, grams in shingles_by_text(batch["text"], n):
                np.add.at(table, (np.unique(grams) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), 1)
        for k, part in enumerate(table.astype(np.int32).reshape(-1, 1 << CHUNK_BITS)):
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(part, np.int32).astype(np.int64)
        for k, total in sums.items():
            level = np.round(8 * np.log2(1 + total)).clip(0, 255).astype(np.uint8)
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([level.tobytes()], pa.binary())], ["chunk", "levels"])

    rows = (documents.select("text").mapInArrow(count, "chunk int, counts binary").repartition("chunk")
            .mapInArrow(add, "chunk int, levels binary").collect())
    levels = np.zeros((1 << TABLE_BITS - CHUNK_BITS, 1 << CHUNK_BITS), np.uint8)
    for row in rows:
        levels[row.chunk] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1)


def prefixes(documents: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """(gram, id, size, place): the rarest n-grams of each set, as many as a similar set cannot miss."""
    table = documents.sparkSession.sparkContext.broadcast(levels)  # 1 MB, whatever the input

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for _, grams in shingles_by_text(batch["text"], n):
                if len(grams):
                    grams = np.unique(grams)
                    order = (table.value[(grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(np.uint64)
                             << np.uint64(56)) | (grams & np.uint64((1 << 56) - 1))
                    many = len(grams) - -(-len(grams) * percent // 100) + 1
                    first = np.sort(np.partition(order, many - 1)[:many])
                    out.append((signed(first), np.full(many, set_id(grams)), np.full(many, len(grams)), np.arange(many)))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["gram", "id", "size", "place"])
    return documents.select("text").mapInArrow(rarest, "gram long, id long, size long, place long")


def may_link(a: str, b: str, percent: int) -> str:
    """Length and position filters for rows that share an n-gram."""
    shared = f"least({a}size - {a}place, {b}size - {b}place)"
    return (f"100 * least({a}size, {b}size) >= {percent} * greatest({a}size, {b}size)"
            f" and 100 * {shared} >= {percent} * ({a}size + {b}size - {shared})")


def may_link_by_parity(percent: int) -> str:
    """The sets' symmetric difference is at least the number of differing parities."""
    apart = " + ".join(f"bit_count(a.{p} ^ b.{p})" for p in PARITY)
    return f"({100 + percent}) * ({apart}) <= {100 - percent} * (a.size + b.size)"


def likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs that pass the parity filter, with a document to read each text from."""
    sides = {s: nodes.select(*(F.col(c).alias(f"{s}_{c}") for c in nodes.columns)) for s in "ab"}
    test = may_link_by_parity(percent).replace("a.", "a_").replace("b.", "b_")
    return (pairs.select("a", "b").distinct()
            .join(sides["a"], F.col("a") == F.col("a_id")).join(sides["b"], F.col("b") == F.col("b_id"))
            .where(test).select("a", "b", "a_doc_id", "b_doc_id"))


def texts_by_set(documents: DataFrame, n: int) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [set_id(np.unique(grams)) for _, grams in shingles_by_text(batch["text"], n)]
            yield pa.record_batch([pa.array(ids, pa.int64()), batch["doc_id"], batch["text"]], ["id", "doc_id", "text"])
    return documents.select("doc_id", "text").mapInArrow(keyed, "id long, doc_id long, text string")


def verified(pairs: DataFrame, documents: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (_, a), (_, b) in zip(shingles_by_text(batch["a_text"], n), shingles_by_text(batch["b_text"], n)):
                a, b = np.unique(a), np.unique(b)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, texts_by_set(documents, n)).mapInArrow(compare, "a long, b long")


def linked_sets(documents: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, component) of all sets that link with another."""
    grams = prefixes(documents, n, percent, frequency_levels(documents, n))
    shared = (grams.groupBy("gram").agg(F.min(F.struct("place", "size", "id")).alias("centre"), F.max("id").alias("high"),
                                        F.min("id").alias("low")).where("low < high").select("gram", "centre"))
    shared = stored(grams.join(shared, "gram").distinct(), "shared-grams")

    stars = (shared.select("gram", "id", "size", "place", *(F.col(f"centre.{c}").alias(f"c_{c}") for c in ("id", "size", "place")))
             .where("id != c_id").where(may_link("", "c_", percent))
             .select(F.greatest("id", "c_id").alias("a"), F.least("id", "c_id").alias("b")))
    links = stored(verified(stored(likely(stars, nodes, percent), "pairs"), documents, n, percent), "links")

    found = components(links)
    members = stored(shared.drop("centre").join(found, F.col("id") == F.col("node"), "left")
                     .withColumn("component", F.coalesce("component", "id")).drop("node")
                     .join(nodes.drop("doc_id", "size"), "id"), "members")
    main = (members.groupBy("gram", "component").agg(F.count("*").alias("n"))
            .groupBy("gram").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("gram", "main"))
    a = members.join(main, "gram").where("component != main").alias("a")
    crossing = (a.join(members.alias("b"), F.expr(
        "a.gram = b.gram and a.component != b.component and (b.component = a.main or a.id < b.id) and "
        + may_link("a.", "b.", percent) + " and " + may_link_by_parity(percent)))
        .select(F.expr("greatest(a.id, b.id)").alias("a"), F.expr("least(a.id, b.id)").alias("b")))
    crossing = stored(likely(crossing, nodes, percent), "pairs")
    return components(links.union(verified(crossing, documents, n, percent)))


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Each row's (doc_id, set, group, n_shingles, component_id).

    ``group`` is the same for rows that links connect (null without words);
    ``component_id`` is the smallest doc_id among them.
    """
    rows = stored(profiles(documents, n), "profiles")
    nodes = stored(rows.where("size > 0").groupBy("id", "size", *PARITY).agg(F.min("doc_id").alias("doc_id")), "nodes")
    groups = stored(nodes.select("id", "doc_id")
                    .join(linked_sets(documents, nodes, n, percent), F.col("id") == F.col("node"), "left")
                    .select("id", "doc_id", F.coalesce("component", "id").alias("group")), "groups")
    named = groups.join(groups.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group").drop("doc_id")
    return (rows.join(named, "id", "left")
            .select("doc_id", F.col("id").alias("set"), "group", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that links connect to a kept one; all columns stay.

    Of a group the row with the smallest doc_id stays (of repeated rows, one).
    Texts without words belong to no group and all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set")).alias("first")
    chosen = (similar_groups(documents, n, percent).where("n_shingles > 0").groupBy("group").agg(first)
              .select(F.col("first.set").alias("_set"), F.col("first.doc_id").alias("_id")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = batch["document"]
            ids = [set_id(np.unique(grams)) for _, grams in shingles_by_text(document.field("text"), n)]
            yield pa.record_batch([document, pa.array(ids, pa.int64())], ["document", "_set"])

    packed = documents.select(F.struct(*documents.columns).alias("document"))
    rows = packed.mapInArrow(keyed, packed.withColumn("_set", F.lit(0).cast("long")).schema)
    copy = F.row_number().over(Window.partitionBy("_set").orderBy(F.lit(0)))
    grouped = (rows.where("_set != 0").join(chosen, "_set").where("document.doc_id <=> _id")
               .withColumn("_copy", copy).where("_copy = 1"))
    return grouped.select("document.*").union(rows.where("_set = 0").select("document.*"))
