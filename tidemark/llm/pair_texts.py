"""Bring the texts of candidate pairs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds a_text and b_text to pairs (a, b, a_doc_id, b_doc_id) from texts (id, doc_id, text).

    Copies share an id; the document ids pick one of them for each side. Both
    joins key the texts alike, so they are shuffled once.
    """
    for side in "ab":
        own = texts.select(F.col("id").alias("key"), F.col("doc_id").alias("key_doc"), F.col("text").alias(f"{side}_text"))
        pairs = pairs.join(own, (F.col(side) == F.col("key")) & F.col(f"{side}_doc_id").eqNullSafe(F.col("key_doc"))
                           ).drop("key", "key_doc", f"{side}_doc_id")
    return pairs
