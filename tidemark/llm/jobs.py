"""The text operators bound to their tables; each job takes (spark, table_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (benchmark_overlap, collocations, host_trust, main_text, personal_data, pieces, quality_rules,
                          repeated_passages, repeated_strings, similar_texts, web_archive)

#: Verdicts on hosts (with subdomains) and path prefixes.
ADDRESS_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def repeated_passages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages.repeated_passages(table(spark, table_dir, "documents"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_texts(table(spark, table_dir, "pages")).select("*", F.length("text").cast("long").alias("n_chars"))


def judged_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    return quality_rules.judged(table(spark, table_dir, "documents"), table(spark, table_dir, "labels"))


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    found = similar_texts.similar_groups(table(spark, table_dir, "documents"), n=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark item, and which items those are."""
    found = benchmark_overlap.benchmark_matches(table(spark, table_dir, "documents"), table(spark, table_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches")


def personal_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document, as ``kind:start:end`` lists."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_data.found_spans(table(spark, table_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def judged_addresses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the links between hosts."""
    return host_trust.judged_pages(table(spark, table_dir, "pages"), ADDRESS_RULES)


def document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding gives the text back."""
    return pieces.round_trips(table(spark, table_dir, "documents"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the archives written from all pages hold, read back record by record."""
    return web_archive.read_records(web_archive.archived(table(spark, table_dir, "pages")))


def texts_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes of every document that repeat 100 earlier ones, and a digest of the others."""
    found = repeated_strings.without_repeats(table(spark, table_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["n_bytes"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "spans")


def common_phrases(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    return collocations.collocations(table(spark, table_dir, "documents"))
