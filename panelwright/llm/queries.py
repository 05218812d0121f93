"""Built-in reports that run each corpus operator with its default settings on a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.decontamination import find_contamination
from panelwright.llm.frames import stage
from panelwright.llm.jaccard_join import similarity_groups
from panelwright.llm.language_id import LanguageIdentifier
from panelwright.llm.mixing import Mixture, infer_topic, word_count
from panelwright.llm.quality import QualityClassifier
from panelwright.llm.settings import NUM_SHARDS, TOKEN_SHARE, URL_RULES, mixing_margins
from panelwright.llm.sharding import assign_shards, stored_size
from panelwright.llm.substring_dedup import remove_repeated_passages
from panelwright.llm.tables import read_table
from panelwright.llm.toxicity import ToxicityClassifier
from panelwright.llm.training import held_out
from panelwright.llm.url_filter import (
    UrlClassifier,
    count_words,
    has_seed_word,
    with_host_words,
)
from panelwright.llm.warc import WebArchive
from panelwright.plans.settings import Settings


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of its remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of 24 contiguous, byte-balanced shards: each document's size, checksum, shard and slot.

    ``grown_shard`` is always null, because adding a shard would move every boundary.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id", stored_size().alias("size"), checksum
    )
    assigned = assign_shards(
        manifest,
        NUM_SHARDS,
        size=F.col("size"),
        order=[F.col("doc_id"), F.col("text_crc32")],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(*manifest.columns, strategy, "shard", "slot", grown_shard)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match 10-word benchmark passages, and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.85 on 4-word shingles."""
    groups = similarity_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the default rules, falling back to a classifier over the URL's words."""
    pages = read_table(spark, data_dir, "pages")
    segmented = with_host_words(pages.select("page_id", "url"), count_words(pages))
    classified = UrlClassifier.fit(segmented, has_seed_word()).judge(
        segmented, URL_RULES
    )
    host_words = F.array_join("host_words", " ").alias("host_words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score", host_words
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and return each document's metrics, score and filter flags."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = QualityClassifier.fit(documents, labels).judge(documents)
    return classified.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` rows are excluded from training, for measuring accuracy."""
    documents = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(documents.filter(~held_out())).identify(
        documents
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the default source/language/topic mixture."""
    topic = infer_topic().alias("topic")
    tokens = F.zeroifnull(word_count()).cast("long").alias("n_tokens")
    metadata = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", "lang", topic, tokens
        )
    )
    mixture = Mixture.fit(
        metadata, mixing_margins(F.col("topic")), TOKEN_SHARE, F.col("n_tokens")
    )
    return mixture.mark(metadata, identity=["doc_id"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read each back through the index, and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = WebArchive.write(
        pages, Settings(spark).run_path("web_archive")
    ).fetch_pages(pages)
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    return records.select("page_id", size, digest, "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels of ``held_out`` rows are excluded from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityClassifier.fit(documents, labels.filter(~held_out())).score(
        documents
    )
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def _is_held_out() -> Column:
    return F.coalesce(held_out(), F.lit(False)).alias("held_out")
