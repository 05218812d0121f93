"""Size-limited stratified samples of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.values import array_literal
from panelwright.llm.frames import deterministic_uniform, text_bytes


@dataclass(frozen=True)
class SampleLimit:
    """Per-class row and byte limits for a sample. Texts are never truncated, so the last may cross the byte limit."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Sampled texts and labels, sorted by class. Each weight is the number of labelled rows that a text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def held_out(num_folds: int = 5) -> Column:
    """Return a column that is true for documents in the holdout set, and null where ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def sample_labelled(documents: DataFrame, label_col: str, limit: SampleLimit) -> Sample:
    """Sample documents stratified by ``label_col``, excluding rows with a null label."""
    labelled = documents.select(
        F.xxhash64("doc_id", "text").alias("doc_id"),
        "text",
        F.col(label_col).alias("label"),
    )
    return _collect_sample(_downsample(labelled, limit), limit)


def sample_by_labels(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: SampleLimit
) -> Sample:
    """Sample the documents labelled 0 or 1 in the ``labels`` table. Only the sampled ids are broadcast."""
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    # Downsampling leaves about limit.rows per class, so capping at twice the expected total is only a safeguard.
    sampled_ids = (
        _downsample(binary_labels, limit)
        .distinct()
        .orderBy(deterministic_uniform("doc_id"), "label")
        .limit(4 * limit.rows)
    )
    return _collect_sample(
        documents.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id"),
        limit,
    )


def _downsample(labelled: DataFrame, limit: SampleLimit) -> DataFrame:
    """Keep about ``limit.rows`` ids per class without shuffling the rows. Collects one count per class."""
    label_key = F.col("label").cast("string")
    class_counts = (
        labelled.filter(label_key.isNotNull()).groupBy(label_key).count().collect()
    )
    population = F.map_from_arrays(
        array_literal([row[0] for row in class_counts], "array<string>"),
        array_literal([row[1] for row in class_counts], "array<long>"),
    )[label_key]
    return labelled.withColumn("population", population).filter(
        deterministic_uniform("doc_id") * F.col("population") < limit.rows
    )


def _collect_sample(downsampled: DataFrame, limit: SampleLimit) -> Sample:
    cumulative_window = (
        Window.partitionBy("label")
        .orderBy(deterministic_uniform("doc_id"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    deduplicated = downsampled.groupBy("doc_id", "label", "population").agg(
        F.max("text").alias("text")
    )
    ranked = deduplicated.withColumns(
        {
            "place": F.row_number().over(cumulative_window),
            "bytes_before": F.sum(text_bytes()).over(cumulative_window) - text_bytes(),
        }
    )
    within_limit = ranked.filter(
        (F.col("place") <= limit.rows) & (F.col("bytes_before") < limit.text_bytes)
    )
    table = within_limit.toArrow().sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )
    labels = table["label"].to_numpy()
    _, class_idx, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    return Sample(
        table["text"].combine_chunks(),
        labels,
        table["population"].to_numpy() / sample_counts[class_idx],
    )
