"""Training corpus pipeline: language identification, deduplication, decontamination, mixing and sharding.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
See each stage's operator for how it handles null, empty, very long and duplicate rows. Empty input
produces empty output.

Run as a script to write the shards: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.decontamination import drop_contaminated
from panelwright.llm.frames import stage
from panelwright.llm.jaccard_join import drop_near_duplicates
from panelwright.llm.language_id import LanguageIdentifier
from panelwright.llm.mixing import Mixture
from panelwright.llm.settings import NUM_SHARDS, TOKEN_SHARE, mixing_margins
from panelwright.llm.sharding import assign_shards, write_shards
from panelwright.llm.tables import read_table
from panelwright.plans.settings import Settings
from panelwright.storage.workspace import scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no identifiable language, and fill in missing ``lang`` values.

    The model is fitted on the labelled rows. If there are none, no language can be identified.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity of 5-word shingles (threshold 0.8) and keep each cluster's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture of sources, languages and topics."""
    return Mixture.fit(docs, mixing_margins(), TOKEN_SHARE).sample(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is written to Parquet and read back. It goes under ``spark.panelwright.outputRoot`` if set,
    and to shared scratch space otherwise.
    """
    docs = read_table(spark, sf_dir, "documents")
    run_dir = Settings(spark).run_path("corpus")
    for name, transform in STAGES:
        with scratch_scope(spark):
            docs = stage(transform(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(
        run(SparkSession.builder.appName("corpus").getOrCreate(), options.data_dir),
        options.output_dir,
    )


if __name__ == "__main__":
    main()
