"""Test that results stay correct when shuffle output is lost mid-read, as happens on executor failure."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from panelwright.llm.substring_dedup import remove_repeated_passages
from panelwright.llm.warc import WebArchive
from tests.llm.support import documents, words
from tests.support import configured


def cut(corpus, folder):
    return remove_repeated_passages(corpus, window=3)


def archived(corpus, folder):
    pages = corpus.selectExpr(
        "doc_id AS page_id", "'http://site.test/' AS url", "text AS html"
    )
    return (
        WebArchive.write(pages, folder, min_revisit_bytes=5, file_bytes=2_000)
        .fetch_pages(pages)
        .drop("payload")
    )


@pytest.mark.parametrize("operator", [cut, archived])
def test_recomputed_stages_return_identical_rows(spark, tmp_path, operator):
    rng = random.Random(0)
    corpus = documents(
        spark, [(i % 70, " ".join(words(rng, 4, 3))) for i in range(100)]
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result = operator(corpus, str(tmp_path / "archive"))
        expected = Counter(result.collect())
        rdd = result.rdd
        partition_ids = range(rdd.getNumPartitions())

        rows_before_loss = spark.sparkContext.runJob(rdd, list, partition_ids[0::2])
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows_after_loss = spark.sparkContext.runJob(rdd, list, partition_ids[1::2])

    assert rows_before_loss and rows_after_loss and expected.total() == 100
    assert Counter(rows_before_loss + rows_after_loss) == expected
