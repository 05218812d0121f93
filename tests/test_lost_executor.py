"""Check that results are unchanged when shuffle output is lost mid-read, as happens on executor failure."""

from __future__ import annotations

from collections import Counter

import pytest

from panelwright import Tables, growth_rates, rank_and_score, shock_impact
from panelwright.storage.exports import sort_for_write
from tests.support import configured

ANALYSES = {
    "growth": lambda df: growth_rates(df, ["obs_id"]),
    "shock": shock_impact,
    "ranking": rank_and_score,
    "sorting": lambda df: sort_for_write(df.select("obs_id", "freq"), "freq"),
}


@pytest.mark.parametrize("name", ANALYSES)
def test_partitioning_is_deterministic_when_stages_are_recomputed(
    spark, awkward_data, sliced, name
):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, spark_conf):
        result = ANALYSES[name](Tables(spark, awkward_data).observations.repartition(6))
        expected = Counter(result.collect())
        rdd = result.rdd
        partition_ids = range(rdd.getNumPartitions())

        rows_before_loss = spark.sparkContext.runJob(rdd, list, partition_ids[0::2])
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows_after_loss = spark.sparkContext.runJob(rdd, list, partition_ids[1::2])

    assert rows_before_loss and rows_after_loss
    assert Counter(rows_before_loss + rows_after_loss) == expected
