"""Exact rank-based metrics for evaluating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.groups import Groups
from panelwright.storage.workspace import materialise


def _with_centred_rank(
    groups: Groups, df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add twice the centred mid-rank: the number of rows in the group with a lower value minus those with a higher one."""
    ascending_df = groups.rank(df, value_col).withColumnRenamed("rank", output_col)
    return groups.rank(ascending_df, -F.col(value_col)).withColumn(
        output_col, F.col(output_col) - F.col("rank")
    )


def spearman(df: DataFrame, group_col: str, left_col: str, right_col: str) -> DataFrame:
    """Compute the Spearman correlation per ``group_col`` over the ``n_pairs`` rows where both columns have a value."""
    pairs_df = materialise(df.select(group_col, left_col, right_col).dropna())
    groups = Groups.measure(pairs_df, [group_col])
    ranked_df = _with_centred_rank(
        groups,
        _with_centred_rank(groups, pairs_df, left_col, "left_lead"),
        right_col,
        "right_lead",
    )
    stddev_product = F.stddev_pop("left_lead") * F.stddev_pop("right_lead")
    correlation = F.try_divide(F.covar_pop("left_lead", "right_lead"), stddev_product)
    return ranked_df.groupBy(group_col).agg(
        F.count("*").alias("n_pairs"), correlation.alias("correlation")
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the ROC AUC as a single row, counting ties as half; null unless both classes are present."""
    labelled_df = materialise(
        df.select(score_col, label_col, F.lit(0).alias("everything")).dropna()
    )
    ranked_df = _with_centred_rank(
        Groups.measure(labelled_df, ["everything"]), labelled_df, score_col, "lead"
    )
    # Positive-positive pairs cancel in the sum, leaving concordant minus discordant positive-negative pairs.
    net_concordant = F.sum(F.when(F.col(label_col), F.col("lead").cast("double")))
    n_pairs = F.count_if(label_col).cast("double") * F.count_if(~F.col(label_col))
    auc = (1 + F.try_divide(net_concordant, n_pairs)) / 2
    return ranked_df.agg(F.count("*").alias("n_labelled"), auc.alias("area_under_roc"))
