"""Impute an indicator for every area from its percentile ranks in other indicators and its catalogue attributes.

Each target gets a ridge regression on ``asinh(value)``, a log-like transform that also handles zero and
negative values. Areas are hashed into folds, and each area is scored by a model trained only on the other
folds. Its reported value therefore never leaks into its estimate, so comparing the two is an out-of-sample test.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import clamp, array_literal
from panelwright.models.blocks import stack_vectors
from panelwright.models.profiles import DEFAULT_PERCENTILE, standings
from panelwright.operators.catalogue import indicator_ids
from panelwright.operators.groups import Groups
from panelwright.storage.workspace import materialise

NUM_FOLDS = 5
AREAS_PER_BLOCK = 20_000
L2_PENALTY = 5.0
INTERCEPT_PENALTY = 1e-9
ATTRIBUTES = ("macro_region", "income_group")
SLOTS_PER_ATTRIBUTE = 24
ATTRIBUTE_SCALE = 0.5
# Beyond this, sinh would overflow a double.
MAX_EXPONENT = 700.0
MAX_BROADCAST_WEIGHTS = 10_000_000


def _build_examples(
    values: DataFrame,
    areas: DataFrame,
    targets: Sequence[str],
    predictors: Sequence[str],
) -> DataFrame:
    """Build one row per area with its ``fold``, sparse ``features`` and ``reported`` value for each target.

    Feature slots are ordered as predictors, hashed attributes, then the intercept.
    """
    indicator = F.col("indicator_id")
    slot = (
        F.array_position(array_literal(list(predictors), "array<string>"), indicator)
        - 1
    )
    rank_feature = F.struct(
        slot.alias("slot"), (F.col("standing") - DEFAULT_PERCENTILE).alias("x")
    )
    reported = F.array(
        *(F.max(F.when(indicator == target, F.col("obs_value"))) for target in targets)
    )
    per_area = values.groupBy("ref_area").agg(
        F.collect_list(F.when(slot >= 0, rank_feature)).alias("standings"),
        reported.cast("array<double>").alias("reported"),
    )

    extra_features, next_slot = [], len(predictors)
    for attribute in ATTRIBUTES:
        hashed_slot = next_slot + F.pmod(
            F.xxhash64(attribute), F.lit(SLOTS_PER_ATTRIBUTE)
        )
        extra_features.append(
            F.struct(hashed_slot.alias("slot"), F.lit(ATTRIBUTE_SCALE).alias("x"))
        )
        next_slot += SLOTS_PER_ATTRIBUTE
    extra_features.append(
        F.struct(F.lit(next_slot).cast("long").alias("slot"), F.lit(1.0).alias("x"))
    )
    return per_area.join(
        areas.select("ref_area", *ATTRIBUTES), "ref_area", "left"
    ).select(
        "ref_area",
        F.pmod(F.hash("ref_area"), F.lit(NUM_FOLDS)).cast("long").alias("fold"),
        F.concat(F.sort_array("standings"), F.array(*extra_features)).alias("features"),
        "reported",
    )


def _fit_fold_models(examples: DataFrame, n_targets: int, n_slots: int) -> DataFrame:
    """Fit ``weights`` per ``target_no`` and ``fold``, holding that fold out. Target ``i`` is predictor ``i``."""

    def build_normal_equations(block: pa.Table) -> pa.Table:
        features = block["features"].combine_chunks()
        entries = features.flatten()
        design = np.zeros((block.num_rows, n_slots))
        design[pc.list_parent_indices(features), entries.field("slot")] = entries.field(
            "x"
        )
        equations = []
        for response in np.arcsinh(stack_vectors(block["reported"])).T:
            observed = ~np.isnan(response)
            equations.append(
                (
                    design[observed].T
                    @ np.column_stack([design[observed], response[observed]])
                ).ravel()
            )
        return pa.table(
            {
                "target_no": np.arange(n_targets),
                "fold": pa.repeat(block["fold"][0], n_targets),
                "equations": pa.array(equations, pa.list_(pa.float64())),
            }
        )

    def solve_ridge(folds: pa.Table) -> pa.Table:
        target_no = folds["target_no"][0].as_py()
        equations = stack_vectors(folds["equations"]).reshape(-1, n_slots, n_slots + 1)
        penalty = np.diag([L2_PENALTY] * (n_slots - 1) + [INTERCEPT_PENALTY])
        feature_mask = np.arange(n_slots) != target_no
        weights = np.zeros((NUM_FOLDS, n_slots))
        for fold in range(NUM_FOLDS):
            training = equations[folds["fold"].to_numpy() != fold].sum(axis=0)
            gram = training[:, :-1] + penalty
            weights[fold, feature_mask] = np.linalg.solve(
                gram[np.ix_(feature_mask, feature_mask)], training[feature_mask, -1]
            )
        return pa.table(
            {
                "target_no": [target_no] * NUM_FOLDS,
                "fold": np.arange(NUM_FOLDS),
                "weights": list(weights),
            }
        )

    block_id = Groups.measure(examples, ["fold"]).block_of("ref_area", AREAS_PER_BLOCK)
    return (
        examples.select("fold", block_id.alias("block"), "features", "reported")
        .groupBy("fold", "block")
        .applyInArrow(
            build_normal_equations, "target_no long, fold long, equations array<double>"
        )
        .groupBy("target_no", "fold")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("equations")))).alias(
                "equations"
            )
        )
        .groupBy("target_no")
        .applyInArrow(solve_ridge, "target_no long, fold long, weights array<double>")
    )


def estimate_values(
    observations: DataFrame,
    areas: DataFrame,
    targets: Sequence[str],
    predictors: Sequence[str],
    year: int,
) -> DataFrame:
    """Return the reported value, if any, and an estimate for each target and each area with data in ``year``.

    The models use only indicators with a value in that year. A target that no area reports is estimated as 0.
    """
    values = materialise(standings(observations, year))
    reported_ids = set(indicator_ids(values.select("indicator_id").distinct()))
    modelled_ids = [target for target in targets if target in reported_ids]
    predictors = [
        name
        for name in dict.fromkeys([*modelled_ids, *predictors])
        if name in reported_ids
    ]
    n_slots = len(predictors) + len(ATTRIBUTES) * SLOTS_PER_ATTRIBUTE + 1
    examples = materialise(_build_examples(values, areas, modelled_ids, predictors))
    unreported = examples.select(
        "ref_area",
        F.explode(
            array_literal(
                [name for name in targets if name not in reported_ids], "array<string>"
            )
        ).alias("indicator_id"),
        F.lit(None).cast("double").alias("reported_value"),
        F.lit(0.0).alias("estimated_value"),
    )
    if not modelled_ids:
        return unreported

    models = materialise(_fit_fold_models(examples, len(modelled_ids), n_slots))
    if len(modelled_ids) * NUM_FOLDS * n_slots <= MAX_BROADCAST_WEIGHTS:
        models = F.broadcast(models)
    # Join on both target and fold to keep join key cardinality high when the models are too large to broadcast.
    scoring_rows = examples.select(
        "*",
        F.posexplode(array_literal(modelled_ids, "array<string>")).alias(
            "target_no", "indicator_id"
        ),
    )
    prediction = F.aggregate(
        "features",
        F.lit(0.0),
        lambda acc, feature: acc + feature.x * F.col("weights")[feature.slot],
    )
    estimated = scoring_rows.join(models, ["fold", "target_no"]).select(
        "ref_area",
        "indicator_id",
        F.col("reported")[F.col("target_no")].alias("reported_value"),
        F.sinh(clamp(prediction, MAX_EXPONENT)).alias("estimated_value"),
    )
    return estimated.union(unreported)
