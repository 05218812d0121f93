"""Build a composite index weighted by the first principal component of the area profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.storage.workspace import materialise


@dataclass(frozen=True)
class ComponentIndex:
    """PCA result: ``scores`` holds each area's zero-mean ``index_value``; ``weights`` has unit norm."""

    scores: DataFrame
    weights: dict[str, float]


def first_principal_component(
    profiles: DataFrame,
    indicator_ids: Sequence[str],
    positive_indicator: str | None = None,
) -> ComponentIndex:
    """Project the centred profiles onto their first principal component.

    ``indicator_ids`` names the features of a profile. The sign is chosen so that ``positive_indicator``
    has a positive weight. Only the means and the covariance matrix are collected to the driver.
    """
    profiles = materialise(profiles)
    n_features = len(indicator_ids)
    features = [F.col("profile")[i] for i in range(n_features)]
    row_idx, col_idx = np.tril_indices(n_features)
    means, covariances = profiles.agg(
        F.array(*map(F.avg, features)),
        F.array(
            *(F.covar_pop(features[i], features[j]) for i, j in zip(row_idx, col_idx))
        ),
    ).first()
    cov_matrix = np.zeros((n_features, n_features))
    cov_matrix[row_idx, col_idx] = [value or 0.0 for value in covariances]

    component = np.linalg.eigh(cov_matrix).eigenvectors[:, -1:].ravel()
    if (
        positive_indicator in indicator_ids
        and component[indicator_ids.index(positive_indicator)] < 0
    ):
        component = -component
    weights = component.tolist()
    index_value = sum(
        (
            (feature - mean) * weight
            for feature, mean, weight in zip(features, means, weights)
        ),
        F.lit(0.0),
    )
    scores_df = profiles.select(
        "ref_area", "n_reported", index_value.alias("index_value")
    )
    return ComponentIndex(scores_df, dict(zip(indicator_ids, weights)))
