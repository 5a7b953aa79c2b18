"""Feature standardisation using the mean and population standard deviation.

MLlib's scaler is unsuitable because it uses the sample standard deviation and does not skip missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.names import named
from fenceline.functions.numeric import finite
from fenceline.operators.metrics import summarise_metrics


class FeatureScale(NamedTuple):
    feature: str
    mean: float
    std: float


def compute_feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``mean`` and ``std`` over the finite values of each ``feature``."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        # Floating-point error would give a constant feature a tiny standard deviation and arbitrary z-scores.
        is_constant = F.min(value) == F.max(value)
        return {
            "n_values": F.count(value),
            "mean": F.when(is_constant, F.min(value)).otherwise(F.avg(value)),
            "std": F.when(is_constant, 0.0).otherwise(F.stddev_pop(value)),
        }

    return summarise_metrics(
        df,
        [],
        {name: finite(named(name)) for name in features},
        build_aggregates,
        "feature",
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> tuple[FeatureScale, ...]:
    """Fit scaling parameters for each feature with finite values. A standard deviation of 0 is replaced with 1."""
    moments = compute_feature_moments(df, features).collect() if features else ()
    return tuple(
        FeatureScale(row["feature"], row["mean"], row["std"] or 1.0)
        for row in moments
        if row["n_values"]
    )


def standardise(
    df: DataFrame, features: Sequence[str], scaler: Sequence[FeatureScale]
) -> DataFrame:
    """Replace ``features`` with z-scores. Missing values and features absent from the scaler become null."""
    z_scores = {
        scale.feature: (finite(named(scale.feature)) - scale.mean) / scale.std
        for scale in scaler
    }
    return df.withColumns(
        {name: z_scores.get(name, F.lit(None).cast("double")) for name in features}
    )
