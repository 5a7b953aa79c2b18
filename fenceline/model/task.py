"""Key, label and feature column definitions for a classification task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from fenceline.functions.names import named
from fenceline.functions.numeric import finite


@dataclass(frozen=True)
class Task:
    """Classifier columns. ``key`` orders rows and is not a feature; ``scaled`` lists the features to standardise."""

    key: str
    label: str
    features: Sequence[str]
    scaled: Sequence[str] = ()

    def is_labelled(self) -> Column:
        return named(self.label).isin(0, 1)

    def with_finite_features(self, df: DataFrame) -> DataFrame:
        """Cast every feature to double and replace non-finite values with null."""
        return df.withColumns(
            {name: finite(named(name).cast("double")) for name in self.features}
        )
