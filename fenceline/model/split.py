"""An exact, non-random train/validation split ordered by a unique numeric key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.ranking import with_row_numbers
from fenceline.operators.selection import select_values_at_ranks

VALIDATION_SHARE = 0.3
TRAIN, VALID = "train", "valid"


def _training_size(n_rows: Column, validation_share: float) -> Column:
    if not 0 < validation_share < 1:
        raise ValueError("The validation share must lie strictly between 0 and 1.")
    return F.floor(n_rows * (1 - validation_share))


def training_condition(
    df: DataFrame, key: str, validation_share: float = VALIDATION_SHARE
) -> Column:
    """Return a predicate that selects the first ``floor(n * (1 - validation_share))`` rows ordered by ``key``.

    Only the cutoff key is computed, so the rows are never sorted and the predicate can be pushed down to the scan.
    """
    cutoff = select_values_at_ranks(
        df, [], key, lambda n: [_training_size(n, validation_share)]
    ).collect()
    return F.col(key) <= cutoff[0]["value"] if cutoff else F.lit(False)


def split_name(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(VALID)


def split_with_row_numbers(
    df: DataFrame, key: str, validation_share: float = VALIDATION_SHARE
) -> DataFrame:
    """Add a 1-based ``row_no`` ordered by ``key`` and a ``split`` column."""
    is_training = F.col("row_no") <= _training_size(F.lit(df.count()), validation_share)
    return with_row_numbers(df, [], [key], "row_no").withColumn(
        "split", split_name(is_training)
    )
