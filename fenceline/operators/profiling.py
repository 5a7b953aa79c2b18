"""Data profiling: missing values, feature ranges and category counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.numeric import finite
from fenceline.operators.metrics import summarise_metrics
from fenceline.operators.ranking import with_summary_row_numbers


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count (``n_null``) and total row count (``n_rows``) for each column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {"n_null": F.count_if(value.isNull()), "n_rows": F.count("*")}

    return summarise_metrics(
        df, [], {name: F.col(name) for name in columns}, build_aggregates, "column_name"
    )


def profile_feature_ranges(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count null or non-finite values per group and feature, and compute the min, max and mean of the rest."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count("*") - F.count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": F.avg(value),
        }

    cleaned_df = df.withColumns({name: finite(F.col(name)) for name in features})
    return summarise_metrics(
        cleaned_df,
        keys,
        {name: F.col(name) for name in features},
        build_aggregates,
        "feature",
    )


def count_by_category(
    df: DataFrame, category_col: str, name: str = "n_rows"
) -> DataFrame:
    """Count rows per category and add a ``sort_no`` in ascending order of count."""
    return with_summary_row_numbers(
        df.groupBy(category_col).agg(F.count("*").alias(name)),
        [name, category_col],
        "sort_no",
    )


def compute_content_hash(df: DataFrame) -> str:
    """Return a short, order-independent hash of the rows. Collisions are possible but very unlikely."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    n_rows, hash_sum = df.agg(F.count("*"), F.zeroifnull(F.sum(row_hash))).first()
    return f"{n_rows}-{int(hash_sum) % 2**64:016x}"
