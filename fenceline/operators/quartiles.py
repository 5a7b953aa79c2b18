"""Equal-frequency buckets and the box plot statistics derived from them.

Buckets match SQL's ``NTILE`` over ascending values. Nulls sort first and count towards bucket sizes. A quartile
is the maximum value in its bucket, without interpolation, so the quartiles of 1 to 10 are 3, 6 and 8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fenceline.functions.numeric import IQR_MULTIPLIER, bucket_end, tukey_fences
from fenceline.operators.joins import broadcast_if_small, null_safe_join
from fenceline.operators.lineage import materialize
from fenceline.operators.metrics import Metrics, unpivot_metrics, with_overall_group
from fenceline.operators.selection import select_values_at_ranks

QUARTILES = ("q1", "median", "q3")
BOX_STATS = (*QUARTILES, "lower_fence", "upper_fence")


def _find_bucket_upper_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    buckets: int,
    last: int,
    weight: str | None = None,
) -> DataFrame:
    """Find the upper bounds of buckets 1 to ``last``. A group of n rows fills at most the first n buckets."""

    def get_boundary_ranks(n: Column) -> list[Column]:
        return [
            F.when(n >= bucket, bucket_end(n, bucket, buckets))
            for bucket in range(1, last + 1)
        ]

    return select_values_at_ranks(
        df, keys, value_col, get_boundary_ranks, weight
    ).withColumnRenamed("slot", "bucket")


def compute_bucket_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    buckets: int = 4,
    last: int | None = None,
) -> DataFrame:
    """Return ``n_rows`` and the maximum value (``greatest``) for each non-empty ``bucket`` up to ``last``."""
    bucket_size = F.col("rank") - bucket_end(F.col("n"), F.col("bucket") - 1, buckets)
    bounds_df = _find_bucket_upper_bounds(df, keys, value_col, buckets, last or buckets)
    return bounds_df.select(
        *keys, "bucket", bucket_size.alias("n_rows"), F.col("value").alias("greatest")
    )


def boxes(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute each group's size ``n``, exact quartiles and Tukey fences.

    A quartile is null if its bucket is empty or all null. The fences are null if ``q1`` or ``q3`` is null.
    """
    quartiles = [
        F.max(F.when(F.col("bucket") == bucket, F.col("value"))).alias(name)
        for bucket, name in enumerate(QUARTILES, start=1)
    ]
    return (
        _find_bucket_upper_bounds(df, keys, value_col, buckets=4, last=3, weight=weight)
        .groupBy(*keys, "n")
        .agg(*quartiles)
        .withColumns(tukey_fences(F.col("q1"), F.col("q3"), iqr_multiplier))
    )


def compute_metric_box_stats(
    df: DataFrame, metrics: Metrics, group_col: str, name: str = "metric"
) -> DataFrame:
    """Compute box plot statistics for every metric, both per group and overall."""
    keys = [name, "is_overall", group_col]
    values_df = unpivot_metrics(df, metrics, [group_col], name)
    weight = None
    if isinstance(values_df.schema["metric_value"].dataType, IntegralType):
        # Integers repeat often, so it is cheaper to pre-aggregate before duplicating rows for the overall group.
        values_df = values_df.groupBy(*values_df.columns).count()
        weight = "count"
    return boxes(
        with_overall_group(values_df, group_col), keys, "metric_value", weight
    ).select(*keys, *BOX_STATS)


def assign_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    name: str,
    buckets: int = 4,
) -> DataFrame:
    """Add ``NTILE(buckets) OVER (PARTITION BY keys ORDER BY value_col, id_col)`` without sorting the rows.

    ``id_col`` must be numeric and unique within a group. Rank selection finds the last row of each bucket:
    first its value, then its ID among the rows tied at that value. Every row is compared with these cutoffs.
    """
    bounds_df = _find_bucket_upper_bounds(
        df, keys, value_col, buckets, last=max(buckets - 1, 1)
    ).select(
        *keys,
        F.col("value").alias(value_col),
        F.col("bucket").alias("_bucket"),
        (F.col("rank") - F.col("n_before")).alias("_place_in_tie"),
    )
    ties_df = materialize(
        null_safe_join(
            df.select(*keys, value_col, id_col),
            broadcast_if_small(bounds_df),
            [*keys, value_col],
        )
    )
    cutoff_rows_df = select_values_at_ranks(
        ties_df.withColumnRenamed(value_col, "_tied_value"),
        [*keys, "_bucket", "_tied_value", "_place_in_tie"],
        id_col,
        lambda _: [F.col("_place_in_tie")],
    )

    def sort_key(primary_col: str, tiebreaker_col: str) -> Column:
        return F.struct(
            F.col(primary_col).alias("value"), F.col(tiebreaker_col).alias("id")
        )

    cutoffs_df = cutoff_rows_df.groupBy(*keys).agg(
        F.collect_list(sort_key("_tied_value", "value")).alias("_cuts")
    )
    above_cutoff = [
        F.when(sort_key(value_col, id_col) > F.get("_cuts", i), 1).otherwise(0)
        for i in range(buckets - 1)
    ]
    return (
        null_safe_join(df, broadcast_if_small(cutoffs_df), keys)
        .withColumn(name, sum(above_cutoff, F.lit(1)))
        .drop("_cuts")
    )


def compute_bucket_composition(
    df: DataFrame, value_col: str, category_col: str, buckets: int = 4
) -> DataFrame:
    """Bucket rows ordered by value and category, and return the count, min, mean and max per bucket and category.

    ``value_col`` must be non-null and ``category_col`` must have low cardinality. Rows are aggregated into bins:
    one per bucket boundary value and one per interval between boundaries. Only boundary bins can span buckets,
    and their rows all have the same value, so counts alone are enough to split them across buckets.
    """
    value = F.col(value_col)
    bounds_df = _find_bucket_upper_bounds(
        df, [], value_col, buckets, last=max(buckets - 1, 1)
    )
    bounds = {row["value"] for row in bounds_df.collect()}
    bin_id = sum(
        (
            (value >= bound).cast("int") + (value > bound).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    bins_df = (
        df.groupBy(bin_id.alias("band"), category_col)
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.avg(value).alias("mean"),
            F.max(value).alias("high"),
        )
        .withColumn("last", F.sum("size").over(Window.orderBy("band", category_col)))
        .withColumn("n", F.sum("size").over(Window.partitionBy()))
        .withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(buckets))))
    )
    n = F.col("n")
    bucket = F.col("bucket")
    last_rank = F.col("last")
    overlap_start = F.greatest(
        last_rank - F.col("size"), bucket_end(n, bucket - 1, buckets)
    )
    overlap_end = F.least(last_rank, bucket_end(n, bucket, buckets))
    return (
        bins_df.withColumn("share", overlap_end - overlap_start)
        .filter(F.col("share") > 0)
        .groupBy("bucket", category_col)
        .agg(
            F.sum("share").alias("n_rows"),
            F.min("low").alias("min_value"),
            (F.sum(F.col("mean") * F.col("share")) / F.sum("share")).alias(
                "mean_value"
            ),
            F.max("high").alias("max_value"),
        )
    )
