"""Detect values strictly outside their group's Tukey fences. Nothing is flagged if the value or fences are null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.functions.numeric import (
    IQR_MULTIPLIER,
    bucket_end,
    outlier_side,
    tukey_fences,
)
from fenceline.operators.joins import (
    broadcast_by_row_count,
    broadcast_if_small,
    null_safe_join,
)
from fenceline.operators.lineage import checkpoint, checkpoint_and_count
from fenceline.operators.metrics import Metrics, unpivot_metrics, summarise_metrics
from fenceline.operators.quartiles import BOX_STATS, QUARTILES, boxes

# Maximum number of rows per group to collect into an array.
MAX_GROUP_IN_ARRAY = 10_000

# Frequency tables with at most this many rows are trimmed within tasks instead of with one Spark job per pass.
MAX_TALLY_IN_TASK = 1_000_000

_TRIM_PASS_SCHEMA = "pass_no int, n_values bigint, lower_fence double, upper_fence double, n_removed bigint"


def compute_fences(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    return boxes(df, keys, value_col, weight).select(
        *keys, "lower_fence", "upper_fence"
    )


def select_outliers(
    df: DataFrame, fences_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows outside the given fences, with a ``side`` column. ``df`` may be a streaming DataFrame."""
    side = outlier_side(F.col(value_col))
    outliers_df = null_safe_join(
        df, broadcast_if_small(fences_df), keys, condition=side.isNotNull()
    )
    return outliers_df.select(*df.columns, side.alias("side"))


def outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's fences and return the rows outside them, with a ``side`` column."""
    return select_outliers(df, compute_fences(df, keys, value_col), keys, value_col)


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, int]:
    """Compute the ``frequency`` per group and value in one scan. Return the checkpointed table and its row count."""
    return checkpoint_and_count(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    )


def summarise_outliers(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's size ``n``, box plot statistics, ``n_outliers``, ``n_null`` and ``mean`` in one scan."""
    freq_df, _ = count_value_frequencies(df, keys, value_col)
    return _aggregate_outlier_stats(
        _with_box_stats(freq_df, keys, value_col), keys, value_col
    )


def summarise_outliers_high_cardinality(
    df: DataFrame, metrics: Metrics, group_col: str
) -> DataFrame:
    """Compute size ``n``, box plot statistics and ``n_outliers`` per group and metric when most groups are small.

    A frequency table does not reduce a small group, so its rows are shuffled once for all metrics and sorted as
    arrays. Only large groups use rank selection.
    """
    is_large = F.col("count") > MAX_GROUP_IN_ARRAY
    large_df, n_large = checkpoint_and_count(
        df.groupBy(group_col).count().where(is_large).select(group_col)
    )
    large_df = broadcast_by_row_count(large_df, n_large)
    cols = [group_col, "metric", "n", *BOX_STATS, "n_outliers"]
    stats_df = _summarise_small_groups(
        null_safe_join(df, large_df, [group_col], "left_anti"), metrics, group_col
    ).select(cols)
    if not n_large:
        return stats_df
    values_df = unpivot_metrics(
        null_safe_join(df, large_df, [group_col], "left_semi"), metrics, [group_col]
    )
    return stats_df.union(
        summarise_outliers(values_df, [group_col, "metric"], "metric_value").select(
            cols
        )
    )


def _summarise_small_groups(
    df: DataFrame, metrics: Metrics, group_col: str
) -> DataFrame:
    def build_aggregates(value: Column) -> dict[str, Column]:
        return {"n": F.count("*"), "values": F.sort_array(F.collect_list(value))}

    # collect_list drops nulls, which sort first. A quartile among them has a negative index and evaluates to null.
    n = F.col("n")
    n_null = F.col("n") - F.size("values")
    quartiles = {
        name: F.when(
            n >= bucket,
            F.get("values", (bucket_end(n, bucket, 4) - n_null - 1).cast("int")),
        )
        for bucket, name in enumerate(QUARTILES, start=1)
    }
    return (
        summarise_metrics(
            df.repartition(group_col), [group_col], metrics, build_aggregates
        )
        .withColumns(quartiles)
        .withColumns(tukey_fences(F.col("q1"), F.col("q3")))
        .withColumn(
            "n_outliers",
            F.size(F.filter("values", lambda x: outlier_side(x).isNotNull())).cast(
                "bigint"
            ),
        )
    )


def _with_box_stats(
    freq_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return null_safe_join(
        freq_df, broadcast_if_small(boxes(freq_df, keys, value_col, "frequency")), keys
    )


def _aggregate_outlier_stats(
    freq_stats_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value = F.col(value_col)
    frequency = F.col("frequency")
    n_null = F.sum(F.when(value.isNull(), frequency).otherwise(0))
    return freq_stats_df.groupBy(*keys, "n", *BOX_STATS).agg(
        F.sum(F.when(outlier_side(value).isNotNull(), frequency).otherwise(0)).alias(
            "n_outliers"
        ),
        n_null.alias("n_null"),
        F.try_divide(
            F.sum(value.cast("double") * frequency), F.col("n") - n_null
        ).alias("mean"),
    )


def trim_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Remove each group's outliers and recompute its fences until a pass removes nothing.

    Returns one row per group and ``pass_no``, with ``n_values`` before removal, the fences and ``n_removed``.
    The input is scanned once. Each pass operates on a frequency table of the distinct values, which stays
    distributed until it is small enough for a single task.
    """
    freq_df, n_distinct = count_value_frequencies(df, keys, value_col)
    pass_dfs = []
    while n_distinct > MAX_TALLY_IN_TASK:
        freq_stats_df = _with_box_stats(freq_df, keys, value_col)
        pass_df = checkpoint(
            _aggregate_outlier_stats(freq_stats_df, keys, value_col).select(
                *keys,
                F.lit(len(pass_dfs) + 1).alias("pass_no"),
                F.col("n").alias("n_values"),
                "lower_fence",
                "upper_fence",
                F.col("n_outliers").alias("n_removed"),
            )
        )
        pass_dfs.append(pass_df)
        unconverged_df = broadcast_if_small(
            pass_df.where(F.col("n_removed") > 0).select(*keys, "n_removed")
        )
        inliers_df = freq_stats_df.where(
            outlier_side(F.col(value_col)).isNull()
        ).select(*freq_df.columns)
        freq_df, n_distinct = checkpoint_and_count(
            null_safe_join(inliers_df, unconverged_df, keys).drop("n_removed")
        )
    pass_dfs.append(
        _trim_groups_in_arrow(freq_df, keys, value_col, first_pass=len(pass_dfs) + 1)
    )
    return reduce(DataFrame.unionByName, pass_dfs)


def _trim_groups_in_arrow(
    freq_df: DataFrame, keys: Sequence[str], value_col: str, first_pass: int
) -> DataFrame:
    schema = StructType(
        [*freq_df.select(*keys).schema, *StructType.fromDDL(_TRIM_PASS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def trim_group(group: pa.Table) -> pa.Table:
        non_null = group.filter(group[value_col].is_valid()).sort_by(value_col)
        values = non_null[value_col].to_numpy().astype(float)
        counts = non_null["frequency"].to_numpy()
        n_null = int(group["frequency"].to_numpy().sum() - counts.sum())
        group_key = [group[name][0].as_py() for name in keys]
        pass_rows = []
        while True:
            n, cumulative_counts = n_null + int(counts.sum()), n_null + np.cumsum(
                counts
            )
            ranks = [bucket * (n // 4) + min(bucket, n % 4) for bucket in (1, 3)]
            lower = None
            upper = None
            is_outlier = np.zeros(len(values), dtype=bool)
            if n >= 3 and ranks[0] > n_null:
                q1, q3 = values[np.searchsorted(cumulative_counts, ranks)]
                lower = q1 - (q3 - q1) * IQR_MULTIPLIER
                upper = q3 + (q3 - q1) * IQR_MULTIPLIER
                is_outlier = (values < lower) | (values > upper)
            pass_rows.append(
                (
                    *group_key,
                    first_pass + len(pass_rows),
                    n,
                    lower,
                    upper,
                    counts[is_outlier].sum(),
                )
            )
            if not is_outlier.any():
                return pa.table(list(zip(*pass_rows)), schema=arrow_schema)
            values = values[~is_outlier]
            counts = counts[~is_outlier]

    return freq_df.groupBy(*keys).applyInArrow(trim_group, schema)
