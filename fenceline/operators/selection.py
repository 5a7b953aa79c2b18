"""Exact order statistics per group, without sorting or shuffling the rows.

A window ordered by value sends a whole group to one task. This module builds a histogram instead and uses
cumulative counts to locate the bin containing each target rank. If that bin has a single distinct value, the
rank is resolved; otherwise the bin is split into finer bins and its rows are counted again.

The number of bins per group is bounded regardless of the data, so skewed groups or values add no extra cost.
Integers below 65,536 are resolved in the first pass, and a trillion distinct doubles in about three passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fenceline.operators.joins import broadcast_by_row_count, null_safe_join
from fenceline.operators.lineage import checkpoint_and_count

# Bins with at most this many rows are counted by distinct value. Larger bins are split into sqrt(row count)
# equal-width sub-bins, capped at MAX_SUB_BINS. The square root keeps both this pass and the next one small.
MAX_ROWS_BY_VALUE = 50_000
MAX_SUB_BINS = 65_536


def select_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
    weight: str | None = None,
) -> DataFrame:
    """Find the values at the given ranks in each group, in ascending order with nulls first.

    ``ranks_fn`` maps a group's size to the 1-based target ranks and may reference the key columns.
    ``weight`` names an optional column of frequency weights.

    Returns one row per group and existing rank: the keys, ``n`` (group size), ``slot`` (1-based index into the
    target ranks), ``rank``, ``value`` and ``n_before`` (number of rows that sort strictly before that value).
    """
    is_integral = isinstance(df.schema[value_col].dataType, IntegralType)
    value = F.col(value_col).cast("bigint" if is_integral else "double")
    values_df = df.select(
        *keys,
        value.alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        (
            _integer_magnitude_bin(value)
            if is_integral
            else _double_magnitude_bin(value)
        ).alias("_magnitude"),
    )
    is_unresolved = ~F.col("_low").eqNullSafe(F.col("_high"))
    bins_df, n_unresolved = checkpoint_and_count(
        _find_initial_bins(values_df, keys, ranks_fn), is_unresolved
    )
    resolved_df = bins_df.filter(~is_unresolved)
    while n_unresolved:
        unresolved_df = broadcast_by_row_count(
            bins_df.filter(is_unresolved), n_unresolved
        )
        bins_df, n_unresolved = checkpoint_and_count(
            _refine_bins(values_df, keys, unresolved_df), is_unresolved
        )
        resolved_df = resolved_df.unionByName(bins_df.filter(~is_unresolved))
    return resolved_df.select(
        *keys, "n", "slot", "rank", F.col("_low").alias("value"), "n_before"
    )


def _integer_magnitude_bin(value: Column) -> Column:
    """Assign one bin per integer below 2^16 and 4,096 bins per power of two above (under 520,000 in total)."""
    value = value.cast("double")
    abs_value = F.abs(value)
    return F.when(abs_value < 65_536, value).otherwise(
        F.signum(value) * F.rint(F.log2(abs_value) * 4_096)
    )


def _double_magnitude_bin(value: Column) -> Column:
    """Assign 128 bins per power of two, starting at the smallest double, 2^-1074 (under 540,000 in total)."""
    return F.when(value == 0, 0.0).otherwise(
        F.signum(value) * F.rint((F.log2(F.abs(value)) + 1_075) * 128)
    )


def _build_histogram(df: DataFrame, keys: Sequence[str], bin_id: Column) -> DataFrame:
    """Compute each bin's size, min and max, plus the row counts of the preceding bins and of the whole group."""
    window = Window.partitionBy(*keys).orderBy("_low")
    size = F.col("_size")
    n_below = (
        F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    n_total = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.groupBy(*keys, bin_id)
        .agg(
            F.sum("_weight").alias("_size"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumns({"_below": n_below, "_total": n_total})
    )


def _filter_bins_containing_rank(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    rank_in_bin = F.col("rank") - F.col("n_before")
    return bins_df.filter(rank_in_bin.between(1, F.col("_size"))).select(
        *keys, "n", "slot", "rank", "n_before", "_magnitude", "_size", "_low", "_high"
    )


def _find_initial_bins(
    df: DataFrame, keys: Sequence[str], ranks_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    target_ranks = [
        F.struct(F.lit(slot).alias("slot"), rank.cast("bigint").alias("rank"))
        for slot, rank in enumerate(ranks_fn(F.col("n")), start=1)
    ]
    bins_df = _build_histogram(df, keys, F.col("_magnitude")).withColumnsRenamed(
        {"_total": "n", "_below": "n_before"}
    )
    return _filter_bins_containing_rank(
        bins_df.select("*", F.inline(F.array(*target_ranks))), keys
    )


def _refine_bins(
    df: DataFrame, keys: Sequence[str], unresolved_df: DataFrame
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    # The min and max always fall into different sub-bins, so every pass makes progress.
    equal_width_bin = F.floor(
        (value - low) / (high - low) * F.least(F.sqrt("_size"), F.lit(MAX_SUB_BINS))
    )
    sub_bin_id = F.when(F.col("_size") <= MAX_ROWS_BY_VALUE, value).otherwise(
        equal_width_bin
    )
    candidates_df = null_safe_join(
        df, unresolved_df, [*keys, "_magnitude"], condition=value.between(low, high)
    )
    histogram_keys = [*keys, "n", "slot", "rank", "n_before", "_magnitude"]
    bins_df = _build_histogram(
        candidates_df, histogram_keys, sub_bin_id.alias("_subcell")
    )
    return _filter_bins_containing_rank(
        bins_df.withColumn("n_before", F.col("n_before") + F.col("_below")), keys
    )
