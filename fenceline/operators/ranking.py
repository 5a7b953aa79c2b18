"""Distributed row numbers and running totals that avoid moving a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fenceline.operators.joins import broadcast_if_small, null_safe_join
from fenceline.operators.lineage import checkpoint_and_count, materialize

# Maximum number of summary rows to sort in a single task.
MAX_ROWS_IN_ONE_TASK = 500_000


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add 1-based row numbers per group by ``order_by``. Range partitioning spreads large groups across tasks."""
    return with_presorted_row_numbers(
        df.orderBy(*keys, *order_by), keys, F.spark_partition_id(), name
    )


def with_summary_row_numbers(
    summary_df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Sort and number aggregated rows in one task, falling back to a distributed sort if there are too many."""
    summary_df, n_rows = checkpoint_and_count(summary_df)
    if n_rows > MAX_ROWS_IN_ONE_TASK:
        return with_row_numbers(summary_df, [], order_by, name).orderBy(name)
    return summary_df.coalesce(1).withColumn(
        name, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def with_presorted_row_numbers(
    df: DataFrame, keys: Sequence[str], segment_id: Column, name: str
) -> DataFrame:
    """Add 1-based row numbers per group in the existing row order, without shuffling the rows.

    A group consists of segments ordered by ``segment_id``. Each is a run of consecutive rows in one partition,
    such as a file block. A row's number is its position in its segment plus the sizes of all preceding segments.
    Positions are materialized first, because recomputing the same plan may partition the data differently.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_stretch": segment_id, "_place": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_stretch")
    offsets_df = (
        indexed_df.groupBy(*keys, "_stretch")
        .agg(F.count("*").alias("_length"), F.max("_place").alias("_last"))
        .select(
            *keys,
            "_stretch",
            (F.sum("_length").over(cumulative_window) - F.col("_last")).alias("_shift"),
        )
    )
    return (
        null_safe_join(indexed_df, broadcast_if_small(offsets_df), [*keys, "_stretch"])
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_stretch", "_place", "_shift")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals per group by a unique ``order_by``. ``totals`` maps output names to the columns to sum.

    Range partitioning spreads large groups across tasks. Each partition is offset by the sums of those before it.
    """
    ranged_df = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        f"_before_{name}": F.sum(F.sum(col)).over(preceding_window)
        for name, col in totals.items()
    }
    offsets_df = ranged_df.groupBy(*keys, "_range").agg(
        *(offset.alias(name) for name, offset in offsets.items())
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(order_by)
    sums = {
        name: F.zeroifnull(f"_before_{name}") + F.sum(col).over(range_window)
        for name, col in totals.items()
    }
    return (
        null_safe_join(ranged_df, broadcast_if_small(offsets_df), [*keys, "_range"])
        .withColumns(sums)
        .drop("_range", *offsets)
    )
