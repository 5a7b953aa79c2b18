"""Helpers for joining rows to per-group aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.lineage import checkpoint_and_count

# Broadcast threshold: about 100 MB for rows consisting of keys and a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is small, otherwise a sort-merge join, regardless of Spark's estimate."""
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint and count a join side with few columns, and broadcast it if it is small.

    Adaptive query execution (AQE) only learns an aggregate's size after it has started shuffling the other side too.
    Above the broadcast threshold, the join shuffles and AQE splits the skewed partitions.
    """
    return broadcast_by_row_count(*checkpoint_and_count(df))


def null_safe_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal like ``groupBy`` does. Join keys appear once in the output.

    With no keys, all rows form one group whose single result row is attached through a scalar subquery.
    """
    if not keys:
        if how != "inner":
            raise ValueError(f"A {how} join needs at least one key.")
        group_struct = F.col("_group")
        joined_df = df.withColumn(
            "_group", groups_df.select(F.struct("*")).scalar()
        ).filter(group_struct.isNotNull())
        joined_df = joined_df.select("*", "_group.*").drop(group_struct)
        return joined_df if condition is None else joined_df.filter(condition)
    key_aliases = {key: f"_{key}_of_group" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        conditions.append(condition)
    return df.join(groups_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
