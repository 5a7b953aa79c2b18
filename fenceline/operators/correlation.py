"""Pairwise Pearson and Spearman correlations over the rows where both columns are non-null.

A rank depends only on the value and on which rows are included. Ranks are therefore computed from each column's
value counts and joined back, which avoids sorting the input rows to rank them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.joins import broadcast_by_row_count
from fenceline.operators.lineage import checkpoint
from fenceline.operators.metrics import unpivot_metrics, fill_missing_labels
from fenceline.operators.ranking import with_running_totals


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``pearson`` and ``spearman`` for each ``(column_a, column_b)`` pair.

    Ties get their average rank. Both coefficients are null if either column is constant or has no values.
    """
    pairs = list(combinations(range(len(columns)), 2))
    ranked_df = _with_ranks(
        df.select(*columns).toDF(*(f"x{i}" for i in range(len(columns))))
    )

    def build_pair_struct(pair_idx: int, a: int, b: int) -> Column:
        fields = {"pair": pair_idx, "a": ranked_df[f"x{a}"], "b": ranked_df[f"x{b}"]}
        fields |= {
            "rank_a": ranked_df[f"ranks_x{a}"][b],
            "rank_b": ranked_df[f"ranks_x{b}"][a],
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    correlations_df = (
        ranked_df.select(
            F.inline(
                F.array(
                    *(
                        build_pair_struct(pair_idx, *pair)
                        for pair_idx, pair in enumerate(pairs)
                    )
                )
            )
        )
        .dropna(subset=["a", "b"])
        .groupBy("pair")
        .agg(F.count("*"), _pearson("a", "b"), _pearson("rank_a", "rank_b"))
        .toDF("pair", "n_rows", "pearson", "spearman")
    )
    name_a, name_b = (
        F.lit([columns[i] for i in indices])[F.col("pair")] for indices in zip(*pairs)
    )
    all_pairs_df = fill_missing_labels(
        correlations_df, {"pair": range(len(pairs))}, {"n_rows": 0}
    )
    return all_pairs_df.select(
        name_a.alias("column_a"),
        name_b.alias("column_b"),
        "n_rows",
        "pearson",
        "spearman",
    )


def _with_ranks(df: DataFrame) -> DataFrame:
    """Add a rank array per column. Element i is the value's rank among the rows where column i is non-null."""
    names = df.columns
    not_null_flags = {f"with_{name}": F.col(name).isNotNull() for name in names}
    unpivoted_df = unpivot_metrics(
        df.withColumns(not_null_flags),
        {name: F.col(name) for name in names},
        list(not_null_flags),
    )
    counts_df = (
        unpivoted_df.dropna()
        .groupBy("metric", "metric_value")
        .agg(*(F.count_if(flag).alias(flag) for flag in not_null_flags))
    )
    totals_df = with_running_totals(
        counts_df,
        ["metric"],
        F.col("metric_value"),
        {f"last_{flag}": flag for flag in not_null_flags},
    )
    mean_ranks = F.array(
        *(F.col(f"last_{flag}") - (F.col(flag) - 1) / 2 for flag in not_null_flags)
    )
    ranks_df = checkpoint(
        totals_df.select("metric", "metric_value", mean_ranks.alias("ranks"))
    )

    distinct_counts = dict(ranks_df.groupBy("metric").count().collect())
    for name in names:
        lookup_df = (
            ranks_df.filter(F.col("metric") == name)
            .drop("metric")
            .toDF(name, f"ranks_{name}")
        )
        df = df.join(
            broadcast_by_row_count(lookup_df, distinct_counts.get(name, 0)),
            name,
            "left",
        )
    return df


def _pearson(a: str, b: str) -> Column:
    """Compute Pearson's r. Constant columns are detected by min and max, as rounding gives them a tiny variance."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(
        both_vary & coefficient.isNotNull(),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)),
    )
