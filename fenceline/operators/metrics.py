"""Helpers for computing aggregates over multiple named metrics in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Metrics = Mapping[str, Column]

# Group label for grand total rows. ``is_overall`` distinguishes it from a real group with the same name.
OVERALL_LABEL = "all"


def unpivot_metrics(
    df: DataFrame, metrics: Metrics, id_cols: Sequence[str] = (), name: str = "metric"
) -> DataFrame:
    """Unpivot to one row per input row and metric, with columns ``id_cols``, ``name`` and ``metric_value``."""
    return df.unpivot(
        list(id_cols),
        [expr.alias(label) for label, expr in metrics.items()],
        name,
        "metric_value",
    )


def with_overall_group(df: DataFrame, group_col: str) -> DataFrame:
    """Emit each row twice: once for its own group and once for the overall group, flagged by ``is_overall``."""
    return df.withColumn(
        "is_overall", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn(
        group_col,
        F.when(F.col("is_overall"), OVERALL_LABEL).otherwise(F.col(group_col)),
    )


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[object, Mapping[str, Column]],
    name: str,
) -> DataFrame:
    """Compute the aggregates for each label and return one row per group and label.

    All labels must use the same aggregate names. Unpivoting after aggregation groups each input row only once.
    """
    agg_structs = [
        F.struct(
            F.lit(label).alias(name),
            *(expr.alias(col_name) for col_name, expr in agg_exprs.items()),
        )
        for label, agg_exprs in aggregates.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*agg_structs).alias("_figures"))
        .select(*keys, F.inline("_figures"))
    )


def summarise_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Metrics,
    agg_fn: Callable[[Column], Mapping[str, Column]],
    name: str = "metric",
) -> DataFrame:
    """Aggregate every metric with ``agg_fn`` and return one row per group and metric."""
    return aggregate_and_unpivot(
        df, keys, {label: agg_fn(expr) for label, expr in metrics.items()}, name
    )


def fill_missing_labels(
    df: DataFrame, labels: Mapping[str, Sequence], defaults: Mapping[str, int]
) -> DataFrame:
    """Add a row for each missing combination of ``labels``. Other columns are null unless set in ``defaults``."""
    label_grid_df = df.sparkSession.range(1, numPartitions=1)
    for name, values in labels.items():
        label_grid_df = label_grid_df.withColumn(name, F.explode(F.lit(list(values))))
    return (
        label_grid_df.join(df, list(labels), "left")
        .select(df.columns)
        .fillna(dict(defaults))
    )
