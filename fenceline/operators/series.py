"""Daily time series operators. Each series has at most one row per calendar day, which bounds window sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Zero-fill missing days between the first and last date of each series."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.withColumn("_until", F.coalesce(F.date_sub(next_date, 1), F.col(date_col)))
        .withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), F.datediff("_until", date_col)))
        )
        .select(
            *keys,
            F.date_add(date_col, F.col("_offset")).alias(date_col),
            F.when(F.col("_offset") == 0, F.col(value_col))
            .otherwise(0)
            .alias(value_col),
        )
    )


def autocorrelation(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, max_lag: int
) -> DataFrame:
    """Compute ``n_pairs`` and ``autocorrelation`` per series and ``lag_days``, treating missing days as zero.

    The autocorrelation is null if there are no pairs or the series is constant.
    """
    series_window = Window.partitionBy(*keys)
    deviation = F.col("_deviation")
    following_deviations = F.collect_list(deviation).over(
        series_window.orderBy(date_col).rowsBetween(1, max_lag)
    )
    lead_deviation = F.try_element_at("_following", "lag_days")
    return (
        fill_missing_days(df, keys, date_col, value_col)
        .withColumn(
            "_deviation", F.col(value_col) - F.avg(value_col).over(series_window)
        )
        .withColumn("_following", following_deviations)
        .withColumn("lag_days", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
        .groupBy(*keys, "lag_days")
        .agg(
            F.count(lead_deviation).alias("n_pairs"),
            F.try_divide(
                F.sum(deviation * lead_deviation), F.sum(deviation * deviation)
            ).alias("autocorrelation"),
        )
    )
