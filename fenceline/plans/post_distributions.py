"""Quartiles, IQR fences and outliers for impressions and the four engagement rates.

Quartiles are exact unless a query is documented as an estimate. Each is the maximum value of an ``ntile(4)``
bucket within the group, with nulls sorted first and included in the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.posts import (
    is_high_impression_outlier,
    count_outliers_per_metric,
    post_metrics,
    rate,
)
from fenceline.functions.numeric import outlier_side
from fenceline.operators.joins import broadcast_if_small
from fenceline.operators.lineage import checkpoint
from fenceline.operators.metrics import Metrics, unpivot_metrics, fill_missing_labels
from fenceline.operators.outliers import (
    compute_fences,
    summarise_outliers,
    outliers,
    summarise_outliers_high_cardinality,
    count_value_frequencies,
    trim_outliers_iteratively,
)
from fenceline.operators.quartiles import (
    BOX_STATS,
    assign_buckets,
    compute_bucket_boundaries,
    compute_metric_box_stats,
)
from fenceline.operators.ranking import with_row_numbers
from fenceline.operators.sketches import estimate_box_stats
from fenceline.sources.catalog import read_table


def _read_metric_values(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return unpivot_metrics(read_table(spark, data_dir, "posts"), post_metrics(), keep)


def post_quartile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a quartile bucket per metric, breaking ties by ``post_id``."""
    values = _read_metric_values(spark, data_dir, "post_id")
    bucketed = assign_buckets(values, ["metric"], "metric_value", "post_id", "quartile")
    return bucketed.select("metric", "post_id", "metric_value", "quartile")


def post_quartile_buckets_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post a quartile bucket per metric within its post type, breaking ties by ``post_id``."""
    values = _read_metric_values(spark, data_dir, "post_id", "post_type")
    bucketed = assign_buckets(
        values, ["metric", "post_type"], "metric_value", "post_id", "quartile"
    )
    return bucketed.select("metric", "post_id", "post_type", "metric_value", "quartile")


def quartile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and maximum value of each quartile bucket, per metric."""
    breaks = compute_bucket_boundaries(
        _read_metric_values(spark, data_dir), ["metric"], "metric_value"
    )
    return breaks.withColumnsRenamed(
        {"bucket": "quartile", "n_rows": "n_posts", "greatest": "quartile_break"}
    )


def quartile_breaks_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value of each of the first three quartile buckets, per metric and post type."""
    values = _read_metric_values(spark, data_dir, "post_type")
    breaks = compute_bucket_boundaries(
        values, ["metric", "post_type"], "metric_value", last=3
    )
    return breaks.drop("n_rows").withColumnsRenamed(
        {"bucket": "quartile", "greatest": "quartile_break"}
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and IQR fences of each metric, per post type and overall."""
    return compute_metric_box_stats(
        read_table(spark, data_dir, "posts"), post_metrics(), "post_type"
    )


def named_metric_distribution(
    spark: SparkSession, data_dir: str, metrics: Metrics | None = None
) -> DataFrame:
    """Compute box plot statistics for ``metrics``, which defaults to save rate, comment rate and caption length."""
    metrics = metrics or {
        "saves_rate": rate("saves"),
        "comments_rate": rate("comments"),
        "caption_length": F.length("description"),
    }
    return compute_metric_box_stats(
        read_table(spark, data_dir, "posts"), metrics, "post_type"
    )


def account_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, IQR fences and outlier count of each metric within each account."""
    summary = summarise_outliers_high_cardinality(
        read_table(spark, data_dir, "posts"), post_metrics(), "account_id"
    )
    return summary.withColumnRenamed("n", "n_posts")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the posts outside each metric's overall IQR fences, numbered by ascending value."""
    # Checkpoint the outliers, a small fraction of the scan: the range sort reads its input twice (sample and shuffle).
    outlier_rows = checkpoint(
        outliers(
            _read_metric_values(spark, data_dir, "post_id"), ["metric"], "metric_value"
        )
    )
    numbered = with_row_numbers(
        outlier_rows, ["metric"], ["metric_value", "post_id"], "sort_no"
    )
    return numbered.select("metric", "post_id", "metric_value", "side", "sort_no")


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts outside each metric's overall IQR fences."""
    return count_outliers_per_metric(read_table(spark, data_dir, "posts"))


def outlier_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type's outliers against overall and per-type fences, to separate unusual posts from unusual types."""
    group_cols = ["metric", "post_type"]
    frequencies, _ = count_value_frequencies(
        _read_metric_values(spark, data_dir, "post_type"), group_cols, "metric_value"
    )
    scopes = {"n_outliers_overall": ["metric"], "n_outliers_in_type": group_cols}
    counts = frequencies
    n_outliers = F.when(outlier_side(F.col("metric_value")).isNull(), 0).otherwise(
        F.col("frequency")
    )
    for name, keys in scopes.items():
        fences = broadcast_if_small(
            compute_fences(frequencies, keys, "metric_value", weight="frequency")
        )
        counts = counts.join(fences, keys).select(
            *counts.columns, n_outliers.alias(name)
        )
    sum_exprs = [F.sum(name).alias(name) for name in scopes]
    return counts.groupBy(*group_cols).agg(
        F.sum("frequency").alias("n_posts"), *sum_exprs
    )


def outlier_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each type's posts and impressions from posts above the overall upper impressions fence."""
    posts = read_table(spark, data_dir, "posts")
    is_high_outlier = is_high_impression_outlier(posts)
    outlier_impressions = F.sum(
        F.when(is_high_outlier, F.col("impressions")).otherwise(0)
    )
    return posts.groupBy("post_type").agg(
        F.count("*").alias("n_posts"),
        F.count_if(is_high_outlier).alias("n_high"),
        (F.count_if(is_high_outlier) / F.count("*")).alias("post_share"),
        F.try_divide(outlier_impressions, F.sum("impressions")).alias(
            "impression_share"
        ),
    )


def follows_zero_fill_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the follow rate distribution with null follows preserved versus filled with zero."""
    treatments = {
        "null_kept": rate("follows"),
        "null_as_zero": rate(F.zeroifnull("follows")),
    }
    rates = unpivot_metrics(
        read_table(spark, data_dir, "posts"), treatments, name="treatment"
    )
    summary = summarise_outliers(rates, ["treatment"], "metric_value")
    summary = fill_missing_labels(
        summary, {"treatment": treatments}, {"n_null": 0, "n_outliers": 0}
    )
    return summary.select(
        "treatment",
        "n_null",
        F.col("mean").alias("mean_rate"),
        *BOX_STATS,
        "n_outliers",
    )


def repeated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each metric's inlier range by iteratively removing outliers until none remain."""
    pass_stats = trim_outliers_iteratively(
        _read_metric_values(spark, data_dir), ["metric"], "metric_value"
    )
    return fill_missing_labels(
        pass_stats,
        {"metric": post_metrics()},
        {"pass_no": 1, "n_values": 0, "n_removed": 0},
    )


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate box plot statistics in one pass, within a rank error of 0.1%, excluding nulls."""
    return estimate_box_stats(
        read_table(spark, data_dir, "posts"), post_metrics(), "post_type", overall=True
    )


def approx_monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's quartiles per publish month, with an exact count of values outside the derived fences."""
    posts = (
        read_table(spark, data_dir, "posts")
        .filter(F.col("publish_time").isNotNull())
        .withColumn("month_start", F.trunc(F.to_date("publish_time"), "month"))
    )
    estimates = broadcast_if_small(
        estimate_box_stats(posts, post_metrics(), "month_start")
    )
    return (
        unpivot_metrics(posts, post_metrics(), ["month_start"])
        .join(estimates, ["metric", "month_start"])
        .groupBy("metric", "month_start", "n_values", "q1", "q3")
        .agg(F.count(outlier_side(F.col("metric_value"))).alias("n_outliers"))
    )
