"""Counts, rates and totals of the stored posts, by type, account and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.domain.posts import (
    COUNTERS,
    DAILY_COUNTERS,
    ENGAGEMENT_RATE_COUNTERS,
    PostMetricStats,
    extract_hashtags,
    profile_optional_column_nulls,
    post_metrics,
    publish_date,
    rate,
    build_report_panels,
    aggregate_daily_totals,
)
from fenceline.operators.correlation import compute_correlations
from fenceline.operators.lineage import checkpoint
from fenceline.operators.metrics import (
    unpivot_metrics,
    summarise_metrics,
    fill_missing_labels,
)
from fenceline.operators.outliers import compute_fences
from fenceline.operators.profiling import count_by_category
from fenceline.operators.series import autocorrelation
from fenceline.sources.catalog import read_table


def _read_dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").filter(
        F.col("publish_time").isNotNull()
    )


def post_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and the null count for each of the three optional columns."""
    return profile_optional_column_nulls(read_table(spark, data_dir, "posts"))


def posts_missing_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts where ``follows`` is null."""
    null_follows_df = read_table(spark, data_dir, "posts").filter(
        F.col("follows").isNull()
    )
    return null_follows_df.select(
        "post_id", "account_id", "post_type", "publish_time", "permalink", "impressions"
    )


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by type, ranked by ascending count."""
    return count_by_category(
        read_table(spark, data_dir, "posts"), "post_type", "nb_posts"
    )


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's likes, shares, follows and reach per 1,000 impressions, truncated toward zero."""
    rates = [
        rate(counter).alias(f"{counter}_rate") for counter in ENGAGEMENT_RATE_COUNTERS
    ]
    return read_table(spark, data_dir, "posts").select("post_id", "impressions", *rates)


def post_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population variance of each metric by post type."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_values": F.count(value),
            "mean_value": F.avg(value),
            "variance": F.var_pop(value),
        }

    return summarise_metrics(
        read_table(spark, data_dir, "posts"),
        ["post_type"],
        post_metrics(),
        build_aggregates,
    )


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post and account counts, totals and rates by hashtag. A post counts once per distinct tag."""
    tagged_df = read_table(spark, data_dir, "posts").withColumn(
        "tag", F.explode(extract_hashtags())
    )
    return tagged_df.groupBy("tag").agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("account_id").alias("n_accounts"),
        *(F.sum(name).alias(f"total_{name}") for name in DAILY_COUNTERS),
        (F.sum("impressions") / F.count("*")).alias("impressions_per_post"),
        F.try_divide(1000.0 * F.sum("likes"), F.sum("impressions")).alias(
            "likes_per_1000"
        ),
    )


def counter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between counters, excluding ``plays`` as it is mostly null."""
    correlations_df = compute_correlations(
        read_table(spark, data_dir, "posts"),
        [name for name in COUNTERS if name != "plays"],
    )
    return correlations_df.withColumnsRenamed(
        {"column_a": "counter_a", "column_b": "counter_b", "n_rows": "n_posts"}
    )


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's post count, null counts, most frequent post type, active days and totals.

    Grouping sets aggregate by type and by day in one scan, which also pre-aggregates large accounts before the shuffle.
    """
    counts = {
        "n_posts": F.count("*"),
        "n_null_follows": F.count_if(F.col("follows").isNull()),
        "n_null_plays": F.count_if(F.col("plays").isNull()),
    }
    totals = {f"total_{name}": F.sum(name) for name in DAILY_COUNTERS}
    subtotals_df = (
        read_table(spark, data_dir, "posts")
        .select("*", publish_date())
        .groupingSets(
            [["account_id", "post_type"], ["account_id", "publish"]],
            "account_id",
            "post_type",
            "publish",
        )
        .agg(
            (F.grouping("publish") == 1).alias("by_type"),
            *(value.alias(name) for name, value in (counts | totals).items()),
        )
    )

    def when_grouped_by_type(value: Column) -> Column:
        return F.when(F.col("by_type"), value)

    return subtotals_df.groupBy("account_id").agg(
        *(F.sum(when_grouped_by_type(F.col(name))).alias(name) for name in counts),
        F.min(when_grouped_by_type(F.struct(-F.col("n_posts"), "post_type")))[
            "post_type"
        ].alias("top_type"),
        F.count("publish").alias("active_days"),
        *(F.sum(when_grouped_by_type(F.col(name))).alias(name) for name in totals),
    )


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum impressions and likes by publish date, numbering the rows in date order with nulls first."""
    # An unpartitioned window is safe here because there is only one row per date.
    sort_no = F.row_number().over(Window.orderBy("publish")).cast("bigint")
    return (
        aggregate_daily_totals(read_table(spark, data_dir, "posts"))
        .drop("n_posts")
        .withColumn("sort_no", sort_no)
    )


def weekday_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-post impressions and likes by weekday (Monday = 1)."""
    return (
        aggregate_daily_totals(_read_dated_posts(spark, data_dir))
        .groupBy((F.weekday("publish") + 1).alias("weekday_no"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n_posts").alias("n_posts"),
            *(F.sum(f"total_{name}").alias(f"total_{name}") for name in DAILY_COUNTERS),
        )
        .withColumns(
            {
                f"{name}_per_post": F.col(f"total_{name}") / F.col("n_posts")
                for name in DAILY_COUNTERS
            }
        )
    )


def daily_periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of daily impressions and likes at lags of 1 to 28 days."""
    series = {name: F.col(f"total_{name}") for name in DAILY_COUNTERS}
    totals_df = unpivot_metrics(
        aggregate_daily_totals(_read_dated_posts(spark, data_dir)),
        series,
        ["publish"],
        "series",
    )
    lags = range(1, 29)
    autocorrelation_df = autocorrelation(
        totals_df, ["series"], "publish", "metric_value", max_lag=lags[-1]
    )
    return fill_missing_labels(
        autocorrelation_df, {"series": series, "lag_days": lags}, {"n_pairs": 0}
    )


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose impressions or likes exceed the upper fence of daily totals, with each day's top post."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        top_post = F.max(
            F.struct(
                value.alias("value"),
                F.bitwise_not("post_id").alias("smallest_id_last"),
                "post_id",
            )
        )
        return {
            "day_total": F.sum(value),
            "n_posts": F.count("*"),
            "top_post_id": top_post["post_id"],
            "top_value": top_post["value"],
        }

    posts_df = _read_dated_posts(spark, data_dir).select("*", publish_date())
    series = {name: F.col(name) for name in DAILY_COUNTERS}
    daily_df = checkpoint(
        summarise_metrics(posts_df, ["publish"], series, build_aggregates, "series")
    )
    return (
        daily_df.join(compute_fences(daily_df, ["series"], "day_total"), "series")
        .filter(F.col("day_total") > F.col("upper_fence"))
        .select(
            "series",
            "publish",
            "day_total",
            "upper_fence",
            "n_posts",
            "top_post_id",
            "top_value",
        )
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the eight-panel EDA report from the stored posts."""
    posts_df = read_table(spark, data_dir, "posts")
    return build_report_panels(posts_df, PostMetricStats.of(posts_df))
