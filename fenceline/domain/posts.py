"""Post export schema, engagement metrics and counter refreshes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.numeric import outlier_side, per_mille
from fenceline.operators.constraints import ColumnRule, TableRules
from fenceline.operators.lineage import checkpoint
from fenceline.operators.metrics import (
    Metrics,
    unpivot_metrics,
    fill_missing_labels,
    with_overall_group,
)
from fenceline.operators.outliers import compute_fences, count_value_frequencies
from fenceline.operators.profiling import null_profile
from fenceline.operators.quartiles import BOX_STATS, boxes

COUNTERS = (
    "impressions",
    "reach",
    "likes",
    "shares",
    "follows",
    "comments",
    "saves",
    "plays",
)
OPTIONAL_COLUMNS = ("follows", "plays", "data_comment")
ENGAGEMENT_RATE_COUNTERS = ("likes", "shares", "follows", "reach")
DAILY_COUNTERS = ("impressions", "likes")

# Export columns in file order. Length limits are in code points.
POST_RULES = TableRules(
    columns=(
        ColumnRule("post_id", "bigint"),
        ColumnRule("description", "string"),
        ColumnRule("duration", "bigint"),
        ColumnRule("publish_time", "timestamp_ntz"),
        ColumnRule("permalink", "string", max_length=50),
        ColumnRule("post_type", "string", max_length=30),
        ColumnRule("data_comment", "string", required=False, max_length=100),
        ColumnRule("date_label", "string"),
        *(
            ColumnRule(name, "bigint", required=name not in OPTIONAL_COLUMNS)
            for name in COUNTERS
        ),
    ),
    key="post_id",
    min_records=2,
)


def rate(counter: Column | str) -> Column:
    """Return a counter per 1,000 impressions, truncated toward zero, or null if there are no impressions."""
    return per_mille(
        F.col(counter) if isinstance(counter, str) else counter, F.col("impressions")
    )


def post_metrics() -> Metrics:
    """Return the five post analysis metrics: impressions and four engagement rates."""
    rates = {
        f"{counter}*1000 / impressions": rate(counter)
        for counter in ENGAGEMENT_RATE_COUNTERS
    }
    return {"impressions": F.col("impressions"), **rates}


def extract_hashtags() -> Column:
    """Extract the distinct lowercased hashtags from ``description``, without the leading ``#``."""
    tags = F.regexp_extract_all("description", F.lit(r"#([\p{L}\p{M}\p{Nd}_]+)"))
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))


def publish_date() -> Column:
    return F.to_date("publish_time").alias("publish")


def aggregate_daily_totals(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and counter totals by publish date, including null dates. ``posts`` may be a stream."""
    totals = [F.sum(counter).alias(f"total_{counter}") for counter in DAILY_COUNTERS]
    return posts.groupBy(publish_date()).agg(F.count("*").alias("n_posts"), *totals)


def profile_optional_column_nulls(posts: DataFrame) -> DataFrame:
    return null_profile(posts, OPTIONAL_COLUMNS).withColumnRenamed("n_rows", "n_posts")


@dataclass(frozen=True)
class PostMetricStats:
    """Metric value ``frequencies`` by post type, and box plot statistics (``boxes``) per type and overall."""

    frequencies: DataFrame
    boxes: DataFrame

    @classmethod
    def of(cls, posts: DataFrame) -> PostMetricStats:
        metric_values = unpivot_metrics(posts, post_metrics(), ["post_type"])
        frequencies, _ = count_value_frequencies(
            metric_values, ["metric", "post_type"], "metric_value"
        )
        with_overall = with_overall_group(frequencies, "post_type")
        group_keys = ["metric", "is_overall", "post_type"]
        return cls(
            frequencies,
            checkpoint(boxes(with_overall, group_keys, "metric_value", "frequency")),
        )

    def outlier_counts(self) -> DataFrame:
        return _count_outliers(self.frequencies, self.boxes.filter("is_overall"))


def count_outliers_per_metric(posts: DataFrame) -> DataFrame:
    frequencies, _ = count_value_frequencies(
        unpivot_metrics(posts, post_metrics()), ["metric"], "metric_value"
    )
    return _count_outliers(
        frequencies,
        compute_fences(frequencies, ["metric"], "metric_value", "frequency"),
    )


def _count_outliers(frequencies: DataFrame, overall_stats: DataFrame) -> DataFrame:
    """Count posts and outliers per metric. ``overall_stats`` has one row of fences for each of the five metrics."""
    fences = overall_stats.select("metric", "lower_fence", "upper_fence")
    outlier_frequency = F.when(
        outlier_side(F.col("metric_value")).isNotNull(), F.col("frequency")
    )
    counts = (
        frequencies.join(F.broadcast(fences), "metric")
        .groupBy(fences.columns)
        .agg(
            F.sum("frequency").alias("n_posts"),
            F.sum(outlier_frequency).alias("n_outliers"),
        )
    )
    return fill_missing_labels(
        counts, {"metric": post_metrics()}, {"n_posts": 0, "n_outliers": 0}
    )


def is_high_impression_outlier(baseline_posts: DataFrame) -> Column:
    """Check whether a post's impressions are strictly above the upper fence computed from ``baseline_posts``."""
    fences = compute_fences(baseline_posts, [], "impressions").first()
    return F.coalesce(
        F.col("impressions") > F.lit(fences and fences["upper_fence"]), F.lit(False)
    )


def build_report_panels(posts: DataFrame, metric_stats: PostMetricStats) -> DataFrame:
    """Build one row per ``y`` value of the eight-panel report: counts by type, five box plots and two daily series."""

    def select_points(
        df: DataFrame, panel: Column, x: str, stat: Column, y: str
    ) -> DataFrame:
        is_overall = F.col("is_overall") if "is_overall" in df.columns else F.lit(False)
        return df.select(
            panel, is_overall, F.col(x).cast("string"), stat, F.col(y).cast("double")
        ).toDF("panel", "is_overall", "x", "stat", "y")

    type_counts = metric_stats.boxes.filter(
        ~F.col("is_overall") & (F.col("metric") == "impressions")
    )
    box_stats = metric_stats.boxes.unpivot(
        ["metric", "is_overall", "post_type"], list(BOX_STATS), "stat", "y"
    )
    series = [
        F.col(f"total_{counter}").alias(f"daily_{counter}")
        for counter in DAILY_COUNTERS
    ]
    daily_totals = aggregate_daily_totals(posts).unpivot(
        "publish", series, "series", "y"
    )
    return (
        select_points(
            type_counts, F.lit("post_count"), "post_type", F.lit("nb_posts"), "n"
        )
        .union(
            select_points(box_stats, F.col("metric"), "post_type", F.col("stat"), "y")
        )
        .union(
            select_points(daily_totals, F.col("series"), "publish", F.lit("total"), "y")
        )
    )


def is_valid_refresh() -> Column:
    """Check that a refresh's timestamp and all required counters are non-null."""
    required = [
        name for name in ("refreshed_at", *COUNTERS) if name not in OPTIONAL_COLUMNS
    ]
    return reduce(and_, (F.col(name).isNotNull() for name in required))


def refresh_sort_key() -> Column:
    """Return a sort key that orders refreshes from oldest to latest."""
    return F.struct("refreshed_at", "refresh_id")


def get_latest_refreshes(refreshes: DataFrame) -> DataFrame:
    """Return the latest valid refresh for each post. ``refreshes`` may be a stream.

    Uses an aggregate rather than a window, so posts with many refreshes are partially aggregated before the shuffle.
    """
    latest = F.max(F.struct("refreshed_at", "refresh_id", *COUNTERS)).alias("latest")
    return (
        refreshes.filter(is_valid_refresh())
        .groupBy("post_id")
        .agg(latest)
        .select(
            "post_id",
            *(f"latest.{name}" for name in ("refresh_id", "refreshed_at", *COUNTERS)),
        )
    )
