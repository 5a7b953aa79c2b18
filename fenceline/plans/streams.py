"""Streaming jobs that process all available input and return their stored output.

Given the ``location`` of a previous run, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.plans.inputs import load_latest_model
from fenceline.session import new_scratch_path
from fenceline.sources.catalog import read_table, stream_table
from fenceline.streaming import customers, posts, serving


def stream_channel_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running means per channel from the customer acquisition stream."""
    stream_df = stream_table(spark, data_dir, "acquisitions")
    channels_df = read_table(spark, data_dir, "channels")
    return customers.track_channel_means(
        stream_df, channels_df, location or new_scratch_path(spark, "channel-means")
    ).result()


def stream_post_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest streamed post records, quarantine invalid ones, and return ingestion stats per file."""
    stream_df = stream_table(spark, data_dir, "post_exports")
    landed, quarantined = posts.ingest_exports(
        stream_df, location or new_scratch_path(spark, "post-ingest")
    )
    outcomes_df = (
        landed.result()
        .select("file_name", "impressions")
        .unionByName(
            quarantined.result().select("file_name", "reason"), allowMissingColumns=True
        )
    )
    return outcomes_df.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_landed"),
        F.count("reason").alias("n_quarantined"),
        F.zeroifnull(F.sum("impressions")).alias("landed_impressions"),
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain daily impression and like totals from the post stream, including arbitrarily late data."""
    stream_df = stream_table(spark, data_dir, "posts")
    return posts.track_daily_totals(
        stream_df, location or new_scratch_path(spark, "daily-totals")
    ).result()


def stream_impression_quartiles(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain approximate impression quartiles per post type, within a rank error of 1%."""
    stream_df = stream_table(spark, data_dir, "posts")
    return posts.track_impression_quartiles(
        stream_df, location or new_scratch_path(spark, "quartiles")
    ).result()


def stream_latest_counters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the latest counters for each post, handling late, duplicate and out-of-order readings."""
    stream_df = stream_table(spark, data_dir, "post_refreshes")
    return posts.track_latest_counters(
        stream_df, location or new_scratch_path(spark, "latest-counters")
    ).result()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Emit an alert for each outlier metric in an incoming reading, using fences computed from the stored posts."""
    stream_df = stream_table(spark, data_dir, "post_refreshes")
    posts_df = read_table(spark, data_dir, "posts")
    return posts.alert_on_outliers(
        stream_df, posts_df, location or new_scratch_path(spark, "outlier-alerts")
    ).result()


def serving_job(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Score each incoming request once with the latest saved model. Invalid requests get an error response."""
    bundle = load_latest_model(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "score_requests")
    return serving.serve(
        stream_df, bundle, location or new_scratch_path(spark, "responses")
    ).result()


def stream_serving_monitor(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain hourly counts of scoring requests, errors, records and positive predictions."""
    bundle = load_latest_model(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "score_requests")
    return serving.monitor_requests(
        stream_df, bundle, location or new_scratch_path(spark, "serving-monitor")
    ).result()
