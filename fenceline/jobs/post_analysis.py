"""Post analysis: load exported post files and compute descriptive statistics.

The job writes the tables ``post``, ``post_rejects``, ``null_profile``, ``outlier_counts`` and ``post_report``
under ``location``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.posts import (
    POST_RULES,
    PostMetricStats,
    profile_optional_column_nulls,
    build_report_panels,
)
from fenceline.jobs.loading import append_valid_files
from fenceline.operators.validation import ValidatedBatch, validate_records
from fenceline.sources.csv_files import read_records
from fenceline.sources.table import Table


class PostAnalysis(NamedTuple):
    null_profile: DataFrame
    outlier_counts: DataFrame
    report: DataFrame


def run_post_analysis(
    spark: SparkSession,
    input_folder: str,
    location: str,
    time_formats: Sequence[str] = (),
) -> PostAnalysis:
    """Rebuild the post table from a folder of CSV files, then write and return the analysis tables."""
    posts = load_posts(spark, input_folder, location, time_formats)
    metric_stats = PostMetricStats.of(posts)
    return PostAnalysis(
        null_profile=Table(spark, f"{location}/null_profile").replace(
            profile_optional_column_nulls(posts)
        ),
        outlier_counts=Table(spark, f"{location}/outlier_counts").replace(
            metric_stats.outlier_counts()
        ),
        report=Table(spark, f"{location}/post_report").replace(
            build_report_panels(posts, metric_stats)
        ),
    )


def load_posts(
    spark: SparkSession,
    input_folder: str,
    location: str,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the post table from a folder of CSV files and return it. Requires at least two records.

    ``time_formats`` are additional Spark datetime patterns for the publish time. If any are given, the table also
    stores ``written_time``, each post's minimum raw timestamp string, to help detect patterns that parse incorrectly.
    """
    records = read_records(spark, input_folder, POST_RULES.names)
    passthrough_cols = []
    if time_formats:
        records = records.withColumn("written_time", F.col("publish_time"))
        passthrough_cols = ["written_time"]
    batch = ValidatedBatch.of(
        records, POST_RULES.with_time_formats(time_formats), passthrough_cols
    )
    batch.require_enough_records()
    quarantine_posts(batch, location)
    return Table(spark, f"{location}/post").replace(batch.accepted())


def quarantine_posts(batch: ValidatedBatch, location: str) -> DataFrame:
    """Write and return a batch's rejected records with their raw values and rejection reasons."""
    rejected = batch.rejected()
    return Table(rejected.sparkSession, f"{location}/post_rejects").replace(rejected)


def load_post_files_strict(records: DataFrame, location: str) -> DataFrame:
    """Load each export into ``post_files`` on an all-or-nothing basis and return the status of each file."""
    table = Table(records.sparkSession, f"{location}/post_files")
    return append_valid_files(validate_records(records, POST_RULES), POST_RULES, table)
