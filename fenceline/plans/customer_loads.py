"""Queries that parse, validate and load incoming customer batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.customers import (
    CUSTOMER_RULES,
    parse_customer_records,
    replace_nan_with_null,
)
from fenceline.jobs.customer_value import (
    ChannelSummary,
    load_customer_files_strict,
    quarantine_customers,
)
from fenceline.operators import constraints
from fenceline.operators.validation import ValidatedBatch, validate_records
from fenceline.session import new_scratch_path
from fenceline.sources.catalog import read_table


def acquisition_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer CSV line into typed columns by position, with a status of 'ok' or the failure reason."""
    validated = validate_records(
        parse_customer_records(read_table(spark, data_dir, "acquisition_lines")),
        CUSTOMER_RULES,
    )
    return validated.select(
        "file_name",
        "line_no",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        "typed.*",
    )


def customer_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine rejected input lines with their rejection reasons."""
    batch = ValidatedBatch.of(
        parse_customer_records(read_table(spark, data_dir, "acquisition_lines")),
        CUSTOMER_RULES,
    )
    return quarantine_customers(
        batch, location or new_scratch_path(spark, "customer-rejects")
    )


def customer_strict_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load or reject each input file as a whole, and report its validation failures and stored row count."""
    lines = read_table(spark, data_dir, "acquisition_lines")
    channels = read_table(spark, data_dir, "channels")
    return load_customer_files_strict(
        lines, channels, location or new_scratch_path(spark, "customer-files")
    )


def channel_summary_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the per-channel means for existing customers, then update them incrementally with the incoming batch."""
    acquisitions = read_table(spark, data_dir, "acquisitions")
    summary = ChannelSummary(
        acquisitions, location or new_scratch_path(spark, "channel-summary")
    )
    summary.add(read_table(spark, data_dir, "acquisition_lines"))
    return summary.read(read_table(spark, data_dir, "channels"))


def customer_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, primary key and foreign key violations in the staged customers."""
    staged = replace_nan_with_null(read_table(spark, data_dir, "acquisitions"))
    channels = read_table(spark, data_dir, "channels")
    return (
        constraints.check_not_null(staged, CUSTOMER_RULES.names)
        .union(constraints.check_primary_key(staged, CUSTOMER_RULES.key))
        .union(
            constraints.check_foreign_key(staged, "channel", channels, "channel_name")
        )
    )


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids in the staged customers, distinguishing exact duplicates from conflicting records."""
    staged = replace_nan_with_null(read_table(spark, data_dir, "acquisitions"))
    return constraints.find_duplicate_keys(staged, CUSTOMER_RULES.key).withColumn(
        "is_conflict", F.col("n_versions") > 1
    )


def unknown_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and revenue of each unmatched channel (including null) that the channel report omits."""
    staged = read_table(spark, data_dir, "acquisitions")
    channels = read_table(spark, data_dir, "channels")
    return constraints.find_orphan_keys(
        staged,
        "channel",
        channels,
        "channel_name",
        F.sum("revenue").alias("total_revenue"),
    )
