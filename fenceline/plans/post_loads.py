"""Validate post export batches and apply exports and counter refreshes to the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.posts import COUNTERS, POST_RULES
from fenceline.functions.cells import as_time, is_missing
from fenceline.jobs.post_analysis import load_post_files_strict, quarantine_posts
from fenceline.jobs.post_updates import DailyTotals, PostDelivery, PostStore
from fenceline.operators import constraints
from fenceline.operators.validation import ValidatedBatch
from fenceline.session import new_scratch_path
from fenceline.sources.catalog import read_table, table_path


def _store(spark: SparkSession, data_dir: str, location: str | None) -> PostStore:
    return PostStore(
        spark,
        location or new_scratch_path(spark, "post-store"),
        starting_from=table_path(data_dir, "posts"),
    )


def normalize_publish_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize exported publish times to an ISO string and a date, flagging missing or unparseable values."""
    raw_time = F.col("publish_time")
    parsed_time = F.col("time")
    status = (
        F.when(is_missing(raw_time), "missing")
        .when(parsed_time.isNull(), "unreadable")
        .otherwise("ok")
    )
    return (
        read_table(spark, data_dir, "post_exports")
        .withColumn("time", as_time(raw_time))
        .select(
            "file_name",
            "record_no",
            status.alias("status"),
            parsed_time.cast("string").alias("iso_time"),
            F.to_date(parsed_time).alias("publish_day"),
        )
    )


def post_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each posts table constraint in the export batch. A record may violate several."""
    exports_df = read_table(spark, data_dir, "post_exports")
    keys_df = exports_df.select(POST_RULES.key_column.read().alias(POST_RULES.key))
    return (
        constraints.check_cells(exports_df, POST_RULES)
        .union(constraints.check_primary_key(keys_df, POST_RULES.key))
        .union(
            constraints.check_min_rows(exports_df, "file_name", POST_RULES.min_records)
        )
    )


def post_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine rejected export records with the rejection reason and the offending column and value."""
    batch = ValidatedBatch.of(read_table(spark, data_dir, "post_exports"), POST_RULES)
    quarantined_df = quarantine_posts(
        batch, location or new_scratch_path(spark, "post-rejects")
    )
    return quarantined_df.select(
        "file_name", "record_no", "reason", "column_name", "raw_value"
    )


def post_strict_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load or reject each export file as a whole, and return error and stored row counts per file."""
    exports_df = read_table(spark, data_dir, "post_exports")
    return load_post_files_strict(
        exports_df, location or new_scratch_path(spark, "post-files")
    )


def post_append(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new posts from the export batch, rejecting existing IDs, and return the updated table."""
    store = _store(spark, data_dir, location)
    store.append(
        PostDelivery.of(read_table(spark, data_dir, "post_exports"), "post_exports")
    )
    origin = (
        F.when(F.col("inserted_by").isNull(), "stored")
        .otherwise("inserted")
        .alias("origin")
    )
    value_columns = (
        "publish_time",
        "post_type",
        "impressions",
        "likes",
        "follows",
        "account_id",
    )
    return store.read().select("post_id", origin, *value_columns)


def post_export_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the export batch into the posts table and return every post with its upsert outcome."""
    store = _store(spark, data_dir, location)
    store.upsert(
        PostDelivery.of(read_table(spark, data_dir, "post_exports"), "post_exports")
    )
    outcome = (
        F.when(F.col("inserted_by").isNotNull(), "inserted")
        .when(F.col("written_by").isNotNull(), "replaced")
        .otherwise("kept")
    )
    return store.read().select(
        "post_id", outcome.alias("outcome"), "publish_time", "post_type", *COUNTERS
    )


def post_counter_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the latest valid reading for each stored post into the table and return the counters."""
    store = _store(spark, data_dir, location)
    store.merge_readings(read_table(spark, data_dir, "post_refreshes"))
    return store.read().select("post_id", "refresh_id", "refreshed_at", *COUNTERS)


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize the daily totals, apply counter refreshes, and return the totals with per-day deltas."""
    totals = DailyTotals(
        read_table(spark, data_dir, "posts"),
        location or new_scratch_path(spark, "daily-totals"),
    )
    totals.apply_readings(read_table(spark, data_dir, "post_refreshes"))
    return totals.read()
