"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COUNTER_SCHEMA = (
    "impressions bigint, reach bigint, likes bigint, shares bigint, "
    "follows bigint, comments bigint, saves bigint, plays bigint"
)

SCHEMAS = {
    "channels": "channel_id bigint, channel_name string",
    "acquisitions": "customer_id bigint, channel string, cost double, conversion_rate double, revenue bigint",
    "acquisition_lines": "file_name string, line_no bigint, line_text string",
    "posts": (
        "post_id bigint, description string, duration bigint, publish_time timestamp_ntz, permalink string, "
        f"post_type string, data_comment string, date_label string, {_COUNTER_SCHEMA}, account_id bigint"
    ),
    "post_exports": (
        "file_name string, record_no bigint, account_id bigint, "
        "post_id string, description string, duration string, publish_time string, permalink string, "
        f"post_type string, data_comment string, date_label string, {_COUNTER_SCHEMA.replace('bigint', 'string')}"
    ),
    "post_refreshes": f"refresh_id bigint, post_id bigint, refreshed_at timestamp_ntz, {_COUNTER_SCHEMA}",
    "specimens": (
        "specimen_id bigint, mean_radius double, mean_texture double, mean_density double, "
        "edge_contrast double, edge_roughness double, shape_skew double, stain_level double, "
        "core_ratio double, cell_count double, lens_gain double, target int"
    ),
    "holdout_files": "file_name string, file_text string",
    "score_requests": "request_id bigint, caller_id bigint, received_at timestamp_ntz, payload string",
    "model_bundles": (
        "bundle_id bigint, base_margin double, "
        "scaler array<struct<feature: string, mean: double, std: double>>, "
        "nodes array<struct<round_no: int, node_no: int, feature: string, threshold: double, "
        "missing_left: boolean, leaf_value: double>>"
    ),
}

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream that picks up Parquet files as they arrive."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source requires a plain path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
