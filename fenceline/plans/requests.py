"""Queries over scoring requests and the holdout files awaiting scoring. Requests are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.specimens import FEATURES
from fenceline.functions.numeric import finite
from fenceline.jobs.file_scoring import write_payloads
from fenceline.model.bundle import iter_bundles
from fenceline.model.serving import (
    get_rejected_requests,
    replay_requests,
    explode_request_records,
)
from fenceline.operators.headed_files import infer_column_types
from fenceline.operators.metrics import aggregate_and_unpivot, unpivot_metrics
from fenceline.operators.outliers import compute_fences
from fenceline.plans.inputs import (
    load_latest_model,
    split_specimens,
    restore_feature_column_names,
)
from fenceline.session import new_scratch_path
from fenceline.sources.catalog import read_table
from fenceline.sources.table import Table


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each holdout CSV file to detect schema drift before the file is used."""
    return infer_column_types(read_table(spark, data_dir, "holdout_files"))


def request_payload_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Serialize each holdout CSV file as record-oriented and column-oriented JSON and write the payloads."""
    return write_payloads(
        read_table(spark, data_dir, "holdout_files"),
        location or new_scratch_path(spark, "payloads"),
    )


def request_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid requests into one typed row per record."""
    return restore_feature_column_names(
        explode_request_records(read_table(spark, data_dir, "score_requests"), FEATURES)
    )


def request_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid requests with the rejection reason so that callers can fix them."""
    rejected_df = get_rejected_requests(
        read_table(spark, data_dir, "score_requests"), FEATURES
    )
    quarantined_df = Table(
        spark, location or new_scratch_path(spark, "request-rejects")
    ).replace(rejected_df)
    return quarantined_df.select("request_id", "caller_id", "reason", "record_no")


def request_replay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests against every saved model and count the predictions that differ from the latest model's."""
    bundles = iter_bundles(read_table(spark, data_dir, "model_bundles"))
    return replay_requests(
        read_table(spark, data_dir, "score_requests"),
        bundles,
        load_latest_model(spark, data_dir),
        FEATURES,
    )


def request_feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and outliers per caller and feature, using fences computed from the training data."""
    specimens_df, is_training = split_specimens(spark, data_dir)
    training_values_df = unpivot_metrics(
        specimens_df.filter(is_training),
        {name: finite(F.col(name)) for name in FEATURES},
    )
    non_null_df = training_values_df.filter(F.col("metric_value").isNotNull())
    fences = {
        name: bounds
        for name, *bounds in compute_fences(
            non_null_df, ["metric"], "metric_value"
        ).collect()
    }

    def build_aggregates(feature: str) -> dict[str, Column]:
        value, (lower, upper) = F.col(feature), fences.get(feature, (None, None))
        return {
            "n_records": F.count("*"),
            "n_missing": F.count_if(value.isNull()),
            "n_low": F.count_if(value < F.lit(lower)),
            "n_high": F.count_if(value > F.lit(upper)),
        }

    records_df = explode_request_records(
        read_table(spark, data_dir, "score_requests"), FEATURES, keep=["caller_id"]
    )
    counts_df = aggregate_and_unpivot(
        records_df,
        ["caller_id"],
        {name: build_aggregates(name) for name in FEATURES},
        "feature",
    )
    return restore_feature_column_names(counts_df)
