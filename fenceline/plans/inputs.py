"""Input loading and preparation helpers shared by the query modules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from fenceline.domain.specimens import FEATURE_COLUMNS, FEATURES, SPECIMEN_TASK
from fenceline.model.bundle import Bundle, load_latest_bundle
from fenceline.model.split import split_name, training_condition
from fenceline.sources.catalog import read_table


def load_latest_model(spark: SparkSession, data_dir: str) -> Bundle:
    """Load the latest model bundle, raising an error if none exists."""
    return replace(
        load_latest_bundle(read_table(spark, data_dir, "model_bundles")),
        inputs=FEATURES,
    )


def read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read specimens with columns renamed to model feature names; ``restore_feature_column_names`` reverses this."""
    specimens = read_table(spark, data_dir, "specimens")
    return specimens.withColumnsRenamed(
        {column: feature for feature, column in FEATURE_COLUMNS.items()}
    )


def restore_feature_column_names(df: DataFrame) -> DataFrame:
    """Map feature names back to specimen table column names, either in ``feature`` values or in column names."""
    if "feature" in df.columns:
        return df.replace(FEATURE_COLUMNS, subset=["feature"])
    return df.withColumnsRenamed(FEATURE_COLUMNS)


def split_specimens(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """Return the specimens with a ``split`` column, and the predicate that selects the training rows."""
    specimens = read_specimens(spark, data_dir)
    is_training = training_condition(specimens, SPECIMEN_TASK.key)
    return specimens.withColumn("split", split_name(is_training)), is_training
