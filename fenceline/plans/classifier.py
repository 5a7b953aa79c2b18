"""Feature preparation, scoring, evaluation and training queries for the specimen classifier.

The first 70% of specimens by id form the 'train' split and the rest form the 'valid' split. The latest model is
the bundle with the highest id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fenceline.domain.specimens import FEATURES, SPECIMEN_TASK
from fenceline.jobs import training
from fenceline.jobs.post_visibility import predict_visibility
from fenceline.jobs.tuning import tune
from fenceline.model.bundle import iter_bundles, save_bundle
from fenceline.model.evaluation import (
    evaluate_thresholds,
    evaluate,
    learning_curve,
    compute_ranking_metrics,
    evaluate_feature_ablation,
)
from fenceline.model.explanation import explain
from fenceline.model.forest import THRESHOLD, BatchScorer, Forest
from fenceline.model.scaler import compute_feature_moments, fit_scaler, standardise
from fenceline.model.scoring import score
from fenceline.model.split import split_with_row_numbers
from fenceline.model.training import Boosting
from fenceline.operators.batches import map_batches
from fenceline.operators.profiling import profile_feature_ranges
from fenceline.plans.inputs import (
    read_specimens,
    load_latest_model,
    split_specimens,
    restore_feature_column_names,
)
from fenceline.session import new_scratch_path
from fenceline.sources.catalog import read_table
from fenceline.sources.table import Table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen a row number, ordered by id, and a split."""
    specimens = read_specimens(spark, data_dir).select("specimen_id", "target")
    return split_with_row_numbers(specimens, "specimen_id").select(
        "specimen_id", "row_no", "split", "target"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values and range of each feature per split."""
    specimens, _ = split_specimens(spark, data_dir)
    return restore_feature_column_names(
        profile_feature_ranges(specimens, ["split"], FEATURES)
    )


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of the scaled features on the training split only."""
    specimens, is_training = split_specimens(spark, data_dir)
    return restore_feature_column_names(
        compute_feature_moments(specimens.where(is_training), SPECIMEN_TASK.scaled)
    )


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the scaled features in both splits using statistics from the training split."""
    specimens, is_training = split_specimens(spark, data_dir)
    scaler = fit_scaler(specimens.where(is_training), SPECIMEN_TASK.scaled)
    scaled = standardise(
        SPECIMEN_TASK.with_finite_features(specimens), SPECIMEN_TASK.scaled, scaler
    )
    return restore_feature_column_names(
        scaled.select("specimen_id", "split", *FEATURES, "target")
    )


def holdout_split_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the validation split to CSV without its label column and return the exported rows."""
    specimens, is_training = split_specimens(spark, data_dir)
    location = location or new_scratch_path(spark, "test-set")
    return restore_feature_column_names(
        training.export_test_set(specimens.where(~is_training), SPECIMEN_TASK, location)
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each specimen with the latest model, returning the positive-class probability and predicted label."""
    scored = score(
        read_specimens(spark, data_dir), load_latest_model(spark, data_dir), FEATURES
    )
    return scored.select("specimen_id", "probability", "prediction")


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-specimen feature contributions to the latest model's margin, relative to the mean margin."""
    specimens = read_specimens(spark, data_dir)
    bundle = load_latest_model(spark, data_dir)
    return restore_feature_column_names(
        explain(specimens, bundle, "specimen_id", FEATURES)
    )


def user_batch_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score specimens with ``map_batches``, applying a class instantiated once per task and then a plain function."""

    def add_prediction(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(
            prediction=(batch["probability"] > THRESHOLD).astype("int32")
        )

    specimens = read_specimens(spark, data_dir).select("specimen_id", *FEATURES)
    forest = Forest(load_latest_model(spark, data_dir), FEATURES)
    scored = map_batches(
        specimens, BatchScorer, "specimen_id bigint, probability double", [forest]
    )
    return map_batches(
        scored, add_prediction, "specimen_id bigint, probability double, prediction int"
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's log-loss, error rate and false positives/negatives on each split's labelled rows."""
    bundle = load_latest_model(spark, data_dir)
    specimens, _ = split_specimens(spark, data_dir)
    return evaluate(
        specimens.where(SPECIMEN_TASK.is_labelled()), bundle, SPECIMEN_TASK, ["split"]
    ).drop("n_rows")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's threshold-independent metrics per split: ROC AUC and average precision."""
    bundle = load_latest_model(spark, data_dir)
    specimens, _ = split_specimens(spark, data_dir)
    return compute_ranking_metrics(specimens, bundle, SPECIMEN_TASK, ["split"])


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's log-loss and error rate per boosting round, to show where they stop improving."""
    bundle = load_latest_model(spark, data_dir)
    specimens, _ = split_specimens(spark, data_dir)
    return learning_curve(specimens, bundle, SPECIMEN_TASK)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model on the validation split at decision thresholds 0.05, 0.10, ... 0.95."""
    bundle = load_latest_model(spark, data_dir)
    specimens, is_training = split_specimens(spark, data_dir)
    return evaluate_thresholds(
        specimens.where(~is_training),
        bundle,
        SPECIMEN_TASK,
        [step / 20 for step in range(1, 20)],
    )


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablate each feature in turn to measure how omitting it affects the latest model's validation metrics."""
    bundle = load_latest_model(spark, data_dir)
    specimens, is_training = split_specimens(spark, data_dir)
    return restore_feature_column_names(
        evaluate_feature_ablation(specimens.where(~is_training), bundle, SPECIMEN_TASK)
    )


def best_bundle(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Evaluate every saved model and publish the one with the lowest validation log-loss for serving."""
    bundles = iter_bundles(read_table(spark, data_dir, "model_bundles"))
    specimens = read_specimens(spark, data_dir)
    return training.publish_best_bundle(
        specimens, SPECIMEN_TASK, bundles, location or new_scratch_path(spark, "model")
    )


def best_round_training(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train boosted trees, evaluate after each boosting round, and save the model from the best round."""
    specimens = read_specimens(spark, data_dir)
    return training.train_to_best_round(
        specimens, SPECIMEN_TASK, location or new_scratch_path(spark, "model")
    )


def model_tuning_job(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Select a maximum tree depth of 3 or 6 by three-fold cross-validation, then train and save the best model."""
    candidates = [Boosting(max_depth=3), Boosting(max_depth=6)]
    location = location or new_scratch_path(spark, "model")
    trials = tune(
        read_specimens(spark, data_dir), SPECIMEN_TASK, candidates, 3, location
    )
    return trials.select(
        "max_depth",
        "fold_no",
        "n_trained",
        "n_scored",
        "log_loss",
        "error_rate",
        "is_chosen",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the serving model (initially the latest model)."""
    location = location or new_scratch_path(spark, "models")
    serving_path = f"{location}/serving"
    candidate_path = f"{location}/candidate"
    if not Table(spark, serving_path).exists():
        save_bundle(spark, load_latest_model(spark, data_dir), serving_path)
    specimens = read_specimens(spark, data_dir)
    return training.retrain_and_promote_if_better(
        specimens, SPECIMEN_TASK, serving_path, candidate_path
    )


def post_visibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which of the last 30% of posts will have exceptionally high visibility."""
    return predict_visibility(read_table(spark, data_dir, "posts"))
