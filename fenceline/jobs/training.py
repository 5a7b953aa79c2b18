"""Jobs for model training, selection and promotion to serving."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.specimens import SPECIMEN_TASK
from fenceline.functions.cells import as_number
from fenceline.functions.names import named
from fenceline.model.bundle import (
    Bundle,
    batch_bundles,
    load_bundle,
    next_bundle_id,
    save_bundle,
)
from fenceline.model.evaluation import compare_bundles, evaluate, learning_curve
from fenceline.model.scoring import score
from fenceline.model.split import TRAIN, VALID, split_name, training_condition
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.operators.lineage import checkpoint, materialize
from fenceline.sources.csv_export import export_csv
from fenceline.sources.csv_files import read_raw_csv, read_inferred


class ClassifierRun(NamedTuple):
    """``scores`` has one row per test row; ``metrics`` has one row per split and is only set after training."""

    scores: DataFrame
    metrics: DataFrame | None = None


def run_classifier(
    spark: SparkSession,
    mode: str,
    test_location: str,
    model_location: str,
    dataset: str | None = None,
    task: Task = SPECIMEN_TASK,
    boosting_params: Boosting = Boosting(),
) -> ClassifierRun:
    """Train and save a model (``mode`` 'train'), or load it and score the exported test set ('serve')."""
    if mode == "serve":
        return ClassifierRun(
            score_exported_test_set(spark, test_location, model_location, task.key)
        )
    if mode != "train" or dataset is None:
        raise ValueError("The mode is either 'serve', or 'train' with a dataset.")
    return run_training(
        spark, dataset, test_location, model_location, task, boosting_params
    )


def run_training(
    spark: SparkSession,
    dataset: str,
    test_location: str,
    model_location: str,
    task: Task = SPECIMEN_TASK,
    boosting_params: Boosting = Boosting(),
) -> ClassifierRun:
    """Split labelled CSV data, export the test set, train on the rest and save the model.

    Metrics are computed with the reloaded model; scores come from the in-memory model.
    """
    df, task = read_labelled(spark, dataset, task)
    is_training = training_condition(df, task.key)
    export_test_set(df.filter(~is_training), task, test_location)
    bundle = train(
        df.filter(is_training),
        task,
        boosting_params,
        next_bundle_id(spark, model_location),
    )
    save_bundle(spark, bundle, model_location)

    saved_bundle = load_bundle(spark, model_location)
    metrics = evaluate(
        df.withColumn("split", split_name(is_training)), saved_bundle, task, ["split"]
    ).select(
        "split",
        "n_rows",
        "n_labelled",
        F.lit(len(saved_bundle.rounds)).alias("rounds"),
        "log_loss",
        "error_rate",
    )
    scores = score(df.filter(~is_training), bundle, task.features)
    return ClassifierRun(scores.select(task.key, "probability", "prediction"), metrics)


def read_labelled(
    spark: SparkSession, dataset: str, task: Task
) -> tuple[DataFrame, Task]:
    """Read CSV files with headers, treating every column except the key and the label as a feature.

    If the key column is absent, rows are numbered in file order. Non-numeric values are treated as missing. The CSV
    is parsed once and materialized as Parquet, since training reads it many times.
    """
    df = read_inferred(spark, dataset, row_number=task.key)
    if missing_cols := [
        name for name in (task.label, *task.scaled) if name not in df.columns
    ]:
        raise ValueError(f"{dataset} lacks the columns {missing_cols}.")
    task = dataclasses.replace(
        task,
        features=[name for name in df.columns if name not in (task.key, task.label)],
    )
    numeric_cols = [
        (
            as_number(named(name)) if dtype == "string" else named(name).cast("double")
        ).alias(name)
        for name, dtype in df.drop(task.key).dtypes
    ]
    return materialize(df.select(F.col(task.key).cast("bigint"), *numeric_cols)), task


def export_test_set(df: DataFrame, task: Task, location: str) -> DataFrame:
    """Overwrite the test folder with the key and unscaled features as CSV with headers, then read them back."""
    unlabelled = task.with_finite_features(df).select(
        task.key, *map(named, task.features)
    )
    return export_csv(unlabelled, location)


def score_exported_test_set(
    spark: SparkSession, test_location: str, model_location: str, key: str
) -> DataFrame:
    """Score the exported test set using only its files and the saved bundle."""
    bundle = load_bundle(spark, model_location)
    raw_df = read_raw_csv(spark, test_location)
    features = [name for name in raw_df.columns if name != key]
    test_df = raw_df.select(
        named(key).cast("bigint"),
        *(as_number(named(name)).alias(name) for name in features),
    )
    return score(test_df, bundle, features).select(key, "probability", "prediction")


def train_to_best_round(
    df: DataFrame,
    task: Task,
    model_location: str,
    boosting_params: Boosting = Boosting(),
) -> DataFrame:
    """Train a model, save it as of its best boosting round, and return the metrics for every round.

    The best round has the lowest validation log-loss; ties go to the earliest. Raises ``ValueError`` if there are
    no labelled validation rows.
    """
    spark = df.sparkSession
    is_training = training_condition(df, task.key)
    if df.filter(~is_training & task.is_labelled()).isEmpty():
        raise ValueError(
            "There are no labelled validation rows by which to choose a round."
        )
    bundle = train(
        df.filter(is_training),
        task,
        boosting_params,
        next_bundle_id(spark, model_location),
    )
    curve = (
        learning_curve(df.withColumn("split", split_name(is_training)), bundle, task)
        .groupBy("round_no")
        .pivot("split", [TRAIN, VALID])
        .agg(
            F.first("log_loss").alias("log_loss"),
            F.first("error_rate").alias("error_rate"),
        )
        .drop("train_error_rate")
    )
    curve, best_round = _flag_best_row(
        curve, "round_no", ["valid_log_loss", "round_no"], "is_best"
    )
    save_bundle(spark, bundle.as_of(best_round), model_location)
    return curve


def publish_best_bundle(
    df: DataFrame, task: Task, bundles: Iterable[Bundle], serving_location: str
) -> DataFrame:
    """Evaluate every bundle and publish the one with the lowest validation log-loss; ties go to the oldest.

    If there are no labelled validation rows, the result is empty and nothing is published.
    """
    validation_df = df.filter(~training_condition(df, task.key))
    batch_metrics = []
    top_ranked = []
    for batch in batch_bundles(bundles):
        bundles_by_id = {bundle.bundle_id: bundle for bundle in batch}
        batch_metrics.append(
            checkpoint(
                compare_bundles(validation_df, bundles_by_id, task, "bundle_id").filter(
                    F.col("n_labelled") > 0
                )
            )
        )
        candidates = [
            (loss, bundle_id, bundles_by_id[bundle_id])
            for loss, bundle_id in batch_metrics[-1]["log_loss", "bundle_id"].collect()
        ]
        top_ranked = sorted(top_ranked + candidates)[:1]
    best_bundle = top_ranked[0][-1] if top_ranked else None
    if best_bundle:
        save_bundle(
            df.sparkSession,
            dataclasses.replace(best_bundle, inputs=tuple(task.features)),
            serving_location,
        )
    is_best = F.col("bundle_id") == (best_bundle and best_bundle.bundle_id)
    return reduce(DataFrame.union, batch_metrics).select(
        F.col("bundle_id").cast("bigint"),
        "rounds",
        "log_loss",
        "error_rate",
        is_best.alias("is_best"),
    )


def retrain_and_promote_if_better(
    df: DataFrame,
    task: Task,
    serving_location: str,
    candidate_location: str,
    boosting_params: Boosting = Boosting(),
) -> DataFrame:
    """Train a candidate from scratch; it replaces the serving model only if its validation log-loss is lower."""
    spark = df.sparkSession
    serving = load_bundle(spark, serving_location)
    is_training = training_condition(df, task.key)
    candidate = train(
        df.filter(is_training), task, boosting_params, serving.bundle_id + 1
    )
    save_bundle(spark, candidate, candidate_location)

    metrics = compare_bundles(
        df.filter(~is_training),
        {"serving": serving, "candidate": candidate},
        task,
        "model",
    )
    metrics, best_model = _flag_best_row(
        metrics.select("model", "n_labelled", "log_loss", "error_rate"),
        "model",
        ["log_loss", F.col("model") != "serving"],
        "is_chosen",
    )
    if best_model == "candidate":
        save_bundle(spark, candidate, serving_location)
    return metrics


def _flag_best_row(
    metrics: DataFrame, key: str, order_by: Sequence[str | Column], flag_col: str
) -> tuple[DataFrame, object]:
    """Flag the first row by ``order_by`` and return its key. Checkpoints ``metrics`` so the flag and key agree."""
    metrics = checkpoint(metrics)
    best_key = metrics.orderBy(*order_by).first()[key]
    return metrics.withColumn(flag_col, F.col(key) == best_key), best_key
