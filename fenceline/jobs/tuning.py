"""Tune boosting hyperparameters by cross-validation within the training split."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from multiprocessing.pool import ThreadPool
from statistics import mean
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.model.bundle import Bundle, next_bundle_id, save_bundle
from fenceline.model.evaluation import evaluate
from fenceline.model.split import training_condition
from fenceline.model.task import Task
from fenceline.model.training import Boosting, max_concurrent_models, train
from fenceline.operators.ranking import with_row_numbers

_TRIALS_SCHEMA = (
    "candidate_no int, fold_no int, n_trained bigint, n_scored bigint, log_loss double, error_rate double, "
    "max_depth int, is_chosen boolean"
)


class _Trial(NamedTuple):
    candidate_no: int
    fold_no: int
    n_trained: int
    n_scored: int
    log_loss: float | None
    error_rate: float | None


def tune(
    df: DataFrame,
    task: Task,
    candidates: Sequence[Boosting],
    n_folds: int,
    model_location: str,
    parallelism: int = 6,
) -> DataFrame:
    """Cross-validate the candidates, refit the one with the lowest mean log-loss on all training rows, and save it.

    Labelled training rows are assigned to folds round-robin in key order; an empty fold is an error. Ties go to the
    earlier candidate. Returns metrics for every model; fold 0 is the final model, evaluated on the validation split.
    Each model's training passes are short and sequential, so up to ``parallelism`` models are trained concurrently,
    limited by executor memory. The metrics do not depend on the degree of parallelism.
    """
    spark = df.sparkSession
    is_training = training_condition(df, task.key)
    numbered_df = with_row_numbers(
        df.filter(is_training & task.is_labelled()), [], [task.key], "_row_no"
    )
    n_labelled = numbered_df.count()
    fold = (F.col("_row_no") - 1) % n_folds + 1
    if not 2 <= n_folds <= n_labelled:
        raise ValueError(
            f"{n_labelled} labelled training rows cannot fill {n_folds} folds; at least two are needed."
        )

    def compute_metrics(holdout_df: DataFrame, bundle: Bundle) -> tuple:
        return (
            evaluate(holdout_df, bundle, task, [])
            .select("n_labelled", "log_loss", "error_rate")
            .first()
        )

    def run_trial(candidate_no: int, fold_no: int) -> _Trial:
        bundle = train(
            numbered_df.filter(fold != fold_no), task, candidates[candidate_no]
        )
        n_scored, *metrics = compute_metrics(
            numbered_df.filter(fold == fold_no), bundle
        )
        return _Trial(candidate_no, fold_no, n_labelled - n_scored, n_scored, *metrics)

    candidate_indices = range(len(candidates))
    n_trained = n_labelled - n_labelled // n_folds
    with ThreadPool(
        min(parallelism, max_concurrent_models(spark, task, n_trained))
    ) as pool:
        trials = pool.starmap(
            inheritable_thread_target(spark)(run_trial),
            product(candidate_indices, range(1, n_folds + 1)),
            1,
        )
    best_index = min(
        candidate_indices,
        key=lambda index: mean(
            trial.log_loss for trial in trials if trial.candidate_no == index
        ),
    )

    final_bundle = train(
        df.filter(is_training),
        task,
        candidates[best_index],
        next_bundle_id(spark, model_location),
    )
    trials.append(
        _Trial(
            best_index,
            0,
            n_labelled,
            *compute_metrics(df.filter(~is_training), final_bundle),
        )
    )
    save_bundle(spark, final_bundle, model_location)
    report = [
        (
            *trial,
            candidates[trial.candidate_no].max_depth,
            trial.candidate_no == best_index,
        )
        for trial in trials
    ]
    return spark.createDataFrame(report, _TRIALS_SCHEMA)
