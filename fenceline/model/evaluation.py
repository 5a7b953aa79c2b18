"""Classifier evaluation metrics, such as log-loss and error rate. Rows whose label is neither 0 nor 1 are excluded."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.names import named
from fenceline.model.bundle import Bundle
from fenceline.model.forest import THRESHOLD, Forest
from fenceline.model.scoring import predicted_label, predict_probability
from fenceline.model.task import Task
from fenceline.operators.lineage import checkpoint
from fenceline.operators.metrics import aggregate_and_unpivot
from fenceline.operators.ranking import with_running_totals

# Probabilities are clipped to [epsilon, 1 - epsilon] so that one confident misprediction cannot make the loss infinite.
PROBABILITY_EPSILON = 1e-15


def binary_classification_metrics(
    label: Column, probability: Column
) -> dict[str, Column]:
    """Return aggregate expressions, keyed by metric name, that evaluate the predicted probability of label 1."""
    true_class_prob = F.when(label == 1, probability).otherwise(1 - probability)
    loss = -F.log(
        F.least(
            F.greatest(true_class_prob, F.lit(PROBABILITY_EPSILON)),
            F.lit(1 - PROBABILITY_EPSILON),
        )
    )
    is_labelled = label.isin(0, 1)
    predicted = predicted_label(probability)
    false_positives = F.count_if((label == 0) & (predicted == 1))
    false_negatives = F.count_if((label == 1) & (predicted == 0))
    return {
        "n_labelled": F.count_if(is_labelled),
        "log_loss": F.avg(F.when(is_labelled, loss)),
        "error_rate": F.try_divide(
            false_positives + false_negatives, F.count_if(is_labelled)
        ),
        "false_positives": false_positives,
        "false_negatives": false_negatives,
    }


def evaluate(
    df: DataFrame, bundle: Bundle, task: Task, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and the bundle's ``binary_classification_metrics`` for each group."""
    metrics = binary_classification_metrics(named(task.label), F.col("probability"))
    return (
        df.withColumn("probability", predict_probability(bundle, task.features))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )


def compare_bundles(
    df: DataFrame, bundles: Mapping[object, Bundle], task: Task, key_col: str
) -> DataFrame:
    """Return ``rounds`` and metrics for each bundle, in one scan. Loss and error rate are null without labelled rows."""
    score_cols = {key: f"probability_{i}" for i, key in enumerate(bundles)}
    scored = df.where(task.is_labelled()).withColumns(
        {
            score_cols[key]: predict_probability(bundle, task.features)
            for key, bundle in bundles.items()
        }
    )
    metrics = {
        key: {
            "rounds": F.lit(len(bundle.rounds)),
            **binary_classification_metrics(named(task.label), F.col(score_cols[key])),
        }
        for key, bundle in bundles.items()
    }
    return aggregate_and_unpivot(scored, [], metrics, key_col)


def compute_ranking_metrics(
    df: DataFrame, bundle: Bundle, task: Task, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_positive``, ``n_negative``, exact ``roc_auc`` and ``average_precision`` for each group.

    Both metrics use cumulative counts over the distinct probabilities, which avoids pairwise comparisons. Tied scores
    get half credit in ROC AUC and share one precision value in average precision.
    """
    label = named(task.label)
    positives = F.col("ones")
    negatives = F.col("zeros")
    scored = df.where(task.is_labelled()).withColumn(
        "probability", predict_probability(bundle, task.features)
    )
    class_counts = F.count_if(label == 1).alias("ones"), F.count_if(label == 0).alias(
        "zeros"
    )
    counts_by_score = checkpoint(
        scored.groupBy(*keys, "probability").agg(*class_counts)
    )
    ranked = with_running_totals(
        counts_by_score,
        keys,
        F.desc("probability"),
        {"ones_so_far": "ones", "zeros_so_far": "zeros"},
    )
    concordant_pairs = F.sum(negatives * (F.col("ones_so_far") - positives / 2))
    precision = F.col("ones_so_far") / (F.col("ones_so_far") + F.col("zeros_so_far"))
    return ranked.groupBy(*keys).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def evaluate_thresholds(
    df: DataFrame, bundle: Bundle, task: Task, thresholds: Sequence[float]
) -> DataFrame:
    """Return the metrics for predicting 1 strictly above each ``threshold``, scoring the rows only once."""
    label = named(task.label)
    probability = F.col("probability")
    n = F.col("n")
    # Rows between two adjacent thresholds get the same predictions, so one probability represents the whole bucket.
    bucket = sum(predicted_label(probability, threshold) for threshold in thresholds)
    buckets = (
        df.where(task.is_labelled())
        .withColumn("probability", predict_probability(bundle, task.features))
        .groupBy(label, bucket)
        .agg(F.count("*").alias("n"), F.max(probability).alias("probability"))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
    )

    def count_rows(actual: int, predicted: int) -> Column:
        matches = (label == actual) & (
            predicted_label(probability, F.col("threshold")) == predicted
        )
        return F.sum(F.when(matches, n).otherwise(0))

    true_positives = count_rows(1, 1)
    false_positives = count_rows(0, 1)
    false_negatives = count_rows(1, 0)
    return buckets.groupBy("threshold").agg(
        false_positives.alias("false_positives"),
        false_negatives.alias("false_negatives"),
        ((false_positives + false_negatives) / F.sum(n)).alias("error_rate"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        F.try_divide(true_positives, true_positives + false_negatives).alias("recall"),
    )


def evaluate_feature_ablation(df: DataFrame, bundle: Bundle, task: Task) -> DataFrame:
    """Evaluate a bundle with each feature set to null in turn. The row with a null ``feature`` is the baseline."""
    ablated_feature = F.col("feature")
    variants = (
        df.where(task.is_labelled())
        .withColumn("feature", F.explode(F.lit([None, *task.features])))
        .withColumns(
            {
                name: F.when(~ablated_feature.eqNullSafe(name), named(name))
                for name in task.features
            }
        )
    )
    return evaluate(variants, bundle, task, ["feature"]).drop("n_rows")


def learning_curve(df: DataFrame, bundle: Bundle, task: Task) -> DataFrame:
    """Return the ``log_loss`` and ``error_rate`` of each ``split`` after every boosting round.

    Rows are scored once, and each batch is pre-aggregated in the Python worker to avoid multiplying
    the row count by the number of trees.
    """
    forest = Forest(bundle, task.features)
    rounds = bundle.rounds
    feature_cols = [f"feature_{i}" for i in range(len(task.features))]

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split, split_pdf in batch.groupby("split"):
                probabilities = forest.probabilities_by_tree(
                    split_pdf[feature_cols].to_numpy(dtype=float)
                )
                is_positive = split_pdf[["label"]].to_numpy() == 1
                true_class_prob = np.where(
                    is_positive, probabilities, 1 - probabilities
                ).clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
                yield pd.DataFrame(
                    {
                        "split": split,
                        "round_no": rounds,
                        "n": len(split_pdf),
                        "loss": -np.log(true_class_prob).sum(axis=0),
                        "wrong": ((probabilities > THRESHOLD) != is_positive).sum(
                            axis=0
                        ),
                    }
                )

    return (
        df.where(task.is_labelled())
        .select("split", named(task.label), *map(named, task.features))
        .toDF("split", "label", *feature_cols)
        .mapInPandas(
            aggregate_batches,
            "split string, round_no int, n bigint, loss double, wrong bigint",
        )
        .groupBy("split", "round_no")
        .agg(
            (F.sum("loss") / F.sum("n")).alias("log_loss"),
            (F.sum("wrong") / F.sum("n")).alias("error_rate"),
        )
    )
