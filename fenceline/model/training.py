"""Train gradient-boosted trees with MLlib and convert them to a bundle."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.names import named
from fenceline.model.bundle import Bundle, Node
from fenceline.model.scaler import fit_scaler, standardise
from fenceline.model.task import Task
from fenceline.operators.lineage import checkpoint
from fenceline.session import storage_memory, create_scratch_dir

# Each tree level takes one pass over the data. Below this row count, task startup overhead exceeds the run time.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 2_000_000

# During training, MLlib caches each row's binned features, residual and last three predictions as objects.
_CACHED_BYTES_PER_ROW = 220
_CACHED_BYTES_PER_FEATURE = 4
# Reserve the remaining memory for a new model's initial shuffle and for unevenly distributed partitions.
_CACHE_MEMORY_FRACTION = 0.5


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. ``partitions`` is derived from the row count unless specified.

    Training uses every labelled row unless ``sample_rows`` sets the approximate size of a random sample.
    """

    rounds: int = 100
    max_depth: int = 3
    step_size: float = 0.3
    max_bins: int = 64
    min_rows_per_leaf: int = 10
    seed: int = 0
    partitions: int | None = None
    sample_rows: int | None = None


def train(
    df: DataFrame, task: Task, params: Boosting = Boosting(), bundle_id: int = 1
) -> Bundle:
    """Fit the scaler on all rows, then train boosted trees with logistic loss on the labelled rows.

    MLlib does not support missing values, so they are imputed with the feature's median. Each split records which
    branch the median takes, so the bundle handles missing values identically in training and scoring.
    """
    df = task.with_finite_features(df)
    scaler = fit_scaler(df, task.scaled)
    labelled_df = standardise(df.filter(task.is_labelled()), task.scaled, scaler)
    n_rows, *medians = labelled_df.agg(
        F.count("*"),
        *(
            F.zeroifnull(F.percentile_approx(named(name), 0.5, 100))
            for name in task.features
        ),
    ).first()
    if not n_rows:
        raise ValueError("There are no labelled rows to train on.")
    if params.sample_rows and params.sample_rows < n_rows:
        labelled_df = labelled_df.sample(params.sample_rows / n_rows, seed=params.seed)
        n_rows = params.sample_rows

    spark = df.sparkSession
    imputed_cols = {
        f"x{i}": F.coalesce(named(name), F.lit(medians[i]))
        for i, name in enumerate(task.features)
    }
    # MLlib zips rows with their running predictions by position. Checkpoint to keep the row order stable, since
    # re-reading a shuffle after executor loss could change it.
    train_df = checkpoint(
        labelled_df.select(named(task.label).cast("double"), *imputed_cols.values())
        .toDF("label", *imputed_cols)
        .repartition(params.partitions or _choose_num_partitions(spark, n_rows))
    )
    classifier = GBTClassifier(
        maxIter=params.rounds,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        maxBins=params.max_bins,
        minInstancesPerNode=params.min_rows_per_leaf,
        seed=params.seed,
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(imputed_cols), outputCol="features").transform(
            train_df
        )
    )
    return Bundle(
        bundle_id,
        0.0,
        scaler,
        tuple(_extract_tree_nodes(spark, model, task.features, medians)),
        tuple(task.features),
    )


def max_concurrent_models(spark: SparkSession, task: Task, n_rows: int) -> int:
    """Estimate how many models can train concurrently on ``n_rows`` rows each without spilling to disk."""
    cached_bytes = n_rows * (
        _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_FEATURE * len(task.features)
    )
    return max(1, int(storage_memory(spark) * _CACHE_MEMORY_FRACTION / cached_bytes))


def _choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(target_parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def _extract_tree_nodes(
    spark: SparkSession,
    model: GBTClassificationModel,
    features: Sequence[str],
    medians: Sequence[float],
) -> Iterator[Node]:
    """Read the tree nodes from the saved MLlib model, since PySpark does not expose them any other way."""
    path = f"{create_scratch_dir(spark)}/model"
    model.save(path)
    saved_nodes = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes_by_id = {(node["treeID"], node["id"]): node for node in saved_nodes}
    for tree_id, weight in enumerate(model.treeWeights):
        stack = [(0, 1)]
        while stack:
            node_id, node_no = stack.pop()
            node = nodes_by_id[tree_id, node_id]
            if node["leftChild"] < 0:
                # MLlib's weighted predictions sum to half the log-odds.
                yield Node(
                    tree_id + 1, node_no, leaf_value=2 * weight * node["prediction"]
                )
                continue
            feature_idx, (mllib_threshold,) = (
                node["split"]["featureIndex"],
                node["split"]["leftCategoriesOrThreshold"],
            )
            # MLlib branches left on value <= threshold, whereas a bundle uses value < threshold.
            threshold = math.nextafter(mllib_threshold, math.inf)
            yield Node(
                tree_id + 1,
                node_no,
                features[feature_idx],
                threshold,
                medians[feature_idx] < threshold,
            )
            stack += [
                (node["rightChild"], 2 * node_no + 1),
                (node["leftChild"], 2 * node_no),
            ]
