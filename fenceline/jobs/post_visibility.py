"""Predict which posts become high-impression outliers, using features available at publish time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.domain.posts import is_high_impression_outlier
from fenceline.model.scoring import score
from fenceline.model.split import training_condition
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.operators.joins import broadcast_by_row_count
from fenceline.operators.lineage import checkpoint_and_count

VISIBILITY_TASK = Task(
    key="post_id",
    label="label",
    features=("type_visibility", "duration", "weekday", "hour", "caption_length"),
)

# The signal is weak, so a few shallow trees with large leaves generalise best.
VISIBILITY_BOOSTING = Boosting(
    rounds=20, max_depth=2, max_bins=32, min_rows_per_leaf=50
)

# Target encoding pseudo-count: smooths each post type towards the global mean to avoid overfitting rare types.
PRIOR_POSTS = 20


def predict_visibility(
    posts: DataFrame, boosting_params: Boosting = VISIBILITY_BOOSTING
) -> DataFrame:
    """Train on the first 70% of posts by id and return the label, probability and prediction for the rest.

    The label is 1 if impressions exceed the training set's upper outlier fence. The post type is target-encoded
    on the training set, which supports any cardinality; types unseen in training are treated as missing values.
    """
    is_training = training_condition(posts, "post_id")
    examples = posts.select(
        "post_id",
        "post_type",
        "duration",
        F.weekday(F.to_date("publish_time")).alias("weekday"),
        F.hour("publish_time").alias("hour"),
        F.length("description").alias("caption_length"),
        is_high_impression_outlier(posts.filter(is_training))
        .cast("int")
        .alias("label"),
    )
    examples = examples.join(
        _target_encode_post_type(examples.filter(is_training)), "post_type", "left"
    )
    bundle = train(examples.filter(is_training), VISIBILITY_TASK, boosting_params)
    scored = score(examples.filter(~is_training), bundle, VISIBILITY_TASK.features)
    return scored.select("post_id", "label", "probability", "prediction")


def _target_encode_post_type(train_df: DataFrame) -> DataFrame:
    type_counts = train_df.groupBy("post_type").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_visible")
    )
    type_counts, n_types = checkpoint_and_count(type_counts)
    global_mean = type_counts.agg(F.try_divide(F.sum("n_visible"), F.sum("n"))).scalar()
    smoothed_mean = (F.col("n_visible") + global_mean * PRIOR_POSTS) / (
        F.col("n") + PRIOR_POSTS
    )
    return broadcast_by_row_count(
        type_counts.select("post_type", smoothed_mean.alias("type_visibility")), n_types
    )
