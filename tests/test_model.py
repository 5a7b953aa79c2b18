import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from fenceline.domain.specimens import FEATURES
from fenceline.model.bundle import (
    Bundle,
    MissingBundleError,
    Node,
    iter_bundles,
    load_bundle,
    load_latest_bundle,
    save_bundle,
)
from fenceline.model.evaluation import binary_classification_metrics
from fenceline.model.forest import Forest
from fenceline.model.scaler import FeatureScale, fit_scaler, standardise
from fenceline.model.scoring import score
from fenceline.model.split import training_condition
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.operators.batches import map_batches
from fenceline.plans.inputs import read_specimens
from fenceline.session import temporary_settings
from fenceline.sources.catalog import read_table
from tests import brute_force
from tests.support import make_df, sorted_rows

STUMP_BUNDLE = Bundle(
    1,
    0.0,
    (),
    (
        Node(1, 1, "x", 2.0, True),
        Node(1, 2, leaf_value=0.0),
        Node(1, 3, leaf_value=900.0),
    ),
)


@pytest.mark.parametrize(
    ("n", "n_training"), [(0, 0), (1, 0), (10, 7), (90, 62), (150_000, 105_000)]
)
def test_training_split_size_uses_double_precision(spark, n, n_training):
    df = spark.range(n).select((2**60 - 3 * F.col("id")).alias("key"))
    training_stats = (
        df.where(training_condition(df, "key")).agg(F.count("*"), F.min("key")).first()
    )
    assert training_stats == (n_training, 2**60 - 3 * (n - 1) if n_training else None)


def test_scaler_uses_population_stddev_and_skips_missing_values(spark):
    values = [
        (1.0, 0.1, None),
        (2.0, 0.1, math.nan),
        (3.0, 0.1, None),
        (math.inf, 0.1, None),
    ]
    df = spark.createDataFrame(values * 7, "x double, constant double, absent double")
    scaled = sorted_rows(
        standardise(df, df.columns, fit_scaler(df, df.columns)).distinct()
    )
    assert scaled == [
        (pytest.approx(x, abs=1e-6), 0.0, None)
        for x in (None, -1.224745, 0.0, 1.224745)
    ]


def test_threshold_ties_go_right_and_half_probability_predicts_zero(spark):
    df = spark.createDataFrame(
        [(1, 1.9), (2, 2.0), (3, None), (4, math.inf)], "id int, x double"
    )
    assert sorted_rows(score(df, STUMP_BUNDLE, ["x"]).drop("x")) == [
        (1, 0.5, 0),
        (2, 1.0, 1),
        (3, 0.5, 0),
        (4, 0.5, 0),
    ]


def test_score_raises_on_missing_required_feature(spark):
    with pytest.raises(ValueError, match="needs the features"):
        score(spark.range(1), STUMP_BUNDLE, ["id"])


def test_scores_match_row_by_row_tree_traversal(spark, odd_tables):
    specimens_df = read_specimens(spark, odd_tables)
    for bundle in iter_bundles(read_table(spark, odd_tables, "model_bundles")):
        for row in score(specimens_df, bundle, FEATURES).collect():
            assert row["probability"] == pytest.approx(
                brute_force.probability(bundle, row.asDict()), rel=1e-14
            )


@pytest.mark.parametrize(
    ("n_trees", "depth"), [(0, 0), (3, 0), (300, 2), (2, 6), (20, 9)]
)
def test_forests_of_any_size_match_row_by_row_tree_traversal(n_trees, depth):
    rng, features = random.Random(8), list("abcdef")

    def make_node(round_no, node_no):
        if node_no >= 2**depth:
            return Node(round_no, node_no, leaf_value=rng.gauss(0, 0.2))
        threshold = rng.choice([-math.inf, math.inf, *range(-9, 10)])
        return Node(
            round_no, node_no, rng.choice(features), threshold, rng.random() < 0.5
        )

    nodes = tuple(
        make_node(round_no + 1, node_no)
        for round_no in range(n_trees)
        for node_no in range(1, 2 ** (depth + 1))
    )
    bundle = Bundle(1, -0.5, (FeatureScale("a", 1.0, 2.0),), nodes)
    rows = [
        [rng.choice([math.nan, -math.inf, *range(-10, 11)]) for _ in features]
        for _ in range(40)
    ]
    forest = Forest(bundle, features)

    def compute_expected_probabilities(model):
        return pytest.approx(
            [brute_force.probability(model, dict(zip(features, row))) for row in rows],
            rel=1e-14,
        )

    assert forest.probabilities(np.array(rows)) == compute_expected_probabilities(
        bundle
    )
    if n_trees:
        assert forest.probabilities_by_tree(np.array(rows))[
            :, 1
        ] == compute_expected_probabilities(bundle.as_of(2))


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        (
            [(1, 0.9), (0, 0.2), (1, 0.5), (0, 0.6), (9, 0.1), (None, 0.9)],
            (4, 0.484485, 0.5, 1, 1),
        ),
        ([(1, 0.0), (0, 1.0)], (2, -math.log(1e-15), 1.0, 1, 1)),
        ([(None, 0.5)], (0, None, None, 0, 0)),
    ],
)
def test_metrics_use_only_labelled_rows_and_stay_finite(spark, scores, expected):
    df = spark.createDataFrame(scores, "label int, p double")
    assert df.agg(
        *binary_classification_metrics(F.col("label"), F.col("p")).values()
    ).first() == pytest.approx(expected, abs=1e-6)


def test_save_bundle_round_trips_and_overwrites_previous_bundle(
    spark, odd_tables, tmp_path
):
    for bundle in (
        load_latest_bundle(read_table(spark, odd_tables, "model_bundles")),
        STUMP_BUNDLE,
    ):
        save_bundle(spark, bundle, str(tmp_path))
        assert load_bundle(spark, str(tmp_path)) == bundle


def test_loading_raises_on_missing_or_oversized_bundle(
    spark, odd_tables, tmp_path, monkeypatch
):
    with pytest.raises(MissingBundleError):
        load_bundle(spark, str(tmp_path))
    with pytest.raises(MissingBundleError):
        load_latest_bundle(make_df(spark, "model_bundles", []))
    monkeypatch.setattr("fenceline.model.bundle.MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large"):
        list(iter_bundles(read_table(spark, odd_tables, "model_bundles")))


def test_oversized_bundle_does_not_overwrite_saved_bundle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fenceline.model.bundle.MAX_NODES", 3)
    save_bundle(spark, STUMP_BUNDLE, str(tmp_path))
    with pytest.raises(ValueError, match="too large"):
        save_bundle(
            spark,
            Bundle(2, 0.0, (), (*STUMP_BUNDLE.nodes, Node(2, 1, leaf_value=1.0))),
            str(tmp_path),
        )
    assert load_bundle(spark, str(tmp_path)) == STUMP_BUNDLE


def test_bundle_scores_match_source_gbt_model(spark, monkeypatch):
    original_fit, expected = GBTClassifier.fit, []

    def fit_and_score(classifier, training_df):
        model = original_fit(classifier, training_df)
        expected.extend(
            row["probability"][1] for row in model.transform(training_df).collect()
        )
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_score)
    rng = random.Random(4)
    points = [(rng.gauss(50, 9), float(rng.randrange(4))) for _ in range(300)]
    df = spark.createDataFrame(
        [
            (
                rng.choice([x, x, x, None]),
                rng.choice([y, y, math.nan]),
                None,
                int(x + 3 * y > 55),
            )
            for x, y in points
        ],
        "x double, y double, absent double, label int",
    )
    task = Task("unused", "label", ["x", "y", "absent"], scaled=["x", "absent"])
    bundle = train(df, task, Boosting(rounds=4, partitions=2))
    actual = [row["probability"] for row in score(df, bundle, task.features).collect()]
    assert sorted(actual) == pytest.approx(sorted(expected), rel=1e-12)


def test_map_batches_instantiates_class_once_per_task(spark):
    class BatchCounter:
        def __init__(self, start):
            self.batch_no = start

        def __call__(self, batch):
            self.batch_no += 1
            return {"batch_no": [self.batch_no], "n_rows": [len(batch)]}

    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        batches_df = map_batches(
            spark.range(10),
            BatchCounter,
            "batch_no int, n_rows int",
            [100],
            concurrency=1,
        )
        assert sorted_rows(batches_df) == [(101, 4), (102, 4), (103, 2)]


def test_map_batches_function_can_change_row_count(spark):
    duplicated_df = map_batches(
        spark.range(2), lambda batch: pd.concat([batch, batch]), "id bigint"
    )
    assert sorted_rows(duplicated_df) == [(0,), (0,), (1,), (1,)]
