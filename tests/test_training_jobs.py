"""Training has no exact expected output, so these tests check holdout metrics and saved artifacts."""

import dataclasses
import math
import random
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from fenceline.domain.specimens import SPECIMEN_TASK
from fenceline.jobs.file_scoring import label_records, score_folder
from fenceline.jobs.training import (
    export_test_set,
    publish_best_bundle,
    read_labelled,
    retrain_and_promote_if_better,
    run_classifier,
    train_to_best_round,
)
from fenceline.jobs.tuning import tune
from fenceline.model.bundle import (
    Bundle,
    MissingBundleError,
    Node,
    load_bundle,
    save_bundle,
)
from fenceline.model.evaluation import evaluate
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.plans import classifier
from fenceline.plans.classifier_sql import BINARY_METRICS, SPLIT_SPECIMENS
from fenceline.plans.inputs import split_specimens
from fenceline.sources import filesystem
from fenceline.sources.table import Table
from tests import brute_force
from tests.support import get_test_data_dir, sorted_rows, run_sql, write_files

TASK = Task("id", "label", ["a.b c", "d_e"], scaled=["a.b c"])
FAST_BOOSTING = Boosting(rounds=3)
CONSTANT_BUNDLE = Bundle(7, 0.0, (), (Node(1, 1, leaf_value=0.0),))


def make_training_rows():
    rng = random.Random(5)
    points = [(rng.uniform(0, 9), rng.uniform(0, 1)) for _ in range(200)]
    return [
        (i, x1, x2, int(x1 > 5) if i % 50 else None)
        for i, (x1, x2) in enumerate(points, start=1)
    ]


@pytest.fixture
def rows(spark):
    schema = "id bigint, `a.b c` double, d_e double, label int"
    return spark.createDataFrame(make_training_rows(), schema).coalesce(2).checkpoint()


@pytest.fixture(scope="module")
def constant_model():
    """Return the validation log loss and error rate of a baseline that always predicts the training positive rate."""
    sql = f"SELECT split, avg(target) FROM {SPLIT_SPECIMENS} WHERE target IN (0, 1) GROUP BY split"
    (_, p_train), (_, p_valid) = sorted_rows(run_sql(sql, get_test_data_dir("sf0.01")))
    return -p_valid * math.log(p_train) - (1 - p_valid) * math.log(1 - p_train), (
        1 - p_valid if p_train > 0.5 else p_valid
    )


def test_serving_reproduces_training_scores_without_validation_leakage(spark, tmp_path):
    test_dir = str(tmp_path / "test")
    model_dir = str(tmp_path / "model")

    def train_on(name, records):
        lines = [
            f"{x1},{x2},{'' if label is None else label}"
            for _, x1, x2, label in records
        ]
        dataset_dir = write_files(
            tmp_path / name, {"data.csv": "\n".join(["a.b c,d_e,label", *lines])}
        )
        return run_classifier(
            spark, "train", test_dir, model_dir, dataset_dir, TASK, FAST_BOOSTING
        )

    with pytest.raises(MissingBundleError, match="train one first"):
        run_classifier(spark, "serve", test_dir, model_dir, task=TASK)
    train_on(
        "other validation rows", make_training_rows()[:140] + [(0, 1e6, 1e6, 1)] * 60
    )
    previous_bundle = load_bundle(spark, model_dir)
    train_result = train_on("data", make_training_rows())
    assert load_bundle(spark, model_dir) == dataclasses.replace(
        previous_bundle, bundle_id=2
    )

    metrics = sorted_rows(train_result.metrics)
    assert [row[:4] for row in metrics] == [
        ("train", 140, 138, 3),
        ("valid", 60, 58, 3),
    ]
    assert all(error_rate < 0.1 for *_, error_rate in metrics)
    serving_scores = sorted_rows(
        run_classifier(spark, "serve", test_dir, model_dir, task=TASK).scores
    )
    assert serving_scores == sorted_rows(train_result.scores)
    assert [key for key, *_ in serving_scores] == list(range(141, 201))
    lines_by_file = {
        path: path.read_text().splitlines() for path in Path(test_dir).rglob("*.csv")
    }
    assert {(str(path.parent), lines[0]) for path, lines in lines_by_file.items()} == {
        (test_dir, "id,a.b c,d_e")
    }
    assert sum(len(lines) - 1 for lines in lines_by_file.values()) == 60

    predictions = score_folder(
        spark,
        test_dir,
        load_bundle(spark, model_dir),
        str(tmp_path / "answers"),
        TASK.features,
    )
    assert sorted_rows(label_records(spark, test_dir, predictions, "id")) == [
        (key, label) for key, _, label in serving_scores
    ]


def test_export_does_not_delete_files_from_other_runs(
    spark, rows, tmp_path, monkeypatch
):
    exported_rows = sorted_rows(export_test_set(rows, TASK, str(tmp_path)))
    original_files = sorted(tmp_path.iterdir())
    monkeypatch.setattr(filesystem, "_own_paths", set())
    assert sorted_rows(export_test_set(rows, TASK, str(tmp_path))) == exported_rows
    with pytest.raises(FileExistsError, match="did not write"):
        export_test_set(rows.where("id > 9"), TASK, str(tmp_path))
    assert sorted(tmp_path.iterdir()) == original_files


def test_training_downsamples_only_when_sample_rows_is_set(rows, monkeypatch):
    original_fit, row_counts = GBTClassifier.fit, []

    def fit_spy(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    for sample_rows in (None, 60):
        train(rows, TASK, Boosting(rounds=1, sample_rows=sample_rows))
    assert row_counts == [196, pytest.approx(60, abs=20)]


def test_training_parses_numeric_fields_as_strictly_as_scoring(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "id,a.b c,d_e,label\n1,7.5f,2d,1\n2, 7.5,NA,0\n"}
    )
    assert sorted_rows(read_labelled(spark, input_dir, TASK)[0]) == [
        (1, None, None, 1.0),
        (2, 7.5, None, 0.0),
    ]


def test_serving_model_is_unchanged_without_validation_labels(spark, rows, tmp_path):
    no_validation_labels_df = rows.withColumn(
        "label", F.expr("if(id <= 140, label, NULL)")
    )
    serving_dir = str(tmp_path / "serving")
    save_bundle(spark, CONSTANT_BUNDLE, serving_dir)
    metrics_df = retrain_and_promote_if_better(
        no_validation_labels_df,
        TASK,
        serving_dir,
        str(tmp_path / "candidate"),
        FAST_BOOSTING,
    )
    assert sorted_rows(metrics_df) == [
        ("candidate", 0, None, None, False),
        ("serving", 0, None, None, True),
    ]
    with pytest.raises(ValueError, match="no labelled validation rows"):
        train_to_best_round(no_validation_labels_df, TASK, serving_dir, FAST_BOOSTING)
    assert load_bundle(spark, serving_dir) == CONSTANT_BUNDLE


def test_cross_validation_selects_best_max_depth(spark, rows, tmp_path):
    interaction_df = rows.withColumn(
        "label", F.expr("if(label IS NULL, NULL, int(`a.b c` > 3 AND d_e > 0.3))")
    )
    candidates = [
        Boosting(rounds=1, max_depth=depth, min_rows_per_leaf=2) for depth in (1, 2, 2)
    ]
    with pytest.raises(ValueError, match="cannot fill"):
        tune(interaction_df.where("id <= 3"), TASK, candidates, 3, str(tmp_path))
    assert not Table(spark, str(tmp_path)).exists()

    trials_df = tune(interaction_df, TASK, candidates, 2, str(tmp_path))
    assert sorted_rows(
        trials_df.where("is_chosen").select(
            "candidate_no", "fold_no", "n_trained", "n_scored"
        )
    ) == [
        (1, 0, 138, 58),
        (1, 1, 69, 69),
        (1, 2, 69, 69),
    ]
    assert trials_df.count() == 7
    saved_metrics = evaluate(
        interaction_df.where("id > 140"), load_bundle(spark, str(tmp_path)), TASK, []
    ).first()
    assert saved_metrics["log_loss"] == pytest.approx(
        trials_df.where("fold_no = 0").first()["log_loss"]
    )


def test_tuning_limits_concurrency_by_memory_without_changing_metrics(
    rows, tmp_path, monkeypatch
):
    active_calls, concurrency_samples = [], []

    def train_spy(*args):
        active_calls.append(None)
        concurrency_samples.append(len(active_calls))
        bundle = train(*args)
        active_calls.pop()
        return bundle

    def tune_with_memory_limit(n_bytes):
        concurrency_samples.clear()
        monkeypatch.setattr(
            "fenceline.model.training.storage_memory", lambda _: n_bytes, raising=False
        )
        candidates = [Boosting(rounds=2, max_depth=depth) for depth in (1, 2)]
        metrics = sorted_rows(
            tune(rows, TASK, candidates, 2, str(tmp_path / str(n_bytes)), parallelism=3)
        )
        return max(concurrency_samples), len(concurrency_samples), metrics

    monkeypatch.setattr("fenceline.jobs.tuning.train", train_spy)
    peak_concurrency, n_models, metrics = tune_with_memory_limit(2**30)
    assert (peak_concurrency, n_models) == (3, 5)
    assert tune_with_memory_limit(70_000) == (2, 5, metrics)
    assert tune_with_memory_limit(1_000) == (1, 5, metrics)


def test_candidate_is_promoted_only_if_strictly_better(
    spark, rows, tmp_path, stop_before_commit
):
    serving_dir = str(tmp_path / "serving")
    candidate_dir = str(tmp_path / "candidate")

    def retrain():
        metrics_df = retrain_and_promote_if_better(
            rows, TASK, serving_dir, candidate_dir, FAST_BOOSTING
        )
        return dict(metrics_df.select("model", "is_chosen").collect())

    save_bundle(spark, CONSTANT_BUNDLE, serving_dir)
    with stop_before_commit("serving"):
        retrain()
    assert load_bundle(spark, serving_dir) == CONSTANT_BUNDLE
    assert retrain() == {"serving": False, "candidate": True}
    promoted_bundle = load_bundle(spark, serving_dir)
    assert promoted_bundle == load_bundle(spark, candidate_dir)
    assert retrain() == {"serving": True, "candidate": False}
    assert load_bundle(spark, serving_dir) == promoted_bundle


def test_publish_best_bundle_selects_oldest_on_tie(spark, rows, tmp_path):
    bundles = [
        dataclasses.replace(CONSTANT_BUNDLE, bundle_id=1, base_margin=5.0),
        CONSTANT_BUNDLE,
        dataclasses.replace(CONSTANT_BUNDLE, bundle_id=8),
    ]
    assert publish_best_bundle(
        rows.where("label IS NULL"), TASK, bundles, str(tmp_path)
    ).isEmpty()
    assert not Table(spark, str(tmp_path)).exists()
    metrics_df = publish_best_bundle(rows, TASK, bundles, str(tmp_path))
    assert sorted_rows(metrics_df.select("bundle_id", "is_best")) == [
        (1, False),
        (7, True),
        (8, False),
    ]
    assert load_bundle(spark, str(tmp_path)) == CONSTANT_BUNDLE


def test_model_saved_at_best_round_reproduces_best_validation_loss(
    spark, tmp_path, constant_model
):
    loss_curve = sorted_rows(
        classifier.best_round_training(
            spark, get_test_data_dir("sf0.01"), str(tmp_path)
        )
    )
    assert [row[0] for row in loss_curve] == list(range(1, 101))
    assert loss_curve[-1][1] < loss_curve[0][1]
    ((best_round, _, best_loss, error_rate, _),) = [
        row for row in loss_curve if row[-1]
    ]
    assert best_loss == min(row[2] for row in loss_curve) < constant_model[0]
    assert error_rate <= constant_model[1] / 2

    saved_bundle = load_bundle(spark, str(tmp_path))
    specimens_df, is_training = split_specimens(spark, get_test_data_dir("sf0.01"))
    assert saved_bundle.rounds[-1] == best_round
    assert evaluate(
        specimens_df.where(~is_training), saved_bundle, SPECIMEN_TASK, []
    ).first()["log_loss"] == pytest.approx(best_loss)


def test_retrained_model_halves_baseline_error_rate(spark, constant_model):
    candidate, serving = sorted_rows(
        classifier.retrain_and_promote(spark, get_test_data_dir("sf0.01"))
    )
    _, expected_validation_metrics = sorted_rows(
        run_sql(BINARY_METRICS, get_test_data_dir("sf0.01"))
    )
    assert serving[1:4] == pytest.approx(expected_validation_metrics[1:4])
    assert candidate[3] <= constant_model[1] / 2
    assert (candidate[4], serving[4]) == (
        candidate[2] < serving[2],
        candidate[2] >= serving[2],
    )


def test_visibility_model_labels_by_training_upper_fence_and_beats_random_baseline(
    spark, data_dir
):
    posts = sorted_rows(run_sql("SELECT post_id, impressions FROM posts", data_dir))
    n_train = int(len(posts) * (1 - 0.3))
    upper_fence = brute_force.compute_box_stats(
        [impressions for _, impressions in posts[:n_train]]
    )[-1]
    scores_pdf = (
        classifier.post_visibility_model(spark, data_dir)
        .orderBy("post_id")
        .toArrow()
        .to_pandas()
    )
    assert list(zip(scores_pdf["post_id"], scores_pdf["label"])) == [
        (post_id, int(impressions > upper_fence))
        for post_id, impressions in posts[n_train:]
    ]
    assert scores_pdf["probability"].between(0, 1).all()
    assert (scores_pdf["prediction"] == (scores_pdf["probability"] > 0.5)).all()
    if n_train >= 4000:
        positive_ranks = scores_pdf["probability"].rank()[scores_pdf["label"] == 1]
        roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(scores_pdf) - len(positive_ranks)
        )
        assert roc_auc >= 0.62
