"""Test physical plan properties that matter only at scale and cannot be detected from query results."""

import re

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrameWriter

from fenceline.cli import discover_queries
from fenceline.domain.posts import POST_RULES
from fenceline.jobs.file_scoring import scan_folder
from fenceline.jobs.post_analysis import run_post_analysis
from fenceline.jobs.post_inbox import PostInbox
from fenceline.model.bundle import load_latest_bundle
from fenceline.model.serving import score_requests
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.operators.joins import broadcast_if_small
from fenceline.operators.validation import ValidatedBatch
from fenceline.sources.catalog import read_table
from fenceline.sources.csv_files import read_records, read_texts
from tests.odd_tables import make_export_csv, post
from tests.support import write_files, write_rows


@pytest.fixture
def query_plan(spark, odd_tables, plan_of):
    return lambda name: plan_of(discover_queries()[name](spark, odd_tables))


@pytest.mark.parametrize(
    "name",
    [
        "lifetime_value",
        "engagement_rates",
        "acquisition_csv_scan",
        "csv_type_inference",
        "post_quartile_buckets",
    ],
)
def test_row_level_queries_run_in_jvm_without_shuffle(query_plan, name):
    assert not re.search(
        r"\bExchange|Window|Python|InPandas|InArrow|NestedLoop|Cartesian",
        query_plan(name),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_totals", {"publish_time", "impressions", "likes"}),
        ("post_null_profile", {"data_comment", "follows", "plays"}),
        (
            "approx_box_summary",
            {"post_type", "impressions", "reach", "likes", "shares", "follows"},
        ),
        ("scaler_fit", {"specimen_id", "mean_radius", "mean_texture"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(query_plan, name, columns):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", query_plan(name))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("posts_missing_follows", "IsNull(follows)"),
        ("scaler_fit", "LessThanOrEqual(specimen_id"),
    ],
)
def test_filters_are_pushed_down_to_scan(query_plan, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", query_plan(name)).group()


def test_filtering_responses_does_not_shuffle_or_reparse_json(
    spark, odd_tables, plan_of
):
    bundle = load_latest_bundle(read_table(spark, odd_tables, "model_bundles"))
    responses_df = score_requests(
        read_table(spark, odd_tables, "score_requests"), bundle, bundle.features
    )
    filtered_plan = plan_of(responses_df.where("status = 'ok'"))
    assert "Exchange" not in filtered_plan
    assert filtered_plan.count("from_json") == plan_of(responses_df).count("from_json")


def test_training_input_preserves_row_order_on_recompute(spark, plan_of, monkeypatch):
    original_fit, plans = GBTClassifier.fit, []

    def explain_and_fit(classifier, training_df):
        plans.append(plan_of(training_df))
        return original_fit(classifier, training_df)

    monkeypatch.setattr(GBTClassifier, "fit", explain_and_fit)
    train(
        spark.range(40).selectExpr("id", "id % 2 AS label"),
        Task("unused", "label", ["id"]),
        Boosting(rounds=1),
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_join_side_is_broadcast_only_within_row_limit(
    spark, plan_of, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr("fenceline.operators.joins.MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(10**9).join(broadcast_if_small(spark.range(n_rows)), "id")
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_directory_reads_do_not_shuffle(spark, tmp_path, plan_of):
    input_dir = write_files(tmp_path, {"a.csv": "a\n1\n", "empty.csv": ""})
    for df in (
        read_texts(spark, input_dir),
        scan_folder(spark, input_dir),
        read_records(spark, input_dir, ["a"]),
    ):
        assert not re.search(r"\bExchange", plan_of(df))


def test_records_with_unique_keys_are_not_shuffled(spark, odd_tables, plan_of):
    batch = ValidatedBatch.of(read_table(spark, odd_tables, "post_exports"), POST_RULES)
    for df in (batch.accepted(), batch.rejected()):
        assert not re.search(r"\bExchange|RLIKE", plan_of(df))


def test_post_analysis_parses_once_and_writes_one_staging_copy(
    spark, tmp_path, plan_of, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": make_export_csv([post(1), post(1), post(2)])}
    )
    plans = {}

    def with_plan_capture(original_write):
        def capture_and_write(writer, path, *args):
            plans[path] = plan_of(writer._df)
            original_write(writer, path, *args)

        return capture_and_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    run_post_analysis(spark, input_dir, str(tmp_path / "out"))
    (staging_path,) = [
        path for path in plans if not path.startswith(str(tmp_path / "out"))
    ]
    assert [path for path, plan in plans.items() if "RLIKE" in plan] == [staging_path]
    (outlier_plan,) = [
        plan for path, plan in plans.items() if "/outlier_counts/" in path
    ]
    (report_plan,) = [plan for path, plan in plans.items() if "/post_report/" in path]
    assert (outlier_plan.count("ReadSchema"), report_plan.count("ReadSchema")) == (0, 1)


def test_delivery_scans_stored_posts_once_and_writes_one_staging_copy(
    spark, tmp_path, plan_of, monkeypatch, either_size
):
    write_rows(tmp_path / "posts.parquet", "posts", [post(1)])
    input_dir = write_files(
        tmp_path / "in", {"a.csv": make_export_csv([post(1), post(2), post(2)])}
    )
    inbox = PostInbox(
        spark,
        input_dir,
        str(tmp_path / "out"),
        starting_from=str(tmp_path / "posts.parquet"),
    )
    plans = {"checkpoint": [], "parquet": [], "save": []}

    def capture_plans(target_cls, method_name):
        original_method = getattr(target_cls, method_name)

        def capture_and_call(instance, *args):
            plans[method_name].append(
                plan_of(instance._df if target_cls is DataFrameWriter else instance)
            )
            return original_method(instance, *args)

        monkeypatch.setattr(target_cls, method_name, capture_and_call)

    capture_plans(type(spark.range(0)), "checkpoint")
    capture_plans(DataFrameWriter, "parquet")
    capture_plans(DataFrameWriter, "save")
    inbox.take_delivery()
    assert len(plans["parquet"]) == 1
    (lookup_plan,) = [
        plan
        for plan in plans["checkpoint"] + plans["save"]
        if re.search(r"ReadSchema: .*inserted_in", plan)
    ]
    assert not re.search(r"\bExchange\nInput .*description", lookup_plan)
