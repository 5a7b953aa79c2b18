"""Compare every query that has a SQL equivalent against DuckDB, on both the provided and the edge-case tables."""

from importlib import import_module

import pytest

from fenceline.cli import discover_queries
from fenceline.plans.post_loads_sql import VALIDATED_POSTS
from fenceline.sources.table import Table
from tests.support import assert_results_equal, run_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_BY_QUERY[name]])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_results_equal(
        QUERIES[name](spark, data_dir), run_sql(SQL_BY_QUERY[name], data_dir)
    )


@pytest.mark.parametrize("name", ["best_bundle", "request_replay_comparison"])
def test_models_are_compared_in_batches_when_total_nodes_exceed_limit(
    spark, odd_tables, monkeypatch, name
):
    max_nodes = run_sql("SELECT max(len(nodes)) FROM model_bundles", odd_tables)[0][
        0
    ].as_py()
    monkeypatch.setattr("fenceline.model.bundle.MAX_NODES", max_nodes)
    assert_results_equal(
        QUERIES[name](spark, odd_tables), run_sql(SQL_BY_QUERY[name], odd_tables)
    )


def test_rejected_requests_preserve_raw_payloads(spark, odd_tables, tmp_path):
    QUERIES["request_rejects"](spark, odd_tables, str(tmp_path))
    requests_sql = "SELECT DISTINCT request_id, payload FROM score_requests"
    expected = run_sql(
        f"{requests_sql} SEMI JOIN ({SQL_BY_QUERY['request_rejects']}) USING (request_id)",
        odd_tables,
    )
    assert_results_equal(
        Table(spark, str(tmp_path)).read().select("request_id", "payload"), expected
    )


def test_quarantined_stream_records_preserve_raw_values(spark, odd_tables, tmp_path):
    QUERIES["stream_post_ingest"](spark, odd_tables, str(tmp_path))
    invalid_sql = f"(SELECT * FROM {VALIDATED_POSTS} WHERE fault IS NOT NULL)"
    expected = run_sql(
        f"SELECT * FROM post_exports SEMI JOIN {invalid_sql} USING (file_name, record_no)",
        odd_tables,
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "quarantined")).select(expected.column_names),
        expected,
    )


def test_only_approximate_training_and_free_form_json_queries_lack_sql():
    assert {name for name in QUERIES if not SQL_BY_QUERY[name]} == {
        "approx_box_summary",
        "approx_lifetime_value_quartiles",
        "approx_monthly_outliers",
        "stream_impression_quartiles",
        "best_round_training",
        "model_tuning_job",
        "post_visibility_model",
        "retrain_and_promote",
        "request_payload_build",
    }
