"""Tests for the CLI. All files and requests are synthetic."""

import json

import pytest

from fenceline.cli import main
from fenceline.sources.table import Table
from tests.odd_tables import make_export_csv, post
from tests.support import sorted_rows, write_files


def test_customer_value_prints_report(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "header\n1,referral,10,0.5,110\n"}
    )
    main(["customer-value", input_dir, str(tmp_path / "out")])
    assert "|lifetime_value|referral|1|5.0|" in capsys.readouterr().out.replace(" ", "")


def test_add_posts_upserts_into_existing_table(spark, tmp_path):
    initial_dir = write_files(
        tmp_path / "first", {"a.csv": make_export_csv([post(1), post(2)])}
    )
    updates_dir = write_files(
        tmp_path / "second", {"a.csv": make_export_csv([post(2, likes=7), post(3)])}
    )
    main(["post-analysis", initial_dir, str(tmp_path)])
    main(["add-posts", updates_dir, str(tmp_path), "--replace-known"])
    assert sorted_rows(
        Table(spark, f"{tmp_path}/post").read().select("post_id", "likes")
    ) == [(1, 50), (2, 7), (3, 50)]


def test_trained_model_scores_files_and_requests(spark, tmp_path):
    model, test_set, scores, responses = (
        str(tmp_path / name) for name in ("model", "test", "answers", "responses")
    )
    labelled_csv = "cell_size.mm,unused,sick\n" + "".join(
        f"{i % 10},1,{int(i % 10 > 4)}\n" for i in range(100)
    )
    dataset = write_files(tmp_path / "dataset", {"data.csv": labelled_csv})
    train_args = ["--label", "sick", "--scale", "cell_size.mm", "--rounds", "2"]
    main(
        [
            "classifier",
            "train",
            "--dataset",
            dataset,
            "--test-set",
            test_set,
            "--model",
            model,
            *train_args,
        ]
    )

    input_dir = write_files(
        tmp_path / "waiting", {"a.csv": "cell_size.mm\n9\n1\n", "b.csv": ""}
    )
    main(["score-folder", model, input_dir, scores])
    expected = [
        ("a.csv", "ok", 2, '{"predictions":[1,0]}'),
        ("b.csv", "error", 0, None),
    ]
    assert sorted_rows(Table(spark, scores).read()) == expected

    valid_request = json.dumps(
        {
            "request_id": 1,
            "payload": json.dumps([{"cell_size.mm": 0}, {"cell_size.mm": 8}]),
        }
    )
    wrong_type_request = json.dumps(
        {"request_id": 2, "payload": json.dumps([{"unused": "1"}])}
    )
    requests = write_files(
        tmp_path / "requests", {"a.json": valid_request, "b.json": wrong_type_request}
    )
    main(["serve", model, requests, responses, "--format", "json"])
    assert sorted_rows(spark.read.parquet(responses)) == [
        (1, "ok", 2, '{"predictions":[0,1]}'),
        (2, "error", 0, None),
    ]

    main(["score-folder", model, test_set, scores])
    assert (
        sum(
            n_records for _, _, n_records, _ in sorted_rows(Table(spark, scores).read())
        )
        == 30
    )


def test_query_writes_result_to_output_table(spark, odd_tables, tmp_path):
    main(["query", "post_null_profile", odd_tables, "--output", str(tmp_path)])
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_serve_without_model_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "classifier",
                "serve",
                "--test-set",
                str(tmp_path),
                "--model",
                str(tmp_path),
            ]
        )
    assert "train one first" in capsys.readouterr().err
