import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from fenceline.llm import exact_dedup, queries, queries_sql
from fenceline.llm.exact_dedup import (
    DigestCollisionError,
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, PYTHON_OPERATOR_PATTERN, documents
from tests.support import assert_results_equal, get_test_data_dir, sorted_rows

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, "Élan"),
    (2, "élan"),
    (3, "éLAN"),
    (4, "élan "),
    *((i, "Hot") for i in range(10, 300)),
]


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 8)]
)
def test_duplicate_groups_match_brute_force(spark, keep, best, fan_in):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[brute_force.lower_ascii(text)].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id, brute_force.sha256(text))
        for text, ids in ids_by_text.items()
        for keep_id in [best(filter(None, ids), default=None)]
        for doc_id in ids
    ]
    actual_df = find_exact_duplicates(
        documents(spark, ROWS).repartition(7),
        ExactDedupConfig(keep=keep, fan_in=fan_in),
    )
    assert Counter(sorted_rows(actual_df.drop("text_hash"))) == Counter(expected)


def test_keeps_one_row_per_text_and_preserves_schema(spark, either_size):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [row[0] for row in sorted_rows(deduped_df)] == [
        None,
        -6,
        -5,
        -5,
        -4,
        -3,
        -2,
        1,
        2,
        4,
        10,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_merges_sorted_runs_in_logarithmic_rounds(spark, plan_of):
    digests_df = spark.range(16).selectExpr(
        "id AS doc_id", "id AS run", "id % 2 AS digest", "1 n_bytes", "1 witness"
    )
    merged_df = merge_runs(digests_df, ExactDedupConfig(fan_in=2))
    plan = plan_of(merged_df)
    assert len(re.findall(r"\) Exchange", plan)) == 4
    assert not re.search(f"HashAggregate|{PYTHON_OPERATOR_PATTERN}", plan)
    assert sorted_rows(merged_df.select("keep_id", "group_size")) == [(0, 8), (1, 8)]


def test_digest_collision_does_not_produce_false_duplicates(spark, monkeypatch):
    docs_df = documents(spark, [(1, "ab"), (2, "cd"), (3, "AB")])
    original_proof = exact_dedup._proof
    monkeypatch.setattr(
        exact_dedup,
        "_proof",
        lambda text: [F.lit(b"0").alias("digest"), *original_proof(text)[1:]],
    )
    assert sorted_rows(find_exact_duplicates(docs_df).select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    monkeypatch.setattr(exact_dedup, "_proof", lambda text: original_proof(F.lit("")))
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(docs_df)
    assert sorted_rows(drop_exact_duplicates(docs_df).select("doc_id")) == [(1,), (2,)]


def test_dedup_above_broadcast_threshold_shuffles_corpus_once(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("fenceline.operators.joins.MAX_BROADCAST_ROWS", 0)
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{get_test_data_dir('sf0.001')}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_duplicate_report_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_test_data_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(queries_sql.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_results_equal(
        queries.exact_duplicate_groups(spark, get_test_data_dir("sf0.01")), expected
    )
