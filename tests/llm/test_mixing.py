import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fenceline.llm import queries
from fenceline.llm.mixing import (
    MixingConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from fenceline.llm.rounding import pivotal_round
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_OPERATOR_PATTERN,
    documents,
    table,
)
from tests.support import sorted_rows

# In code point order, "Z" sorts first and the emoji sorts after U+FFFD. "Z" and "b" are too small to meet their quotas.
SIZES = {
    "Z": [1],
    "a": [3, 9, 20] * 300,
    "b": [5] * 300,
    "empty": [0],
    "\ufffd": [7] * 200,
    "😀": [2, 40] * 150,
}
ROWS = [
    (i, "w " * size, source)
    for source, sizes in SIZES.items()
    for i, size in enumerate(sizes)
]


def test_each_source_is_within_half_a_document_of_target(spark, tmp_path, plan_of):
    rows = [*ROWS, *((i, "w w", None) for i in range(900))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes_by_source = {**SIZES, None: [2] * 900}
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes_by_source.items()}
    targets = brute_force.compute_mix_targets(
        totals, dict(zip(sizes_by_source, [1, 2, 3] * 3))
    )

    mix_df = queries.source_mix(spark, str(tmp_path))
    sampled_sizes = defaultdict(list)
    for row in mix_df.collect():
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row["size"] and row.copies <= 3
        assert not row.source_size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source].append(row.taken)
    for source, doc_sizes in sizes_by_source.items():
        assert len(sampled_sizes[source]) == len(doc_sizes)
        assert (
            abs(sum(sampled_sizes[source]) - targets[source])
            <= max(doc_sizes) / 2 + 1e-6
        )
    assert not re.search(PYTHON_OPERATOR_PATTERN, plan_of(mix_df))


def test_rounding_preserves_inclusion_probabilities_and_group_weights(spark):
    items_df = spark.range(24_000).selectExpr(
        "id % 3 AS lot", "id", "1 + id % 8 AS weight", "id % 8 / 7 AS probability"
    )
    sampled_df = items_df.join(
        pivotal_round(items_df, "lot", ["id"], fan_in=24), ["lot", "id"]
    ).checkpoint()
    inclusion_rates = {
        probability: n / 3000
        for probability, n in sampled_df.groupBy("probability").count().collect()
    }
    assert inclusion_rates == pytest.approx(
        {k / 7: k / 7 for k in range(1, 8)}, abs=0.03
    )
    assert all(
        abs(weight - 24_000) <= 4
        for _, weight in sampled_df.groupBy("lot").sum("weight").collect()
    )


def test_low_weight_items_offset_rounding_error_of_high_weight_items(spark):
    weight_expr = "if(id < 40, 3000 + id, 10 + id * 7 % 191) AS weight"
    items_df = spark.range(3_000).selectExpr(
        "id % 20 AS lot", "id", weight_expr, "if(id < 2900, 0.4D, 1D) AS probability"
    )
    expected = dict(
        items_df.groupBy("lot").agg(F.expr("sum(weight * probability)")).collect()
    )
    sampled_df = items_df.join(
        pivotal_round(items_df, "lot", ["id"]), ["lot", "id"]
    ).checkpoint()
    assert dict(sampled_df.groupBy("lot").sum("weight").collect()) == pytest.approx(
        expected, abs=50
    )
    assert sampled_df.filter("probability = 1").count() == 100


def test_mix_is_independent_of_partitioning_and_replicates_full_rows(spark):
    docs_df = documents(spark, ROWS)
    weights_df = assign_cyclic_weights(docs_df, [2, 1])
    config = MixingConfig(budget=1.5, fan_in=32)
    mix_plan_df = plan_mix(docs_df.coalesce(1), weights_df, config).filter("copies > 0")
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert sorted_rows(mixed_df.groupBy("source", "doc_id").count()) == sorted_rows(
        mix_plan_df.select("source", "doc_id", "copies")
    )


def test_edge_case_rows_have_expected_copy_counts(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, "has no weight", "other")])
    weights_df = table(spark, "source string, weight double", [(None, 1.0)])
    mixed_df = mix_sources(docs_df, weights_df, MixingConfig(budget=9, max_copies=2))
    assert Counter(row[0] for row in sorted_rows(mixed_df)) == {
        -4: 2,
        -5: 6,
        None: 4,
        -6: 2,
    }


def test_copies_are_distributed_across_duplicate_rows(spark):
    docs_df = documents(spark, [(i // 2, "w w w") for i in range(40)])
    mix_plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), MixingConfig(budget=0.5)
    )
    assert Counter(
        row[1] for row in mix_plan_df.groupBy("doc_id").agg(F.sum("copies")).collect()
    ) == {1: 20}


@pytest.mark.parametrize(
    "budget, expected", [(0.4, {0: 61, 1: 40}), (1.7, {1: 30, 2: 71})]
)
def test_source_with_only_duplicates_meets_target(spark, budget, expected):
    docs_df = documents(spark, [(None, "w w w", "a", f"lang {i}") for i in range(101)])
    weights_df = assign_cyclic_weights(docs_df, [1])
    config = MixingConfig(budget=budget)
    assert (
        Counter(row.copies for row in plan_mix(docs_df, weights_df, config).collect())
        == expected
    )
    copy_counts = Counter(
        row.lang
        for row in mix_sources(docs_df.repartition(5), weights_df, config).collect()
    )
    assert Counter(copy_counts[f"lang {i}"] for i in range(101)) == expected
    assert copy_counts == Counter(
        row.lang
        for row in mix_sources(docs_df.coalesce(1), weights_df, config).collect()
    )


def test_empty_input_returns_empty_mix_plan(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()
