import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fenceline.operators.outliers import (
    summarise_outliers,
    outliers,
    summarise_outliers_high_cardinality,
    trim_outliers_iteratively,
)
from fenceline.operators.profiling import count_by_category
from fenceline.operators.quartiles import (
    assign_buckets,
    boxes,
    compute_bucket_boundaries,
    compute_bucket_composition,
)
from fenceline.operators.ranking import with_row_numbers
from fenceline.operators.selection import select_values_at_ranks
from fenceline.plans.customers import channel_summary
from fenceline.plans.post_distributions import named_metric_distribution
from fenceline.plans.post_profiles import daily_totals
from fenceline.session import temporary_settings
from tests import brute_force
from tests.support import assert_results_equal, sorted_rows

GROUPS = {
    "one to ten": list(range(1, 11)),
    "nulls take places": [None, None, *range(1, 9)],
    "an outlier": [*range(1, 8), 100],
    "on the fence": [*range(1, 8), 12],
    "all tied": [5] * 40,
    "null quartile": [None, None, 1, 2],
    "only nulls": [None] * 5,
    "two rows": [7, 9],
    "beyond doubles": [2**60 + i // 2 for i in range(50)],
    None: [-(2**63), -70_000, -1, 0, 70_000, 2**63 - 1],
}


def make_grouped_df(spark, groups, value_type="bigint"):
    rows = [(name, value) for name, values in groups.items() for value in values]
    random.Random(0).shuffle(rows)
    rows_with_ids = [(2**53 + i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, f"id bigint, name string, value {value_type}"
    ).checkpoint()


def test_quartiles_are_bucket_maxima(spark, either_size):
    actual = {
        name: tuple(stats)
        for name, _, *stats in boxes(
            make_grouped_df(spark, GROUPS), ["name"], "value"
        ).collect()
    }
    assert actual["one to ten"] == (3, 6, 8, -4.5, 15.5)
    assert actual["nulls take places"] == (1, 4, 6, -6.5, 13.5)
    assert actual["null quartile"] == (None, None, 1, None, None)
    assert actual["two rows"] == (7, 9, None, None, None)
    assert actual == {
        name: brute_force.compute_box_stats(values) for name, values in GROUPS.items()
    }


@pytest.mark.parametrize(
    ("value_type", "numbers"),
    [
        (
            "bigint",
            st.integers(-(2**63), 2**63 - 1)
            | st.integers(2**55, 2**55 + 99)
            | st.integers(65_500, 65_600),
        ),
        (
            "double",
            st.floats(allow_nan=False)
            | st.floats(1, 1 + 1e-14)
            | st.floats(-1e-320, 1e-320),
        ),
    ],
    ids=["bigint", "double"],
)
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
def test_selection_finds_every_rank(spark, monkeypatch, value_type, numbers, data):
    monkeypatch.setattr("fenceline.operators.selection.MAX_ROWS_BY_VALUE", 3)
    groups = {
        name: data.draw(st.lists(numbers | st.none(), min_size=30, max_size=40))
        for name in "abc"
    }
    actual = select_values_at_ranks(
        make_grouped_df(spark, groups, value_type),
        ["name"],
        "value",
        lambda _: map(F.lit, range(45)),
    )
    expected = {}
    for name, values in groups.items():
        ordered = sorted(values, key=brute_force.nulls_first)
        expected |= {
            (name, rank): (value, ordered.index(value))
            for rank, value in enumerate(ordered, start=1)
        }
    assert {
        (row["name"], row["rank"]): (row["value"], row["n_before"])
        for row in actual.collect()
    } == expected


def test_selection_terminates_with_nan_and_infinity(spark):
    df = make_grouped_df(
        spark, {"a": [math.nan, math.inf, 1.0, math.nan, -math.inf, math.inf]}, "double"
    )
    actual = (
        select_values_at_ranks(df, [], "value", lambda n: [F.lit(1), n - 2, n])
        .orderBy("slot")
        .collect()
    )
    assert [str(row["value"]) for row in actual] == ["-inf", "inf", "nan"]


@pytest.mark.parametrize("buckets", [1, 4, 7])
def test_buckets_match_ntile_window(spark, either_size, buckets):
    df = make_grouped_df(spark, GROUPS)
    expected = df.withColumn(
        "bucket",
        F.ntile(buckets).over(Window.partitionBy("name").orderBy("value", "id")),
    )
    assert_results_equal(
        assign_buckets(df, ["name"], "value", "id", "bucket", buckets), expected
    )
    bounds_df = expected.groupBy("name", "bucket").agg(
        F.count("*").alias("n_rows"), F.max("value").alias("greatest")
    )
    assert_results_equal(
        compute_bucket_boundaries(df, ["name"], "value", buckets), bounds_df
    )


def test_tied_rows_are_distributed_across_buckets(spark):
    df = make_grouped_df(
        spark, {"a": [1.0, 5.0, 5.0, 5.0, 5.0], "b": [5.0, 5.0, 5.0, 9.0]}, "double"
    )
    assert sorted_rows(compute_bucket_composition(df, "value", "name")) == [
        (1, "a", 3, 1.0, 11 / 3, 5.0),
        (2, "a", 2, 5.0, 5.0, 5.0),
        (3, "b", 2, 5.0, 5.0, 5.0),
        (4, "b", 2, 5.0, 7.0, 9.0),
    ]


def test_outliers_are_strictly_outside_iqr_fences(spark, either_size):
    df = make_grouped_df(
        spark,
        {
            name: GROUPS[name]
            for name in ("an outlier", "on the fence", "null quartile")
        },
    )
    assert sorted_rows(outliers(df, ["name"], "value").drop("id")) == [
        ("an outlier", 100, "high")
    ]
    summary_df = summarise_outliers(df, ["name"], "value").select(
        "name", "n_outliers", "n_null", "mean"
    )
    assert sorted_rows(summary_df) == [
        ("an outlier", 1, 0, 16.0),
        ("null quartile", 0, 2, 1.5),
        ("on the fence", 0, 0, 5.0),
    ]


def test_high_cardinality_summary_matches_brute_force_for_small_and_large_groups(
    spark, either_size
):
    actual = summarise_outliers_high_cardinality(
        make_grouped_df(spark, GROUPS), {"same": F.col("value")}, "name"
    ).collect()
    assert len(actual) == len(GROUPS)
    for name, _, n, *stats, n_outliers in actual:
        values = GROUPS[name]
        outlier_values = [
            x
            for x in values
            if x is not None
            and stats[3] is not None
            and not stats[3] <= float(x) <= stats[4]
        ]
        assert (n, tuple(stats), n_outliers) == (
            len(values),
            brute_force.compute_box_stats(values),
            len(outlier_values),
        )


def test_outlier_trimming_iterates_until_convergence(spark, either_size):
    groups = {**GROUPS, "long tail": [None, *(3**i for i in range(12))]}
    del groups["beyond doubles"]
    expected = {
        (name, *row)
        for name, values in groups.items()
        for row in brute_force.compute_trimming_passes(values)
    }
    assert max(pass_no for _, pass_no, *_ in expected) > 3
    actual = trim_outliers_iteratively(
        make_grouped_df(spark, groups), ["name"], "value"
    ).collect()
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_all_rows_form_one_group_without_grouping_keys(spark, either_size):
    values = [None, *(3**i for i in range(12))]
    df = make_grouped_df(spark, {"only": values})
    expected = df.withColumn("bucket", F.ntile(4).over(Window.orderBy("value", "id")))
    assert_results_equal(assign_buckets(df, [], "value", "id", "bucket"), expected)
    assert_results_equal(outliers(df, [], "value"), outliers(df, ["name"], "value"))
    assert sorted_rows(
        trim_outliers_iteratively(df, [], "value")
    ) == brute_force.compute_trimming_passes(values)
    assert (
        trim_outliers_iteratively(df.filter("value < 0"), [], "value").collect() == []
    )


def test_row_numbers_for_skewed_key_are_consecutive_across_partitions(
    spark, either_size
):
    df = spark.range(5000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("key")
    )
    order_by = [F.hash("id") % 5, F.desc("id")]
    expected = df.withColumn(
        "no",
        F.row_number()
        .over(Window.partitionBy("key").orderBy(*order_by))
        .cast("bigint"),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_results_equal(with_row_numbers(df, ["key"], order_by, "no"), expected)


def test_categories_are_sorted_by_ascending_count(spark, either_size):
    df = make_grouped_df(spark, {"b": [1, 1], "c": [1], "B": [1, 1]})
    assert count_by_category(df, "name").collect() == [
        ("c", 1, 1),
        ("B", 2, 2),
        ("b", 2, 3),
    ]


@pytest.mark.parametrize("query", [channel_summary, daily_totals])
def test_summaries_are_ordered_by_sort_no(spark, odd_tables, query):
    sort_numbers = [row["sort_no"] for row in query(spark, odd_tables).collect()]
    assert sort_numbers == list(range(1, len(sort_numbers) + 1))


def test_supports_arbitrary_metric_names(spark, odd_tables):
    metrics = {"post_type": F.length("post_type"), "a.b `c`": F.col("likes") / 2}
    summary_df = named_metric_distribution(spark, odd_tables, metrics).filter(
        "post_type = 'live'"
    )
    assert sorted_rows(summary_df.select("metric", "q1")) == [
        ("a.b `c`", 25.0),
        ("post_type", 4.0),
    ]
