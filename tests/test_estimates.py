"""Approximate quartiles have no single expected value, so their rank error is checked against the sorted values."""

from pyspark.sql import functions as F

from fenceline.operators.sketches import estimate_box_stats
from fenceline.plans.customers import approx_lifetime_value_quartiles
from fenceline.plans.customers_sql import enrich_customers
from fenceline.plans.post_distributions import (
    approx_box_summary,
    approx_monthly_outliers,
)
from fenceline.plans.post_distributions_sql import unpivot_metrics
from tests.brute_force import is_near_quartile
from tests.support import sorted_rows, run_sql


def get_sorted_values_by_group(source, group_keys, value_col, data_dir):
    sql = f"SELECT {group_keys}, list({value_col} ORDER BY {value_col}) FROM {source} WHERE {value_col} IS NOT NULL GROUP BY ALL"
    return {
        tuple(key): values
        for *key, values in sorted_rows(run_sql(sql, data_dir))
        if None not in key
    }


def assert_within_rank_error(estimates, groups, rank_error):
    assert len(estimates) == len(groups)
    for row in estimates:
        sorted_values = groups[row[: len(next(iter(groups)))]]
        assert row["n_values"] == len(sorted_values)
        for quartile, name in enumerate(("q1", "median", "q3"), start=1):
            assert name not in row or is_near_quartile(
                row[name], sorted_values, quartile, rank_error
            )


def test_lifetime_value_quartiles(spark, data_dir):
    groups = get_sorted_values_by_group(
        enrich_customers("acquisitions"), "channel_name", "lifetime_value", data_dir
    )
    assert_within_rank_error(
        approx_lifetime_value_quartiles(spark, data_dir).collect(), groups, 0.001
    )


def test_box_summary(spark, data_dir):
    groups = get_sorted_values_by_group(
        unpivot_metrics("posts"), "metric, false, post_type", "metric_value", data_dir
    )
    groups |= get_sorted_values_by_group(
        unpivot_metrics("posts"), "metric, true, 'all'", "metric_value", data_dir
    )
    estimates = approx_box_summary(spark, data_dir).collect()
    assert_within_rank_error(estimates, groups, 0.001)
    for *_, q1, median, q3, lower, upper in estimates:
        assert q1 <= median <= q3
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def test_monthly_outlier_counts_are_exact_for_estimated_quartiles(spark, data_dir):
    group_keys = "metric, date_trunc('month', publish_time)::DATE"
    groups = get_sorted_values_by_group(
        unpivot_metrics("posts"), group_keys, "metric_value", data_dir
    )
    estimates = approx_monthly_outliers(spark, data_dir).collect()
    assert_within_rank_error(estimates, groups, 0.001)
    for metric, month, _, q1, q3, n_outliers in estimates:
        iqr_margin = 1.5 * (q3 - q1)
        assert n_outliers == sum(
            not q1 - iqr_margin <= value <= q3 + iqr_margin
            for value in groups[metric, month]
        )


def test_rank_error_bound_holds_after_sketch_compaction_and_merge(spark, monkeypatch):
    monkeypatch.setattr("fenceline.operators.sketches.MERGE_PARTS", 3)
    n, start = 3_000_000, 2**60
    df = spark.range(start, start + n, numPartitions=20).withColumn(
        "parity", (F.col("id") % 2).cast("string")
    )
    groups = {
        ("id", False, "0"): range(start, start + n, 2),
        ("id", False, "1"): range(start + 1, start + n, 2),
        ("id", True, "all"): range(start, start + n),
    }
    estimates_df = estimate_box_stats(df, {"id": F.col("id")}, "parity", overall=True)
    assert_within_rank_error(estimates_df.collect(), groups, 0.001)
