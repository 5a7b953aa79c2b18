"""Customer lifetime value queries by acquisition channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.customers import (
    MEASURES,
    channel_means,
    build_channel_panels,
    compare_channel_lifetime_values,
    rank_channels,
    join_channels,
    with_lifetime_value,
)
from fenceline.operators.outliers import outliers
from fenceline.operators.quartiles import (
    QUARTILES,
    compute_bucket_composition,
    compute_metric_box_stats,
)
from fenceline.operators.sketches import estimate_box_stats
from fenceline.sources.catalog import read_table


def _read_customers(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    customers = with_lifetime_value(read_table(spark, data_dir, "acquisitions"))
    return join_channels(customers, read_table(spark, data_dir, "channels"), how)


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acquisition's lifetime value and channel id, which is null for an unknown channel."""
    return _read_customers(spark, data_dir, "left").select(
        "customer_id", "channel_id", "lifetime_value"
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cost, revenue, conversion rate and lifetime value per known channel, ranked by ascending cost."""
    acquisitions = read_table(spark, data_dir, "acquisitions")
    channels = read_table(spark, data_dir, "channels")
    return rank_channels(channel_means(acquisitions, channels))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the channel summary into data for four bar chart panels."""
    return build_channel_panels(channel_summary(spark, data_dir))


def channel_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in mean lifetime value for each pair of channels, with a 95% confidence interval."""
    return compare_channel_lifetime_values(
        read_table(spark, data_dir, "acquisitions"),
        read_table(spark, data_dir, "channels"),
    )


def customer_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for each measure, per channel and overall."""
    measures = {name: F.col(name).cast("double") for name in MEASURES}
    return compute_metric_box_stats(
        _read_customers(spark, data_dir), measures, "channel_name", name="measure"
    )


def lifetime_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose lifetime value lies outside their channel's IQR fences."""
    customers = _read_customers(spark, data_dir).select(
        "customer_id", "channel_name", "lifetime_value"
    )
    return outliers(customers, ["channel_name"], "lifetime_value")


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers with a non-null lifetime value into four equal-sized tiers and summarise each by channel."""
    customers_with_ltv = _read_customers(spark, data_dir).filter(
        F.col("lifetime_value").isNotNull()
    )
    return (
        compute_bucket_composition(customers_with_ltv, "lifetime_value", "channel_id")
        .join(read_table(spark, data_dir, "channels"), "channel_id")
        .withColumnsRenamed({"bucket": "tier", "n_rows": "n_customers"})
        .select(
            "tier",
            "channel_name",
            "n_customers",
            "min_value",
            "mean_value",
            "max_value",
        )
    )


def approx_lifetime_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value quartiles per channel in one pass, within a rank error of 0.1%."""
    metrics = {"lifetime_value": F.col("lifetime_value")}
    estimates = estimate_box_stats(
        _read_customers(spark, data_dir), metrics, "channel_name"
    )
    return estimates.select("channel_name", "n_values", *QUARTILES)
