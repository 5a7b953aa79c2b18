"""Customer file schema, lifetime value and per-channel acquisition metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fenceline.functions.csv_text import (
    map_fields_to_columns,
    has_field_count,
    split_fields,
)
from fenceline.functions.numeric import finite
from fenceline.operators.constraints import ColumnRule, TableRules
from fenceline.operators.joins import broadcast_by_row_count
from fenceline.operators.lineage import with_column_evaluated_once
from fenceline.operators.validation import MALFORMED

# Acquisition channels by id, used when no channel table is provided.
DEFAULT_CHANNELS = {
    1: "referral",
    2: "paid advertising",
    3: "email marketing",
    4: "social media",
}

CUSTOMER_RULES = TableRules(
    columns=(
        ColumnRule("customer_id", "bigint"),
        ColumnRule("channel", "string"),
        ColumnRule("cost", "double"),
        ColumnRule("conversion_rate", "double"),
        ColumnRule("revenue", "bigint"),
    ),
    key="customer_id",
)

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96

MEASURES = ("cost", "revenue", "conversion_rate", "lifetime_value")
MEAN_COLUMNS = tuple(f"mean_{measure}" for measure in MEASURES)


def default_channels(spark: SparkSession) -> DataFrame:
    rows = [
        F.struct(
            F.lit(channel_id).cast("bigint").alias("channel_id"),
            F.lit(name).alias("channel_name"),
        )
        for channel_id, name in DEFAULT_CHANNELS.items()
    ]
    return spark.tvf.inline(F.array(*rows))


def parse_customer_records(lines: DataFrame) -> DataFrame:
    """Split customer CSV lines into string columns by position, skipping headers and empty lines."""
    line = F.col("line_text")
    names = CUSTOMER_RULES.names
    records = lines.filter((F.col("line_no") != 0) & (line != ""))
    parsed = with_column_evaluated_once(
        records, "fields", F.when(has_field_count(line, len(names)), split_fields(line))
    )
    columns = map_fields_to_columns(F.col("fields"), names)
    return parsed.withColumns({**columns, MALFORMED: F.col("fields").isNull()}).drop(
        "fields"
    )


def replace_nan_with_null(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {name: F.nanvl(name, F.lit(None)) for name in ("cost", "conversion_rate")}
    )


def with_lifetime_value(customers: DataFrame) -> DataFrame:
    """Add ``lifetime_value``, the expected return on the acquisition cost, or null if the cost is zero.

    Non-finite costs and conversion rates are replaced with null first.
    """
    cost = F.col("cost")
    rate = F.col("conversion_rate")
    return customers.withColumns(
        {"cost": finite(cost), "conversion_rate": finite(rate)}
    ).withColumn("lifetime_value", F.try_divide((F.col("revenue") - cost) * rate, cost))


def join_channels(df: DataFrame, channels: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``channels`` on the exact channel name, replacing ``channel`` with ``channel_id`` and ``channel_name``."""
    lookup = broadcast_by_row_count(channels, channels.count())
    return df.join(lookup, F.col("channel") == F.col("channel_name"), how).drop(
        "channel"
    )


def mean_measure_aggregates() -> list[Column]:
    """Return aggregates for ``n_customers`` and the mean of each measure. Each mean ignores nulls independently."""
    return [
        F.count("*").alias("n_customers"),
        *(F.avg(name).alias(alias) for name, alias in zip(MEASURES, MEAN_COLUMNS)),
    ]


def channel_means(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the means for each known channel. Aggregating before the join avoids shuffling hot keys."""
    means = (
        with_lifetime_value(acquisitions)
        .groupBy(F.col("channel").alias("channel_name"))
        .agg(*mean_measure_aggregates())
    )
    return means.join(channels, "channel_name")


def compare_channel_lifetime_values(
    acquisitions: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compare mean lifetime value for each known channel pair, with Welch's standard error and confidence interval."""
    value = F.col("lifetime_value")
    customers = with_lifetime_value(acquisitions).filter(value.isNotNull())
    moments = F.struct(
        "channel",
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("var"),
    )
    channel_stats = customers.groupBy("channel").agg(moments.alias("a"))
    # The unpartitioned window is safe because the channel dimension bounds its row count.
    following = F.collect_list("a").over(
        Window.orderBy("channel_id").rowsBetween(1, Window.unboundedFollowing)
    )
    matched = channel_stats.join(
        channels, F.col("channel") == F.col("channel_name")
    ).withColumn("later", following)

    a, b = F.col("a"), F.col("b")
    mean_diff = a["mean"] - b["mean"]
    std_error = F.sqrt(a["var"] / a["n"] + b["var"] / b["n"])
    output_columns = {
        "channel_a": a["channel"],
        "channel_b": b["channel"],
        "n_a": a["n"],
        "n_b": b["n"],
        "mean_difference": mean_diff,
        "standard_error": std_error,
        "interval_low": mean_diff - CONFIDENCE_Z_SCORE * std_error,
        "interval_high": mean_diff + CONFIDENCE_Z_SCORE * std_error,
    }
    return (
        matched.withColumn("b", F.explode("later"))
        .select(*output_columns.values())
        .toDF(*output_columns)
    )


def rank_channels(means: DataFrame) -> DataFrame:
    """Rank channels by ascending mean cost, breaking ties by higher revenue, then higher conversion rate."""
    window = Window.orderBy(
        "mean_cost",
        F.desc("mean_revenue"),
        F.desc("mean_conversion_rate"),
        "channel_id",
    )
    sort_no = F.row_number().over(window).cast("bigint").alias("sort_no")
    return means.select(
        "channel_id", "channel_name", sort_no, "n_customers", *MEAN_COLUMNS
    )


def build_channel_panels(ranked_channels: DataFrame) -> DataFrame:
    """Unpivot ranked channels into data for four bar charts, one ``panel`` per measure."""
    panels = ranked_channels.withColumnsRenamed(dict(zip(MEAN_COLUMNS, MEASURES)))
    return panels.unpivot(
        ["channel_name", "sort_no"], list(MEASURES), "panel", "mean_value"
    ).select("panel", "channel_name", "sort_no", "mean_value")
