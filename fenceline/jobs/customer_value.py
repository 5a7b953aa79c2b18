"""Customer value: load delivered customer files and compare the acquisition channels.

The job stores the ``channel``, ``customer``, ``customer_rejects`` and ``channel_report`` tables under
``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.customers import (
    CUSTOMER_RULES,
    MEAN_COLUMNS,
    MEASURES,
    build_channel_panels,
    parse_customer_records,
    default_channels,
    mean_measure_aggregates,
    rank_channels,
    join_channels,
    with_lifetime_value,
)
from fenceline.jobs.loading import append_valid_files
from fenceline.operators.validation import ValidatedBatch, validate_records
from fenceline.sources.csv_files import read_lines
from fenceline.sources.table import Table


def run_customer_value(
    spark: SparkSession,
    input_folder: str,
    location: str,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the tables from a folder of CSV files, then store and return the four-panel channel report."""
    customers = load_customers(spark, input_folder, location, channels)
    stored_channels = Table(spark, f"{location}/channel").read()
    means = (
        customers.groupBy("channel_id")
        .agg(*mean_measure_aggregates())
        .join(stored_channels, "channel_id")
    )
    return Table(spark, f"{location}/channel_report").replace(
        build_channel_panels(rank_channels(means))
    )


def load_customers(
    spark: SparkSession,
    input_folder: str,
    location: str,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the channel and customer tables from a folder of CSV files and return the stored customers.

    Customers with an unknown channel get a null ``channel_id`` rather than being rejected.
    """
    batch = ValidatedBatch.of(
        parse_customer_records(read_lines(spark, input_folder)), CUSTOMER_RULES
    )
    quarantine_customers(batch, location)
    channels = Table(spark, f"{location}/channel").replace(
        default_channels(spark) if channels is None else channels
    )
    customers = join_channels(with_lifetime_value(batch.accepted()), channels, "left")
    return Table(spark, f"{location}/customer").replace(
        customers.select(
            "customer_id",
            "channel_id",
            "cost",
            "conversion_rate",
            "revenue",
            "lifetime_value",
        )
    )


def quarantine_customers(batch: ValidatedBatch, location: str) -> DataFrame:
    """Store and return a batch's rejected raw lines with their rejection reasons."""
    rejected = batch.rejected().select("file_name", "line_no", "reason", "line_text")
    return Table(rejected.sparkSession, f"{location}/customer_rejects").replace(
        rejected
    )


def load_customer_files_strict(
    lines: DataFrame, channels: DataFrame, location: str
) -> DataFrame:
    """Load each file atomically into ``customer_files``. Files with an unknown channel are also rejected."""
    validated = join_channels(
        validate_records(parse_customer_records(lines), CUSTOMER_RULES),
        channels,
        "left",
    )
    table = Table(lines.sparkSession, f"{location}/customer_files")
    results = append_valid_files(
        validated,
        CUSTOMER_RULES,
        table,
        {"n_unknown_channel": F.col("channel_id").isNull()},
    )
    # Files with no records pass validation.
    return (
        lines.select("file_name")
        .distinct()
        .join(results, "file_name", "left")
        .fillna(0)
        .fillna(True)
    )


class ChannelSummary:
    """Per-channel means, updated incrementally without re-aggregating existing customers.

    ``channel_totals`` stores sums and counts because, unlike means, they are additive. ``added_customers`` tracks
    the customers added by deliveries, so that no customer is counted twice.
    """

    def __init__(self, acquisitions: DataFrame, location: str):
        """Open the summary at ``location``, initializing it from ``acquisitions`` if it does not exist."""
        spark = acquisitions.sparkSession
        self._acquisitions = acquisitions
        self._added = Table(spark, f"{location}/added_customers")
        self._totals = Table(spark, f"{location}/channel_totals", key=["channel"])
        self._added.ensure_columns(acquisitions.schema)
        if not self._totals.exists():
            self._totals.replace(
                self._sum_up(acquisitions).withColumn(
                    "n_added", F.lit(0).cast("bigint")
                )
            )

    def add(self, lines: DataFrame) -> None:
        """Add a delivery's valid customers to the summary, skipping ids that already exist."""
        existing_ids = self._acquisitions.select("customer_id").union(
            self._added.read().select("customer_id")
        )
        accepted = ValidatedBatch.of(
            parse_customer_records(lines), CUSTOMER_RULES
        ).accepted()
        self._added.append(
            accepted.join(existing_ids.distinct(), "customer_id", "left_anti")
        )
        self._totals.accumulate(self._added, self._sum_up)

    def read(self, channels: DataFrame) -> DataFrame:
        means = [
            F.try_divide(f"sum_{name}", f"n_{name}").alias(alias)
            for name, alias in zip(MEASURES, MEAN_COLUMNS)
        ]
        return join_channels(self._totals.read(), channels).select(
            "channel_name", "n_customers", "n_added", *means
        )

    @staticmethod
    def _sum_up(customers: DataFrame) -> DataFrame:
        return (
            with_lifetime_value(customers)
            .groupBy("channel")
            .agg(
                F.count("*").alias("n_customers"),
                F.count("*").alias("n_added"),
                *(
                    F.sum(F.col(name).cast("double")).alias(f"sum_{name}")
                    for name in MEASURES
                ),
                *(F.count(name).alias(f"n_{name}") for name in MEASURES),
            )
        )
