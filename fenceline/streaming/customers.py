"""Streaming jobs for customer acquisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenceline.domain.customers import (
    mean_measure_aggregates,
    join_channels,
    with_lifetime_value,
)
from fenceline.streaming.sinks import (
    SMALL_STATE_SETTINGS,
    RunningStream,
    upsert_into_table,
)


def track_channel_means(
    acquisitions: DataFrame,
    channels: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Maintain running means for each known channel. The state is a few sums per channel."""
    customers = join_channels(with_lifetime_value(acquisitions), channels)
    means = customers.groupBy("channel_name").agg(*mean_measure_aggregates())
    return upsert_into_table(
        means, location, ["channel_name"], trigger_interval, SMALL_STATE_SETTINGS
    )
