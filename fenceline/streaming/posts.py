"""Streaming jobs for posts, post exports and counter refreshes.

None of them uses a watermark, because late-arriving rows must still be included in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.domain.posts import (
    POST_RULES,
    is_valid_refresh,
    get_latest_refreshes,
    post_metrics,
    aggregate_daily_totals,
)
from fenceline.operators.metrics import unpivot_metrics
from fenceline.operators.outliers import compute_fences, select_outliers
from fenceline.operators.sketches import QuantileSketch
from fenceline.operators.validation import is_valid, validate_records
from fenceline.sources.table import Table
from fenceline.streaming.sinks import (
    SMALL_STATE_SETTINGS,
    LARGE_STATE_SETTINGS,
    RunningStream,
    append_to_files,
    deduplicate_stream,
    upsert_into_table,
)


def ingest_exports(
    records: DataFrame, location: str, trigger_interval: str | None = None
) -> tuple[RunningStream, RunningStream]:
    """Append valid records to ``landed`` with typed columns, and invalid records to ``quarantined`` unchanged.

    Keys are not checked here. Each table has its own stream and checkpoint, so either can stop independently.
    """
    validated_df = validate_records(records, POST_RULES)
    metadata_cols = [name for name in records.columns if name not in POST_RULES.names]
    valid_df = validated_df.filter(is_valid()).select(*metadata_cols, "typed.*")
    quarantined_df = validated_df.filter(~is_valid()).drop("typed")
    return (
        append_to_files(valid_df, f"{location}/landed", trigger_interval),
        append_to_files(quarantined_df, f"{location}/quarantined", trigger_interval),
    )


def track_daily_totals(
    posts: DataFrame, location: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain running totals per publish date. The state is one row per day."""
    return upsert_into_table(
        aggregate_daily_totals(posts),
        location,
        ["publish"],
        trigger_interval,
        SMALL_STATE_SETTINGS,
    )


def track_impression_quartiles(
    posts: DataFrame,
    location: str,
    trigger_interval: str | None = None,
    rank_error: float = 0.01,
) -> RunningStream:
    """Maintain approximate quartiles of impressions per post type. The state is one mergeable sketch per type."""
    kll = QuantileSketch("bigint", rank_error)
    quartiles_by_type = (
        posts.groupBy("post_type")
        .agg(
            F.count("*").alias("n_posts"), kll.of(F.col("impressions")).alias("sketch")
        )
        .withColumns(kll.quartiles(F.col("sketch")))
        .drop("sketch")
    )
    return upsert_into_table(
        quartiles_by_type,
        location,
        ["post_type"],
        trigger_interval,
        SMALL_STATE_SETTINGS,
    )


def track_latest_counters(
    refreshes: DataFrame, location: str, trigger_interval: str | None = None
) -> RunningStream:
    """Maintain the latest valid refresh for each post, regardless of arrival order or duplicates."""
    return upsert_into_table(
        get_latest_refreshes(refreshes),
        location,
        ["post_id"],
        trigger_interval,
        LARGE_STATE_SETTINGS,
    )


def alert_on_outliers(
    refreshes: DataFrame,
    posts: DataFrame,
    location: str,
    trigger_interval: str | None = None,
) -> RunningStream:
    """Append to ``alerts`` each metric of a valid refresh that is outside the outlier fences of the stored ``posts``.

    The fences are persisted on the first run, so restarts use the same thresholds. Deduplication runs after the
    outlier filter, so the state tracks only alerts rather than every refresh.
    """
    fences_table = Table(posts.sparkSession, f"{location}/fences")
    if not fences_table.exists():
        fences_table.replace(
            compute_fences(
                unpivot_metrics(posts, post_metrics()), ["metric"], "metric_value"
            )
        )
    metric_values = unpivot_metrics(
        refreshes.filter(is_valid_refresh()), post_metrics(), ["refresh_id", "post_id"]
    )
    alerts = select_outliers(
        metric_values, fences_table.read(), ["metric"], "metric_value"
    ).select("refresh_id", "metric", "post_id", "metric_value", "side")
    return append_to_files(
        deduplicate_stream(alerts, ["refresh_id", "metric"]),
        f"{location}/alerts",
        trigger_interval,
    )
