"""Streaming jobs that score requests and compute hourly monitoring metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.domain.specimens import FEATURES
from fenceline.model.bundle import Bundle
from fenceline.model.serving import score_requests
from fenceline.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    RunningStream,
    append_to_files,
    deduplicate_stream,
    upsert_into_table,
)


def serve(
    requests: DataFrame,
    bundle: Bundle,
    location: str,
    trigger_interval: str | None = None,
    features: Sequence[str] = FEATURES,
) -> RunningStream:
    """Append one response per ``request_id`` to the response table at ``location``.

    Deduplication runs after scoring, so the small responses are shuffled rather than the payloads.
    """
    responses = score_requests(
        requests.select("request_id", "payload"), bundle, features
    ).drop("n_positive")
    return append_to_files(
        deduplicate_stream(responses, ["request_id"]), location, trigger_interval
    )


def monitor_requests(
    requests: DataFrame,
    bundle: Bundle,
    location: str,
    trigger_interval: str | None = None,
    features: Sequence[str] = FEATURES,
) -> RunningStream:
    """Maintain hourly counts of requests, errors, records and positive labels, including late-arriving requests."""
    # date_trunc would convert through the session time zone and shift hours that fall in a daylight saving gap.
    hour_start = F.to_date("received_at").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("received_at")
    )
    responses = score_requests(
        requests.select("request_id", hour_start.alias("hour_start"), "payload"),
        bundle,
        features,
    )
    hourly_counts = (
        deduplicate_stream(responses.drop("response"), ["request_id"])
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status") == "error").alias("n_errors"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_positive").alias("n_positive"),
        )
    )
    return upsert_into_table(
        hourly_counts, location, ["hour_start"], trigger_interval, LARGE_STATE_SETTINGS
    )
