"""Batch and streaming scoring of requests. Each request is a row with a JSON ``payload`` of records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.json_records import (
    parse_payload,
    extract_records,
    get_payload_error,
)
from fenceline.model.bundle import Bundle, batch_bundles
from fenceline.model.scoring import predict_record_labels
from fenceline.operators.lineage import checkpoint, with_column_evaluated_once
from fenceline.operators.metrics import aggregate_and_unpivot


def parse_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``records`` for valid payloads, and the error ``reason`` and failing ``record_no`` for invalid ones."""
    payload = F.col("payload")
    parsed = F.col("_parsed")
    requests = with_column_evaluated_once(
        requests, "_parsed", parse_payload(payload, features)
    )
    requests = with_column_evaluated_once(
        requests, "_fault", get_payload_error(payload, parsed, features)
    )
    records = F.when(F.col("_fault").isNull(), extract_records(parsed))
    return requests.select("*", records.alias("records"), "_fault.*").drop(
        "_parsed", "_fault"
    )


def explode_request_records(
    requests: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``request_id`` and explode valid requests into records with a 1-based ``record_no``."""
    return (
        parse_requests(requests, features)
        .select("request_id", *keep, "records")
        .dropDuplicates(["request_id"])
        .select(
            "request_id", *keep, F.posexplode("records").alias("position", "record")
        )
        .select(
            "request_id",
            *keep,
            (F.col("position") + 1).cast("bigint").alias("record_no"),
            "record.*",
        )
    )


def get_rejected_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return invalid requests with their original columns and error details, deduplicated by ``request_id``."""
    rejected_df = parse_requests(requests, features).filter(F.col("reason").isNotNull())
    return rejected_df.drop("records").dropDuplicates(["request_id"])


def _count_occurrences(array_col: Column, value: int = 1) -> Column:
    return (F.size(array_col) - F.size(F.array_remove(array_col, value))).cast("bigint")


def score_requests(
    requests: DataFrame, bundle: Bundle, features: Sequence[str]
) -> DataFrame:
    """Replace each payload with its ``status``, ``n_records``, ``n_positive`` and JSON ``response``.

    Requests are never exploded, so label order is preserved without a shuffle. Invalid requests get the
    status 'error' and a null response instead of failing the job.
    """
    is_valid = F.col("reason").isNull()
    labels = F.col("predictions")
    return (
        parse_requests(requests, features)
        .withColumn(
            "predictions", predict_record_labels(bundle, features, F.col("records"))
        )
        .select(
            *(name for name in requests.columns if name != "payload"),
            F.when(is_valid, "ok").otherwise("error").alias("status"),
            F.size(labels).cast("bigint").alias("n_records"),
            _count_occurrences(labels).alias("n_positive"),
            F.when(is_valid, F.to_json(F.struct(labels))).alias("response"),
        )
    )


def replay_requests(
    requests: DataFrame,
    bundles: Iterable[Bundle],
    serving_bundle: Bundle,
    features: Sequence[str],
) -> DataFrame:
    """Compare the labels predicted by each of ``bundles`` with those of ``serving_bundle``.

    Payloads are parsed once per group of bundles, and only a few counts per request are shuffled for deduplication.
    """
    group_dfs = (
        checkpoint(_replay_group(requests, group, serving_bundle, features))
        for group in batch_bundles(bundles)
    )
    return reduce(DataFrame.union, group_dfs)


def _replay_group(
    requests: DataFrame,
    bundles: list[Bundle],
    serving_bundle: Bundle,
    features: Sequence[str],
) -> DataFrame:
    bundles_by_id = {bundle.bundle_id: bundle for bundle in (*bundles, serving_bundle)}
    label_cols = {bundle_id: f"labels_{i}" for i, bundle_id in enumerate(bundles_by_id)}
    scored_df = parse_requests(requests, features).withColumns(
        {
            label_cols[bundle_id]: predict_record_labels(
                bundle, features, F.col("records")
            )
            for bundle_id, bundle in bundles_by_id.items()
        }
    )
    counts, totals = {"records": F.size(label_cols[serving_bundle.bundle_id])}, {}
    for bundle_id, label_col in (
        (bundle.bundle_id, label_cols[bundle.bundle_id]) for bundle in bundles
    ):
        label_diff = F.zip_with(
            label_col, label_cols[serving_bundle.bundle_id], lambda new, old: new - old
        )
        positive = f"{label_col}_positive"
        gained = f"{label_col}_gained"
        lost = f"{label_col}_lost"
        counts |= {
            positive: _count_occurrences(F.col(label_col)),
            gained: _count_occurrences(label_diff),
            lost: _count_occurrences(label_diff, -1),
        }
        totals[bundle_id] = {
            "n_records": F.zeroifnull(F.sum("records")),
            "n_positive": F.zeroifnull(F.sum(positive)),
            "n_gained": F.zeroifnull(F.sum(gained)),
            "n_lost": F.zeroifnull(F.sum(lost)),
            "n_requests_changed": F.count_if(F.col(gained) + F.col(lost) > 0),
        }
    request_counts_df = scored_df.select(
        "request_id", *(count.alias(name) for name, count in counts.items())
    ).distinct()
    return aggregate_and_unpivot(request_counts_df, [], totals, "bundle_id").withColumn(
        "bundle_id", F.col("bundle_id").cast("bigint")
    )
