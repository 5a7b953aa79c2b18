"""Simple pure-Python reference implementations used to verify the Spark code."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right

from fenceline.model.bundle import Bundle


def nulls_first(value: float | None) -> tuple:
    return (value is not None, value or 0)


def buckets(sorted_items: list, n_buckets: int = 4) -> list[list]:
    """Split sorted items into consecutive buckets like ``NTILE``: sizes differ by at most one, larger ones first."""
    items = iter(sorted_items)
    return [
        [next(items) for _ in sorted_items[bucket::n_buckets]]
        for bucket in range(n_buckets)
    ]


def compute_box_stats(values: list) -> tuple:
    q1, median, q3, _ = (
        bucket[-1] if bucket else None
        for bucket in buckets(sorted(values, key=nulls_first))
    )
    if q1 is None or q3 is None:
        return q1, median, q3, None, None
    iqr = float(q3) - float(q1)
    return q1, median, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr


def compute_trimming_passes(values: list) -> list[tuple]:
    passes = []
    while not passes or passes[-1][-1]:
        lower, upper = compute_box_stats(values)[3:]
        inliers = [
            value
            for value in values
            if value is None or lower is None or lower <= value <= upper
        ]
        passes.append(
            (len(passes) + 1, len(values), lower, upper, len(values) - len(inliers))
        )
        values = inliers
    return passes


def is_near_quartile(
    estimate: float, sorted_values: list, quartile: int, rank_error: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = quartile * len(sorted_values) / 4
    tolerance = rank_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def probability(bundle: Bundle, record: dict) -> float:
    values = {
        name: value
        for name, value in record.items()
        if value is not None and math.isfinite(value)
    }
    for feature, mean, std in bundle.scaler:
        if feature in values:
            values[feature] = (values[feature] - mean) / std
    nodes = {(node.round_no, node.node_no): node for node in bundle.nodes}
    margin = bundle.base_margin
    for round_no in bundle.rounds:
        node = nodes[round_no, 1]
        while node.leaf_value is None:
            goes_left = (
                values[node.feature] < node.threshold
                if node.feature in values
                else node.missing_left
            )
            node = nodes[round_no, 2 * node.node_no + (not goes_left)]
        margin += node.leaf_value
    return 1 / (1 + math.exp(-margin))


def parse_payload(payload: str | None, keys: list[str]) -> tuple:
    """Parse a JSON payload into ``(records, error_code, invalid_record_no)``, with ``None`` where not applicable."""
    if not (payload or "").strip(" \t\r\n"):
        return None, "no_body", None
    try:
        body = json.loads(payload, parse_int=float, parse_constant=int)
    except ValueError:
        return None, "bad_json", None
    if not isinstance(body, list):
        return None, "not_array", None
    if not body:
        return None, "no_records", None
    for record_no, record in enumerate(body, start=1):
        if not isinstance(record, dict):
            return None, "bad_record", record_no
    for record_no, record in enumerate(body, start=1):
        if any(not isinstance(record.get(key), float | None) for key in keys):
            return None, "bad_value", record_no
    return [tuple(record.get(key) for key in keys) for record in body], None, None
