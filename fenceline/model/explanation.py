"""Per-feature score contributions based on each tree's decision path (Saabas, 2014).

A node's expected value is the mean leaf value of the rows that pass through it. Each split on a path attributes the
change in expected value to its feature. Contributions depend only on the leaf a row reaches, so one pass counts rows
per leaf and a second looks up each row's contributions. Only the counts are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.functions.names import named
from fenceline.model.bundle import Bundle
from fenceline.model.forest import Forest, as_matrix

_NodeKey = tuple[int, int]


def explain(
    df: DataFrame, bundle: Bundle, key: str, features: Sequence[str]
) -> DataFrame:
    """Return each row's ``key``, ``baseline`` (the mean margin), ``margin`` and per-feature contributions."""
    forest = Forest(bundle, features)
    feature_cols = [named(name).cast("double") for name in features]
    leaf_counts = _count_leaf_visits(df.select(feature_cols), forest)
    node_values = _expected_node_values(bundle, leaf_counts)
    baseline = bundle.base_margin + sum(
        node_values.get((round_no, 1), 0.0) for round_no in bundle.rounds
    )

    split_features = {
        (node.round_no, node.node_no): node.feature for node in bundle.nodes
    }
    contribs = np.zeros((len(forest.leaf_places), len(features)))
    for slot, leaf_key in enumerate(forest.leaf_places):
        round_no, node_no = leaf_key if leaf_key in leaf_counts else (None, 1)
        while node_no > 1:
            parent = round_no, node_no // 2
            contribs[slot, features.index(split_features[parent])] += (
                node_values[round_no, node_no] - node_values[parent]
            )
            node_no //= 2

    @F.arrow_udf("array<double>")
    def compute_contribs(*columns: pa.Array) -> pa.Array:
        summed = np.concatenate(
            [
                contribs[slots].sum(axis=1)
                for slots in forest.leaf_slots(as_matrix(columns))
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(summed) + 1) * len(features), summed.ravel()
        )

    contribs_df = df.select(
        named(key), compute_contribs(*feature_cols).alias("_credits")
    )
    contrib_cols = [F.col("_credits")[position] for position in range(len(features))]
    return contribs_df.select(
        named(key), F.lit(baseline), sum(contrib_cols, F.lit(baseline)), *contrib_cols
    ).toDF(key, "baseline", "margin", *features)


def _count_leaf_visits(features_df: DataFrame, forest: Forest) -> dict[_NodeKey, int]:
    n_slots = len(forest.leaf_places)

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(n_slots, np.int64)
        for batch in batches:
            for slots in forest.leaf_slots(as_matrix(batch.columns)):
                visits += np.bincount(slots.ravel(), minlength=n_slots)
        yield pa.record_batch({"slot": np.flatnonzero(visits), "n": visits[visits > 0]})

    features_df = features_df.toDF(
        *(f"x{position}" for position in range(len(features_df.columns)))
    )
    totals = (
        features_df.mapInArrow(count_visits, "slot bigint, n bigint")
        .groupBy("slot")
        .sum("n")
        .collect()
    )
    return {
        forest.leaf_places[slot]: n
        for slot, n in sorted(totals)
        if forest.leaf_places[slot]
    }


def _expected_node_values(
    bundle: Bundle, leaf_counts: Mapping[_NodeKey, int]
) -> dict[_NodeKey, float]:
    node_counts, value_sums = Counter(), Counter()
    for node in bundle.nodes:
        n, node_no = leaf_counts.get((node.round_no, node.node_no)), node.node_no
        while n and node_no:
            node_counts[node.round_no, node_no] += n
            value_sums[node.round_no, node_no] += n * node.leaf_value
            node_no //= 2
    return {node_key: value_sums[node_key] / n for node_key, n in node_counts.items()}
