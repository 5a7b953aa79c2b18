"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum of itself and its neighbours in a pseudo-random order, then drops
self-loops. The graph shrinks by a constant fraction per iteration in expectation, even for path graphs, and no step
collects a whole component or neighbourhood in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenceline.operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edges to a ``root``, an arbitrary member of its component."""
    edges = materialize(edges.select("left", "right"))
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = materialize(_select_min_neighbours(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "left", labels), "right", labels
        ).filter(F.col("left") != F.col("right"))
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges = materialize(edges.select(*endpoints).distinct())

    # Compose the label mappings in reverse so that each table is joined once, to a smaller one.
    roots = label_history.pop()
    for labels in reversed(label_history):
        roots = _relabel_nodes(labels, "root", roots)
    return roots


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("name"))
        for side in ("left", "right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("root"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select(F.col("node").alias(column), F.col("root").alias("new_name")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
