"""Model persistence. A bundle stores the scaler and the trees in one table row so that they always stay in sync."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.model.scaler import FeatureScale
from fenceline.sources.catalog import SCHEMAS
from fenceline.sources.table import Table

# Models are serialized to every task, so limit the nodes applied in one pass. 100 trees of depth 6 have 12,700 nodes.
MAX_NODES = 500_000


class MissingBundleError(FileNotFoundError):
    """Raised when scoring is requested before any model has been trained."""


class Node(NamedTuple):
    """A tree node. Leaves have a ``leaf_value``. Split ``k`` has children ``2k`` and ``2k + 1``; the root is node 1.

    A row goes to ``2k`` if its ``feature`` is strictly below ``threshold``, or is missing and ``missing_left`` is set.
    """

    round_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class Bundle:
    """A model with one tree per boosting round. The log-odds of label 1 are ``base_margin`` plus each tree's output.

    ``inputs`` lists all features of the model's task, if known, including those that no tree splits on.
    """

    bundle_id: int
    base_margin: float
    scaler: tuple[FeatureScale, ...]
    nodes: tuple[Node, ...]
    inputs: tuple[str, ...] = dataclasses.field(default=(), compare=False)

    @property
    def rounds(self) -> list[int]:
        return sorted({node.round_no for node in self.nodes})

    @property
    def features(self) -> list[str]:
        """The features that the trees split on."""
        return sorted({node.feature for node in self.nodes if node.leaf_value is None})

    def as_of(self, round_no: int) -> Bundle:
        """Return the model truncated after boosting round ``round_no``."""
        return dataclasses.replace(
            self, nodes=tuple(node for node in self.nodes if node.round_no <= round_no)
        )


def iter_bundles(bundles_df: DataFrame) -> Iterator[Bundle]:
    """Yield every bundle in a table, oldest first, fetching them in batches of at most ``MAX_NODES`` nodes."""
    node_counts = sorted(bundles_df.select("bundle_id", F.size("nodes")).collect())
    if not node_counts:
        raise MissingBundleError("There is no saved model; train one first.")
    for ids in _batch_by_size(node_counts):
        yield from _deserialize_bundles(
            bundles_df.where(F.col("bundle_id").between(ids[0], ids[-1]))
        )


def load_latest_bundle(bundles_df: DataFrame) -> Bundle:
    """Load the bundle with the highest id."""
    return next(iter_bundles(bundles_df.orderBy(F.desc("bundle_id")).limit(1)))


def batch_bundles(bundles: Iterable[Bundle]) -> Iterator[list[Bundle]]:
    """Group bundles into batches small enough to apply in a single pass over the data."""
    return _batch_by_size((bundle, len(bundle.nodes)) for bundle in bundles)


def save_bundle(spark: SparkSession, bundle: Bundle, location: str) -> None:
    """Replace the model at ``location`` with ``bundle``. The previous model stays available until the write succeeds."""
    _validate_node_count(len(bundle.nodes))
    schema = to_arrow_schema(
        StructType.fromDDL(f"{SCHEMAS['model_bundles']}, inputs array<string>")
    )
    Table(spark, location).replace(
        spark.createDataFrame(pa.Table.from_pylist([vars(bundle)], schema))
    )


def load_bundle(spark: SparkSession, location: str) -> Bundle:
    table = Table(spark, location)
    if not table.exists():
        raise MissingBundleError(
            f"There is no saved model at {location}; train one first."
        )
    return load_latest_bundle(table.read())


def next_bundle_id(spark: SparkSession, location: str) -> int:
    table = Table(spark, location)
    return table.read().agg(F.max("bundle_id")).first()[0] + 1 if table.exists() else 1


def _validate_node_count(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"A model of {n_nodes} nodes is too large; the most is {MAX_NODES}."
        )


def _batch_by_size[T](sized_items: Iterable[tuple[T, int]]) -> Iterator[list[T]]:
    batch, total_nodes = [], 0
    for item, n_nodes in sized_items:
        _validate_node_count(n_nodes)
        if total_nodes + n_nodes > MAX_NODES:
            yield batch
            batch, total_nodes = [], 0
        batch.append(item)
        total_nodes += n_nodes
    if batch:
        yield batch


def _deserialize_bundles(bundles_df: DataFrame) -> Iterator[Bundle]:
    for row in bundles_df.toArrow().sort_by("bundle_id").to_pylist():
        scaler = tuple(FeatureScale(**scale) for scale in row["scaler"])
        nodes = tuple(Node(**node) for node in row["nodes"])
        yield Bundle(
            row["bundle_id"],
            row["base_margin"],
            scaler,
            nodes,
            tuple(row.get("inputs") or ()),
        )
