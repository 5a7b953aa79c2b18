"""A bundle's trees as lookup tables that score a whole batch of rows inside a task.

Walking trees node by node is slow in NumPy. Instead, each leaf gets one bit. The thresholds cut every feature into
ranges, and a table tells which leaves a value of each range can reach. Combining a row's entries with AND keeps
exactly one bit per tree. The idea is that of QuickScorer (Lucchese and others, 2015).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

if TYPE_CHECKING:
    from fenceline.model.bundle import Bundle

# This module travels with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row is labelled 1 if its probability is strictly above this.
THRESHOLD = 0.5

_LEAVES_PER_WORD = 64
# A table grows with the square of its words, so a large model gets several.
_WORDS_PER_TABLE = 128
# Rows times words that are looked up together, chosen so that the work stays in the processor's cache.
_LOOKUPS_PER_BATCH = 50_000


class _FeatureRange(NamedTuple):
    """The values of one feature that lead to a node: from ``low`` to below ``high``, and perhaps missing ones."""

    low: float = -math.inf
    high: float = math.inf
    missing: bool = True


# The round and number of a leaf, its value, and the way to it.
_Leaf = tuple[tuple[int, int], float, dict[str, _FeatureRange]]


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Put Arrow columns of doubles side by side, with NaN for null."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _logistic(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def _leaves_by_tree(bundle: Bundle) -> Iterator[list[_Leaf]]:
    nodes = {(node.round_no, node.node_no): node for node in bundle.nodes}
    for round_no in bundle.rounds:
        leaves, pending = [], [(1, {})]
        while pending:
            node_no, path = pending.pop()
            node = nodes[round_no, node_no]
            if node.leaf_value is not None:
                leaves.append(((round_no, node_no), node.leaf_value, path))
                continue
            low, high, missing = path.get(node.feature, _FeatureRange())
            left = _FeatureRange(
                low, min(high, node.threshold), missing and node.missing_left
            )
            right = _FeatureRange(
                max(low, node.threshold), high, missing and not node.missing_left
            )
            for child, reach in ((2 * node_no, left), (2 * node_no + 1, right)):
                if (round_no, child) in nodes:
                    pending.append((child, {**path, node.feature: reach}))
        yield leaves


class _LeafTable:
    """Finds the leaf that a row reaches in each of some words; a word is up to 64 leaves of one tree."""

    def __init__(self, words: Sequence[Sequence[_Leaf]], features: Sequence[str]):
        reaches = np.zeros(
            (len(words), _LEAVES_PER_WORD, len(features), len(_FeatureRange._fields))
        )
        for word, leaves in enumerate(words):
            reaches[word, : len(leaves)] = _FeatureRange()
            for bit, (*_, path) in enumerate(leaves):
                for feature, reach in path.items():
                    reaches[word, bit, features.index(feature)] = reach

        self._starts, self._masks = [], []
        for position in range(len(features)):
            low, high, missing = (
                reaches[:, :, position, field].ravel()
                for field in range(len(_FeatureRange._fields))
            )
            starts = np.setdiff1d(np.r_[-math.inf, low, high], math.inf)
            reachable = np.vstack(
                [missing > 0, (low <= starts[:, None]) & (starts[:, None] < high)]
            )
            self._starts.append(starts)
            self._masks.append(
                np.packbits(reachable, axis=1, bitorder="little").view("<u8")
            )

    def leaf_bits(self, scaled: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Each row's leaf in each word, or 64 where it lies in another word of the tree."""
        reached = ~np.zeros((len(scaled), self._masks[0].shape[1]), dtype=np.uint64)
        for starts, masks, column, is_known in zip(
            self._starts, self._masks, scaled.T, known.T
        ):
            # Row 0 of the masks is for missing values, and row i for the range that begins at the i-th start.
            reached &= masks.take(
                starts.searchsorted(column, side="right") * is_known, axis=0
            )
        return np.bitwise_count(reached - 1)


class Forest:
    """Scores matrices whose columns are ``features``. A value that is not finite is missing."""

    def __init__(self, bundle: Bundle, features: Sequence[str]):
        self.features = list(features)
        if lacking := sorted(set(bundle.features) - set(features)):
            raise ValueError(f"Bundle {bundle.bundle_id} needs the features {lacking}.")
        scales = {scale.feature: (scale.mean, scale.std) for scale in bundle.scaler}
        self._means, self._deviations = np.array(
            [scales.get(name, (0.0, 1.0)) for name in features]
        ).T
        self._base_margin = bundle.base_margin

        words, self._tree_ends = [], []
        for leaves in _leaves_by_tree(bundle):
            words += batched(leaves, _LEAVES_PER_WORD)
            self._tree_ends.append(len(words))
        # Every word has 65 slots. Those without a leaf have no place and the value 0.
        slots = [
            leaf
            for word in words
            for leaf in word + ((None, 0.0, {}),) * (_LEAVES_PER_WORD + 1 - len(word))
        ]
        self.leaf_places = [place for place, _, _ in slots]
        self._leaf_values = np.array([value for _, value, _ in slots])
        self._tables = [
            _LeafTable(some, self.features) for some in batched(words, _WORDS_PER_TABLE)
        ]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return np.concatenate(
            [_logistic(margins[:, -1]) for margins in self._running_margins(values)]
        )

    def probabilities_by_tree(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row after its first 1, 2, 3, ... trees."""
        return np.concatenate(
            [
                _logistic(margins[:, self._tree_ends])
                for margins in self._running_margins(values)
            ]
        )

    def leaf_slots(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for one chunk of rows after another, the index in ``leaf_places`` that they reach in each word."""
        first_slots = np.arange(0, len(self._leaf_values), _LEAVES_PER_WORD + 1)
        for chunk in np.array_split(
            values, 1 + len(values) * len(first_slots) // _LOOKUPS_PER_BATCH
        ):
            scaled, known = (chunk - self._means) / self._deviations, np.isfinite(chunk)
            no_words = np.empty((len(chunk), 0), np.uint8)
            yield first_slots + np.hstack(
                [no_words, *(table.leaf_bits(scaled, known) for table in self._tables)]
            )

    def _running_margins(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for one chunk of rows after another, their log-odds after 0, 1, 2, ... words."""
        for slots in self.leaf_slots(values):
            base = np.full((len(slots), 1), self._base_margin, dtype=float)
            yield np.hstack([base, self._leaf_values.take(slots)]).cumsum(axis=1)


class BatchScorer:
    """A callable for ``map_batches`` that replaces a batch's features by its ``probability``."""

    def __init__(self, forest: Forest):
        self._forest = forest

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        values = batch[self._forest.features].to_numpy(dtype=float)
        return batch.drop(columns=self._forest.features).assign(
            probability=self._forest.probabilities(values)
        )
