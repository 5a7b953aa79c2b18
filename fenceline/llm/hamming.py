"""Hamming distance self-join of 64-bit fingerprints by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each used as the key of one hash table. Two fingerprints within a small Hamming
distance have an even smaller distance in at least one segment. Each fingerprint therefore probes a small Hamming ball
around each of its segments, and the resulting candidates are verified on the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import nested_literal
from fenceline.operators.joins import broadcast_by_row_count
from fenceline.operators.lineage import checkpoint_and_count

FINGERPRINT_BITS = 64

# A full fingerprint has 43,744 neighbours within this Hamming radius, and 679,120 within the next.
MAX_DISTANCE = 3


@dataclass(frozen=True)
class HammingIndex:
    """Index settings for matching fingerprints within ``max_distance`` bits. The other fields affect only performance.

    Segments should be about log2(number of fingerprints) bits wide. Buckets with more than ``max_bucket`` entries are
    not joined to their probes. Instead, each entry looks up all of its possible neighbours, at a fixed cost per entry.
    """

    max_distance: int = 2
    segments: int = 2
    max_bucket: int = 4096

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance <= MAX_DISTANCE
            and 1 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(
                f"The distance must be 0 to {MAX_DISTANCE} bits, and the segments 1 to {FINGERPRINT_BITS}."
            )

    def tables(self) -> list[tuple[range, int]]:
        """Return each segment's bit range and probe radius. A pair outside every radius exceeds ``max_distance``."""
        radius, remainder = divmod(self.max_distance, self.segments)
        segment_bounds = pairwise(
            FINGERPRINT_BITS * i // self.segments for i in range(self.segments + 1)
        )
        tables = [
            (range(*bounds), radius - (i > remainder))
            for i, bounds in enumerate(segment_bounds)
        ]
        return [table for table in tables if table[1] >= 0]


def find_close_pairs(
    fingerprints: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` once, as ``left`` and ``right``."""
    masks = nested_literal(
        [_bitmask(bits) for bits, _ in index.tables()], "array<bigint>"
    )
    entries = fingerprints.select(
        F.col("fingerprint").alias("right"), F.explode(masks).alias("mask")
    )
    entries = entries.withColumn("bucket", _extract_segment("right"))
    queries = fingerprints.select(F.col("fingerprint").alias("left"))
    # Force a sort-merge join: Spark's size estimate ignores the probe fan-out, so it would broadcast too many rows.
    probes = _generate_probes(queries, index).hint("merge")
    join_keys = ["mask", "bucket"]

    bucket_sizes = entries.groupBy(*join_keys).count()
    skewed_buckets, n_skewed = checkpoint_and_count(
        bucket_sizes.filter(F.col("count") > index.max_bucket).select(*join_keys)
    )
    if not n_skewed:
        return _verify_candidates(probes.join(entries, join_keys), index)
    skewed_buckets = broadcast_by_row_count(skewed_buckets, n_skewed)
    probed_pairs = _verify_candidates(
        probes.join(entries.join(skewed_buckets, join_keys, "left_anti"), join_keys),
        index,
    )
    flip_masks = nested_literal(
        list(_hamming_ball_masks(range(FINGERPRINT_BITS), index.max_distance)),
        "array<bigint>",
    )
    candidates = entries.join(skewed_buckets, join_keys, "left_semi").withColumn(
        "flip", F.explode(flip_masks)
    )
    candidates = _verify_candidates(
        candidates.withColumn("left", F.col("right").bitwiseXOR(F.col("flip"))), index
    )
    return probed_pairs.unionByName(candidates.join(queries, "left", "left_semi"))


def _generate_probes(queries: DataFrame, index: HammingIndex) -> DataFrame:
    """Generate probes for the buckets within each segment's Hamming ball.

    Buckets above the query's own are skipped, because those pairs are found from the other side.
    """
    probe_masks = [
        {"mask": _bitmask(bits), "flip": flip}
        for bits, radius in index.tables()
        for flip in _hamming_ball_masks(bits, radius)
    ]
    probes = queries.select(
        "left",
        F.inline(
            nested_literal(probe_masks, "array<struct<mask: bigint, flip: bigint>>")
        ),
    )
    probes = probes.select(
        "left",
        "mask",
        _extract_segment("left").bitwiseXOR(F.col("flip")).alias("bucket"),
    )
    return probes.filter(F.col("bucket") <= _extract_segment("left"))


def _verify_candidates(candidates: DataFrame, index: HammingIndex) -> DataFrame:
    """Keep pairs within ``max_distance``, only in canonical order and from the first matching table to deduplicate."""
    left, right = F.col("left"), F.col("right")
    diff_bits = left.bitwiseXOR(right)
    tables = [(_bitmask(bits), radius) for bits, radius in index.tables()]
    first_match_mask = F.coalesce(
        *(
            F.when(F.bit_count(diff_bits.bitwiseAND(mask)) <= radius, mask)
            for mask, radius in tables
        )
    )
    is_canonical = (_extract_segment("left") > _extract_segment("right")) | (
        (_extract_segment("left") == _extract_segment("right")) & (left > right)
    )
    is_close = F.bit_count(diff_bits) <= index.max_distance
    return candidates.filter(
        is_close & is_canonical & (first_match_mask == F.col("mask"))
    ).select("left", "right")


def _extract_segment(fingerprint_col: str) -> Column:
    return F.col(fingerprint_col).bitwiseAND(F.col("mask"))


def _hamming_ball_masks(bits: range, radius: int) -> Iterator[int]:
    return (
        _bitmask(flipped)
        for distance in range(radius + 1)
        for flipped in combinations(bits, distance)
    )


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
