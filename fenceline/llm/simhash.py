"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are scanned once. Fingerprints are deduplicated before the search, so exact duplicates never generate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.columns import null_to_empty
from fenceline.llm.components import connected_components
from fenceline.llm.hamming import FINGERPRINT_BITS, HammingIndex, find_close_pairs
from fenceline.llm.identity import (
    IDENTITY_COLUMNS,
    identity_columns,
    deduplicate_by_group,
)
from fenceline.operators.lineage import materialize
from fenceline.session import add_package_to_worker_path

# Each hash takes 64 bytes once unpacked into bits, so long texts are processed in batches to limit memory use.
_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Shingles of ``shingle_words`` words are hashed with XXH64 using ``seed``; ``index`` sets the distance threshold."""

    shingle_words: int = 3
    seed: int = 42
    index: HammingIndex = HammingIndex()

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("A shingle has at least one word.")


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Return the SimHash as a bigint: the bits set in more than half of the shingle hashes, counting duplicates.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle is treated
    as a single shingle. Null or blank text has fingerprint zero.
    """
    add_package_to_worker_path(SparkSession.active())

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), config) for text in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Returns each row's identity columns, ``fingerprint``, ``root`` (the group's representative fingerprint),
    ``component_id`` (the smallest id in the group), ``group_size`` and ``kept``. Reads ``doc_id`` and ``text`` without
    truncation. Null and blank texts have fingerprint zero and are matched like any other. A null id is kept only if
    its group has no non-null id. Duplicate rows are all counted and get the same ``kept`` value. A fingerprint bit is
    0 on a tie. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            *identity_columns(), fingerprint("text", config).alias("fingerprint")
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_close_pairs(distinct, config.index)
    ).withColumnRenamed("node", "fingerprint")

    root = F.coalesce("root", "fingerprint")
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        F.col("root").isNotNull() | (F.col("n") > 1)
    )
    duplicates = materialize(duplicates.withColumn("root", root))
    # Materialize both sides so that AQE can split partitions skewed by large groups in the joins below.
    groups = materialize(
        duplicates.groupBy("root").agg(
            F.min("doc_id").alias("least_id"), F.sum("n").alias("group_size")
        )
    )
    members = duplicates.select("fingerprint", "root").join(groups, "root")
    component_id = F.coalesce("least_id", "doc_id")
    return fingerprints.join(members, "fingerprint", "left").select(
        *IDENTITY_COLUMNS,
        "fingerprint",
        root.alias("root"),
        component_id.alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, choosing the smallest id."""
    return deduplicate_by_group(docs, find_near_duplicates(docs, config), "root")


def _compute_simhash(text: bytes, config: SimHashConfig) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(config.shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(config.seed)),
        ">u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
