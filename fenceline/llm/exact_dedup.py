"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition sorts its digests into a run. Each round shuffles and merges ``fan_in`` adjacent runs, keeping
one entry per text with the preferred id so far; a ``fan_in`` of 2 gives a binomial tree. Merged runs are partitioned
by digest across all tasks, so the root has the same parallelism as the leaves, and a merge sees at most ``fan_in``
entries per text regardless of its duplicate count. The merge shuffles only digests, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import lower_ascii, null_to_empty
from fenceline.llm.identity import (
    IDENTITY_COLUMNS,
    identity_columns,
    deduplicate_by_group,
)
from fenceline.operators.joins import broadcast_if_small, null_safe_join
from fenceline.operators.lineage import materialize

# At every level, entries with the same digest merge only if their byte length and an independent hash also match.
_PROOF = ("digest", "n_bytes", "witness")

_BEST_ID = {"smallest": F.min, "largest": F.max}


class DigestCollisionError(RuntimeError):
    """Raised when two different texts match on both hashes and on length."""


@dataclass(frozen=True)
class ExactDedupConfig:
    """Exact deduplication settings.

    Texts are duplicates if they are identical after ``normalise``, and ``keep`` selects which id to retain.
    ``compare_texts`` adds a final byte-for-byte comparison within each group, which requires a second pass.
    """

    normalise: Callable[[Column], Column] = lower_ascii
    keep: Literal["smallest", "largest"] = "smallest"
    fan_in: int = 8
    compare_texts: bool = True

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.keep not in _BEST_ID:
            raise ValueError(
                "A merge takes at least two runs and keeps the 'smallest' or the 'largest' id."
            )

    def normal(self, text: Column | str) -> Column:
        return self.normalise(null_to_empty(text))


def find_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Return each row's identity, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of its normalised text.

    Reads ``doc_id`` and the full ``text``, without truncation. Null text is treated as empty. A null id is retained
    only if its group has no non-null id. Rows with the same id and text all count towards ``group_size`` and get the
    same result. Other columns are ignored regardless of name, and empty input returns no rows. Raises
    ``DigestCollisionError`` rather than grouping different texts together.
    """
    texts = docs.select(*identity_columns(), "text")
    normalised_text = config.normal("text").alias("normal")
    digests = materialize(
        texts.select(*IDENTITY_COLUMNS, normalised_text).select(
            *IDENTITY_COLUMNS, *_proof(F.col("normal")), _run_id()
        )
    )
    duplicate_groups = materialize(
        merge_runs(digests, config).filter(F.col("group_size") > 1)
    )
    if config.compare_texts:
        duplicate_keys = broadcast_if_small(
            digests.join(duplicate_groups, list(_PROOF), "left_semi")
            .select(*IDENTITY_COLUMNS)
            .distinct()
        )
        _check_digest_collisions(
            null_safe_join(texts, duplicate_keys, IDENTITY_COLUMNS, "left_semi").select(
                normalised_text
            )
        )

    # Both sides are materialized, which lets adaptive query execution split partitions skewed by a frequent digest.
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(duplicate_groups, list(_PROOF), "left").select(
        *IDENTITY_COLUMNS,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ExactDedupConfig = ExactDedupConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, even if the retained row is itself duplicated.

    Texts are compared in the same pass that drops duplicates. A text that differs from the rest of its group is kept.
    """
    dedup_results = find_exact_duplicates(docs, replace(config, compare_texts=False))
    return deduplicate_by_group(
        docs,
        dedup_results,
        "text_sha256",
        config.normal if config.compare_texts else None,
    )


def merge_runs(digests: DataFrame, config: ExactDedupConfig) -> DataFrame:
    """Iteratively merge the numbered runs into one, returning ``keep_id`` and ``group_size`` for each text."""
    max_run_id = digests.agg(F.max("run")).first()[0] or 0
    # Wrapping the id in a struct makes Spark use sort-based aggregation instead of hash aggregation.
    id_struct = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))
    runs = digests.select(
        "run", *_PROOF, id_struct.alias("keeper"), F.lit(1).alias("group_size")
    )
    while True:
        runs = runs.groupBy(
            F.floor(F.col("run") / config.fan_in).alias("run"), *_PROOF
        ).agg(
            _BEST_ID[config.keep]("keeper").alias("keeper"),
            F.sum("group_size").alias("group_size"),
        )
        max_run_id //= config.fan_in
        if not max_run_id:
            return runs.select(
                *_PROOF, F.col("keeper.doc_id").alias("keep_id"), "group_size"
            )


def _run_id() -> Column:
    return F.spark_partition_id().alias("run")


def _proof(text: Column) -> list[Column]:
    values = F.unhex(F.sha2(text, 256)), F.octet_length(text), F.xxhash64(text)
    return [value.alias(name) for value, name in zip(values, _PROOF)]


def _check_digest_collisions(texts: DataFrame) -> None:
    """Raise if a group contains different texts, to avoid data loss. Duplicates are combined before the shuffle."""
    distinct_counts = texts.distinct().groupBy(*_proof(F.col("normal"))).count()
    if (
        collision := distinct_counts.filter(F.col("count") > 1)
        .agg(F.min(F.hex("digest")))
        .first()[0]
    ):
        raise DigestCollisionError(
            f"Different texts share the digest {collision.lower()}."
        )
