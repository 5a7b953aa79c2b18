"""Helpers for joining results computed on narrow projections back to the full documents.

Ids may be null or duplicated, so the join key is ``doc_id`` together with a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.joins import broadcast_if_small, null_safe_join

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def identity_columns() -> list[Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS`` for a DataFrame of documents."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def wrap_with_identity(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid column name collisions, and add its identity columns."""
    return docs.select(
        F.struct("*").alias("document"), *identity_columns(), *extra_cols
    )


def deduplicate_by_group(
    docs: DataFrame,
    dedup_results: DataFrame,
    group_col: str,
    match_key: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row of ``docs`` per ``group_col`` value in ``dedup_results``.

    ``dedup_results`` must also have ``group_size`` and ``kept``. If several rows share the retained identity, a hash
    of their other columns breaks the tie. If ``match_key`` is given, rows in a group count as duplicates only when it
    returns the same value for their texts.
    """
    duplicates = dedup_results.filter(F.col("group_size") > 1).select(
        *IDENTITY_COLUMNS, F.col(group_col).alias("group"), "kept"
    )
    flagged_docs = null_safe_join(
        wrap_with_identity(docs),
        broadcast_if_small(duplicates.distinct()),
        IDENTITY_COLUMNS,
        "left",
    )
    is_kept = F.col("kept")
    if match_key:
        grouped = flagged_docs.filter(is_kept.isNotNull()).groupBy(
            "group", match_key(F.col("document.text"))
        )
    else:
        grouped = flagged_docs.filter(is_kept).groupBy("group")
    deduplicated = grouped.agg(
        F.min_by(
            "document", F.struct(~is_kept, F.xxhash64(F.to_json("document")))
        ).alias("document")
    )
    return (
        flagged_docs.filter(is_kept.isNull())
        .select("document")
        .union(deduplicated.select("document"))
        .select("document.*")
    )
