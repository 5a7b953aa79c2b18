"""Source mixing to target weights by upsampling or downsampling whole documents. Uses only built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import WORD_PATTERN, count_matches
from fenceline.llm.identity import (
    IDENTITY_COLUMNS,
    identity_columns,
    wrap_with_identity,
)
from fenceline.llm.rounding import pivotal_round
from fenceline.operators.joins import broadcast_by_row_count, null_safe_join
from fenceline.operators.lineage import checkpoint_and_count, materialize
from fenceline.operators.ranking import with_summary_row_numbers, with_row_numbers

_DOCUMENT_KEY_COLUMNS = ("source", *IDENTITY_COLUMNS)


def word_count(text: Column) -> Column:
    return count_matches(text, WORD_PATTERN)


@dataclass(frozen=True)
class MixingConfig:
    """Source mixing settings.

    The target output is ``budget`` times the corpus, measured by ``size``, with at most ``max_copies`` of each row.
    """

    budget: float = 1.0
    max_copies: int = 3
    size: Callable[[Column], Column] = word_count
    seed: int = 0
    fan_in: int = 128


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = with_summary_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return each row's ``source``, identity, ``size``, ``source_size``, the source's ``target``, and its ``copies``.

    ``weights`` has a ``weight`` per ``source``. The budget is allocated by weight, and any amount a source cannot
    fill within ``max_copies`` is redistributed to the others. Documents in a source are equally likely to have their
    copy count rounded up, except for the few used to balance the total. A source deviates from its target by at most
    half the size of its longest document, and usually by less than the size of a short one.

    Reads ``doc_id``, ``source`` and the full ``text``, without truncation. Null sources and ids are treated as
    ordinary values. Sources without a positive weight get no copies. Null texts and texts without words have size
    zero and no copies. Rows with the same source, id and text split their copies evenly, and only the last copy is
    rounded. A residual of exactly 0.5 is rounded up. Other columns are ignored regardless of name, and empty input
    returns no rows. Results are deterministic and independent of partitioning.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    plan = _distribute_copies(
        doc_sizes.drop("size"), _plan_document_copies(doc_sizes, weights, config)
    )
    return plan.select(
        *_DOCUMENT_KEY_COLUMNS, "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count in ``plan_mix``.

    For rows with the same source, id and text, a hash of the other columns determines which get an extra copy.
    """
    copy_plan = _plan_document_copies(
        _compute_document_sizes(docs, config), weights, config
    ).filter(F.col("total") > 0)
    copy_totals = copy_plan.select(*_DOCUMENT_KEY_COLUMNS, "n_rows", "total")
    sampled_docs = _distribute_copies(
        wrap_with_identity(docs, "source"),
        copy_totals,
        F.xxhash64(F.to_json("document")),
    ).filter(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    """Add a ``target`` to each ``source`` and ``source_size``, allocating the budget by weighted water-filling."""
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources, n_sources = checkpoint_and_count(
        null_safe_join(source_sizes, weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_copies

    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (config.budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    targets = sources.select(
        "source",
        "source_size",
        F.least(weight * level, capacity.cast("double")).alias("target"),
    )
    return broadcast_by_row_count(targets, n_sources)


def _compute_document_sizes(docs: DataFrame, config: MixingConfig) -> DataFrame:
    return materialize(
        docs.select(
            "source", *identity_columns(), config.size(F.col("text")).alias("size")
        )
    )


def _plan_document_copies(
    doc_sizes: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    """Return each distinct document with its row count (``n_rows``) and the ``total`` copies across those rows."""
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        config,
    )
    distinct_docs = doc_sizes.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.max("size").alias("size"), F.count("*").alias("n_rows")
    )
    distinct_docs = null_safe_join(distinct_docs, targets, ["source"])
    expected_copies = F.col("n_rows") * F.try_divide("target", "source_size")

    fractions = distinct_docs.withColumns(
        {
            "weight": F.col("size"),
            "probability": expected_copies - F.floor(expected_copies),
        }
    )
    rounded_up = pivotal_round(
        fractions, "source", IDENTITY_COLUMNS, config.seed, config.fan_in
    ).withColumn("extra", F.lit(1))
    total_copies = F.when(
        F.col("size") > 0, F.floor(expected_copies) + F.zeroifnull("extra")
    ).otherwise(0)
    return materialize(
        null_safe_join(distinct_docs, rounded_up, _DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("total", total_copies)
        .drop("extra")
    )


def _distribute_copies(
    df: DataFrame, copy_plan: DataFrame, *order_by: Column
) -> DataFrame:
    """Split each document's ``total`` over its rows as ``copies``. The first rows by ``order_by`` get the remainder."""
    base_copies = F.expr("total div n_rows").cast("int")
    remainder = F.col("total") % F.col("n_rows")
    even_split = null_safe_join(
        df, copy_plan.filter(remainder == 0), _DOCUMENT_KEY_COLUMNS
    ).withColumn("copies", base_copies)
    n_uneven = copy_plan.filter(remainder > 0).count()
    if not n_uneven:
        return even_split
    uneven_split = null_safe_join(
        df,
        broadcast_by_row_count(copy_plan.filter(remainder > 0), n_uneven),
        _DOCUMENT_KEY_COLUMNS,
    )
    # A materialized row id breaks ties between identical rows, so range partitioning can split a large group of them.
    uneven_split = materialize(
        uneven_split.withColumn("row", F.monotonically_increasing_id())
    )
    ranked = with_row_numbers(
        uneven_split, _DOCUMENT_KEY_COLUMNS, [*order_by, "row"], "place"
    )
    copies = base_copies + (F.col("place") <= remainder).cast("int")
    return even_split.unionByName(
        ranked.withColumn("copies", copies).drop("row", "place")
    )
