"""Pivotal dependent rounding (Deville and Tillé, 1998) as a distributed tree reduction, using built-in functions.

An item's mass is its weight times its probability. Each pivot step transfers mass between two items until one reaches
probability 0 or 1, in a random direction that preserves both expectations. The item that is still fractional is paired
with the next one. Each tree node rounds all but one of its items and passes that residual to its parent.

Heavy items are the last to reach 0 or 1, so residuals are mostly heavy. The items of one leaf are therefore deferred
to the root, where the lighter items compensate for the rounding error of the heavier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import bind, uniform
from fenceline.operators.joins import broadcast_if_small, null_safe_join
from fenceline.operators.lineage import materialize

# Number of items processed at the root before their residual is rounded.
_ITEMS_PER_STEP = 4


def pivotal_round(
    items: DataFrame,
    group_col: str,
    keys: Sequence[str],
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Sample each item with its ``probability`` and return ``group_col`` and ``keys`` for the selected items.

    In every group, the total selected ``weight`` differs from its expectation by at most half the heaviest item's
    weight, and usually by no more than a light item's. To achieve this, probabilities are adjusted for the items at
    the root only. Keys identify an item within its group and may be null. A node holds about ``fan_in`` items
    regardless of group size, and the root twice as many. The sample depends on ``seed`` but not on partitioning.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree needs at least two children.")
    weight = F.col("weight").cast("double")
    item = F.struct(
        F.struct(*keys).alias("key"),
        weight.alias("weight"),
        (weight * F.col("probability")).alias("mass"),
    )
    items = materialize(
        items.select(F.col(group_col).alias("group"), item.alias("item")).filter(
            F.col("item.mass") > 0
        )
    )
    leaf_counts = broadcast_if_small(
        items.groupBy("group").agg(F.ceil(F.count("*") / fan_in).alias("n_leaves"))
    )
    max_node_id = (leaf_counts.agg(F.max("n_leaves")).first()[0] or 1) - 1

    leaf_id = F.pmod(F.xxhash64(F.lit(seed), "item.key"), F.col("n_leaves"))
    leaves = null_safe_join(items, leaf_counts, ["group"]).select(
        "group", leaf_id.alias("node"), "item"
    )
    deferred = leaves.filter(F.col("node") == 0)
    pending = leaves.filter(F.col("node") > 0)
    selected = []

    def level_salt() -> Column:
        return F.xxhash64(F.lit(seed), F.lit(len(selected)), "group")

    while max_node_id:
        nodes = pending.groupBy("group", "node").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        level = materialize(
            nodes.select(
                "group",
                "node",
                _round_items(F.col("items"), level_salt()).alias("outcome"),
            )
        )
        selected.append(level.select("group", F.explode("outcome.full").alias("key")))
        parent_id = F.floor(F.col("node") / fan_in)
        pending = level.select(
            "group", parent_id.alias("node"), F.col("outcome.residual").alias("item")
        )
        max_node_id //= fan_in

    by_weight_desc = F.sort_array(
        F.collect_list(F.struct(-F.col("item.weight"), "item"))
    )["item"]
    roots = deferred.union(pending).groupBy("group").agg(by_weight_desc.alias("items"))
    selected.append(
        roots.select(
            "group",
            F.explode(_round_root_items(F.col("items"), level_salt())).alias("key"),
        )
    )
    return reduce(DataFrame.union, selected).select(
        F.col("group").alias(group_col), "key.*"
    )


def _round_root_items(items: Column, salt: Column) -> Column:
    """Round the items in small batches, in descending weight order, and return the selected keys.

    Each step rounds its residual to the nearer of 0 and 1. The rounding error, positive or negative, is distributed
    over the remaining items in proportion to their slack, which is zero at probability 0 or 1.
    """

    def make_state(selected_keys: Column, error: Column) -> Column:
        return F.struct(selected_keys.alias("full"), error.alias("owed"))

    def slack(item: Column) -> Column:
        return item["mass"] * (1 - item["mass"] / item["weight"])

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def adjust_mass(item: Column, rate: Column) -> Column:
        mass = F.greatest(item["mass"] + rate * slack(item), F.lit(0.0))
        return item.withField("mass", F.least(mass, item["weight"]))

    def step(acc: Column, start: Column) -> Column:
        batch = F.slice(items, start, _ITEMS_PER_STEP)
        remaining = F.slice(items, start, F.size(items))
        rate = F.zeroifnull(
            F.try_divide(acc["owed"], array_sum(F.transform(remaining, slack)))
        )

        def round_residual(adjusted: Column, outcome: Column) -> Column:
            residual = outcome["residual"]
            selected_keys = F.concat(acc["full"], outcome["full"])
            error = (
                acc["owed"]
                + array_sum(batch["mass"])
                - array_sum(adjusted["mass"])
                + residual["mass"]
            )
            should_round_up = (2 * error >= residual["weight"]) | (
                residual["mass"] >= residual["weight"]
            )
            rounded_up = make_state(
                F.array_append(selected_keys, residual["key"]),
                error - residual["weight"],
            )
            return F.when(should_round_up, rounded_up).otherwise(
                make_state(selected_keys, error)
            )

        def round_batch(adjusted: Column) -> Column:
            return bind(
                _round_items(adjusted, salt),
                lambda outcome: round_residual(adjusted, outcome),
            )

        return bind(
            bind(rate, lambda r: F.transform(batch, lambda item: adjust_mass(item, r))),
            round_batch,
        )

    starts = F.sequence(F.lit(1), F.size(items), F.lit(_ITEMS_PER_STEP))
    return F.aggregate(
        starts, make_state(F.slice(items["key"], 1, 0), F.lit(0.0)), step
    )["full"]


def _round_items(items: Column, salt: Column) -> Column:
    """Apply pivot steps to the items in order. Return the selected keys (``full``) and the ``residual`` item."""

    def make_outcome(selected_keys: Column, residual: Column) -> Column:
        return F.struct(selected_keys.alias("full"), residual.alias("residual"))

    def pivot_step(acc: Column, item: Column) -> Column:
        residual = acc["residual"]
        total_mass = residual["mass"] + item["mass"]
        max_mass = F.least(total_mass, residual["weight"])
        min_mass = F.greatest(total_mass - item["weight"], F.lit(0.0))
        residual_gains_mass = (
            uniform(salt, item["key"]) * (max_mass - min_mass)
            < residual["mass"] - min_mass
        )

        def transfer_mass(pair: Column) -> Column:
            target, source = pair[0], pair[1]
            overflow = total_mass - target["weight"]
            target_selected = make_outcome(
                F.array_append(acc["full"], target["key"]),
                source.withField("mass", overflow),
            )
            source_dropped = make_outcome(
                acc["full"], target.withField("mass", total_mass)
            )
            return F.when(overflow >= 0, target_selected).otherwise(source_dropped)

        return bind(
            F.when(residual_gains_mass, F.array(residual, item)).otherwise(
                F.array(item, residual)
            ),
            transfer_mass,
        )

    return F.aggregate(
        F.slice(items, 2, F.size(items)),
        make_outcome(F.slice(items["key"], 1, 0), items[0]),
        pivot_step,
    )
