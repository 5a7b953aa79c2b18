"""Quartiles estimated in a single pass with KLL sketches (Karnin, Lang and Liberty, 2016).

An estimate is always one of the group's values. Unlike in ``quartiles``, nulls are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fenceline.functions.numeric import tukey_fences
from fenceline.operators.metrics import Metrics, summarise_metrics, with_overall_group
from fenceline.operators.quartiles import QUARTILES

# A group's per-task sketches are first merged into this many partial sketches, so no task has to merge them all.
MERGE_PARTS = 512


@dataclass(frozen=True)
class QuantileSketch:
    """KLL sketch expressions for 'bigint' or 'double' values, with quartiles accurate to ``rank_error * n`` ranks.

    The sketch is randomised. It is sized so that ``rank_error`` is about seven standard deviations of its error.
    """

    value_type: str
    rank_error: float

    def of(self, value: Column) -> Column:
        return self._call("kll_sketch_agg", value.cast(self.value_type), self._size)

    def merged(self, sketch: Column) -> Column:
        return self._call("kll_merge_agg", sketch, self._size)

    def count(self, sketch: Column) -> Column:
        """Return the exact number of values added to the sketch."""
        return self._call("kll_sketch_get_n", sketch)

    def quartiles(self, sketch: Column) -> dict[str, Column]:
        estimates = self._call(
            "kll_sketch_get_quantile", sketch, F.lit([0.25, 0.5, 0.75])
        )
        return {name: estimates[i] for i, name in enumerate(QUARTILES)}

    @property
    def _size(self) -> Column:
        return F.lit(math.ceil(8 / self.rank_error))

    def _call(self, function_prefix: str, *args: Column) -> Column:
        return F.call_function(f"{function_prefix}_{self.value_type}", *args)


def estimate_box_stats(
    df: DataFrame,
    metrics: Metrics,
    group_col: str,
    overall: bool = False,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact ``n_values`` and approximate box plot statistics per metric and group with non-null values.

    If ``overall`` is true, the group sketches are also merged into an overall result, flagged by ``is_overall``.
    """
    is_integral = all(
        isinstance(field.dataType, IntegralType)
        for field in df.select(*metrics.values()).schema
    )
    kll = QuantileSketch("bigint" if is_integral else "double", rank_error)
    sketch = F.col("sketch")
    partial_sketches_df = summarise_metrics(
        df.withColumn("_part", F.spark_partition_id() % MERGE_PARTS),
        [group_col, "_part"],
        metrics,
        lambda value: {"sketch": kll.of(value)},
    ).filter(kll.count(sketch) > 0)
    keys = ["metric", group_col]
    if overall:
        partial_sketches_df = with_overall_group(partial_sketches_df, group_col)
        keys = ["metric", "is_overall", group_col]
    return (
        partial_sketches_df.groupBy(*keys)
        .agg(kll.merged(sketch).alias("sketch"))
        .withColumns({"n_values": kll.count(sketch), **kll.quartiles(sketch)})
        .withColumns(tukey_fences(F.col("q1"), F.col("q3")))
        .drop("sketch")
    )
