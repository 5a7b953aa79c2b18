"""Apply user-defined Python code to a DataFrame in record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame | Mapping]


def map_batches(
    df: DataFrame,
    func: BatchFunction | type,
    schema: StructType | str,
    constructor_args: Sequence = (),
    concurrency: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each pandas batch of ``df``. It must return a pandas DataFrame or a mapping of columns.

    If ``func`` is a class, each task creates one instance from ``constructor_args`` and reuses it for all batches,
    so expensive setup such as model initialisation is not repeated. ``concurrency`` sets the number of tasks at
    the cost of a shuffle; by default the existing partitioning is preserved.
    """
    is_class = isinstance(func, type)
    if constructor_args and not is_class:
        raise TypeError("constructor_args need a class to construct.")

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch_func = func(*constructor_args) if is_class else func
        for batch in batches:
            yield pd.DataFrame(batch_func(batch))

    return (df.repartition(concurrency) if concurrency else df).mapInPandas(
        process_partition, schema
    )
