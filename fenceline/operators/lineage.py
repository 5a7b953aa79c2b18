"""Helpers that avoid recomputing a DataFrame. All data persisted here survives executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fenceline.session import ensure_checkpoint_dir, create_scratch_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint and count ``rows`` in one pass. If ``condition`` is given, count only the matching rows."""
    observation = Observation()
    count = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return (
        checkpoint(rows.observe(observation, count.alias("rows"))),
        observation.get["rows"],
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This is faster than a checkpoint for large datasets because later scans benefit from column pruning.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_fixed_partitions(rows: DataFrame) -> DataFrame:
    """Plan ``rows`` without computing them, so every later action reads the same partitions.

    Otherwise Spark recomputes the file splits for each action based on the number of cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters use it.

    Predicate pushdown inlines a regular column's expression into each filter. A generator acts as an optimizer
    barrier, even when it yields a single row.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))
