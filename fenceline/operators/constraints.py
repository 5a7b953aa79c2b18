"""Table constraint checks implemented as queries, since Parquet does not enforce constraints.

Every ``check_*`` function returns rows of ``(rule, column_name, violations)``, including rules with no violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.cells import CELL_PARSERS, as_time, is_missing


class ConstraintError(ValueError):
    """Raised when a constraint violation causes the entire input to be rejected."""


@dataclass(frozen=True)
class ColumnRule:
    """Constraints for one column. Methods operate on the raw string column of the same name."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    time_formats: Sequence[str] = ()

    def read(self) -> Column:
        cell = F.col(self.name)
        return (
            as_time(cell, self.time_formats)
            if self.type == "timestamp_ntz"
            else CELL_PARSERS[self.type](cell)
        )

    def is_missing(self) -> Column:
        return is_missing(F.col(self.name))

    def is_too_long(self) -> Column:
        return (F.length(self.name) > self.max_length) & ~self.is_missing()


@dataclass(frozen=True)
class TableRules:
    """A table's column rules in file order, primary key and minimum record count per load."""

    columns: Sequence[ColumnRule]
    key: str
    min_records: int = 0

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_column(self) -> ColumnRule:
        return self.columns[self.names.index(self.key)]

    def with_time_formats(self, formats: Sequence[str]) -> TableRules:
        """Return a copy of the rules that also accepts timestamps in the given Spark datetime patterns."""
        return replace(
            self,
            columns=[replace(column, time_formats=formats) for column in self.columns],
        )


def _violation_struct(rule: str, column: str, violations: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        violations.alias("violations"),
    )


def _aggregate_violations(df: DataFrame, *violation_structs: Column) -> DataFrame:
    return df.agg(F.array(*violation_structs).alias("reports")).select(
        F.inline("reports")
    )


def check_rows(
    df: DataFrame, violation_conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count the rows matching each violation condition in one scan. Conditions are keyed by ``(rule, column)``."""
    return _aggregate_violations(
        df,
        *(
            _violation_struct(*rule_key, F.count_if(condition))
            for rule_key, condition in violation_conditions.items()
        ),
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return check_rows(
        df, {("not_null", name): F.col(name).isNull() for name in columns}
    )


def check_cells(df: DataFrame, rules: TableRules) -> DataFrame:
    """Check raw string columns against not-null, type and length constraints."""
    violation_conditions = {}
    for column in rules.columns:
        if column.required:
            violation_conditions["not_null", column.name] = column.is_missing()
        if column.type != "string":
            violation_conditions["type", column.name] = (
                column.read().isNull() & ~column.is_missing()
            )
        if column.max_length is not None:
            violation_conditions["length", column.name] = column.is_too_long()
    return check_rows(df, violation_conditions)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Count the distinct non-null keys that occur more than once."""
    counts_df = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return _aggregate_violations(
        counts_df, _violation_struct("primary_key", key, F.count_if(F.col("count") > 1))
    )


def check_foreign_key(
    df: DataFrame, column: str, dimension_df: DataFrame, dimension_key: str
) -> DataFrame:
    """Count the rows whose non-null ``column`` has no match in the dimension table."""
    orphans_df = find_orphan_keys(
        df.filter(F.col(column).isNotNull()), column, dimension_df, dimension_key
    )
    return _aggregate_violations(
        orphans_df,
        _violation_struct("foreign_key", column, F.zeroifnull(F.sum("n_rows"))),
    )


def check_min_rows(df: DataFrame, source_col: str, min_rows: int) -> DataFrame:
    """Count the values of ``source_col`` that have fewer than ``min_rows`` rows."""
    counts_df = df.groupBy(source_col).count()
    return _aggregate_violations(
        counts_df,
        _violation_struct(
            "min_rows", source_col, F.count_if(F.col("count") < min_rows)
        ),
    )


def find_orphan_keys(
    df: DataFrame,
    column: str,
    dimension_df: DataFrame,
    dimension_key: str,
    *aggregates: Column,
) -> DataFrame:
    """Return ``n_rows`` and ``aggregates`` for each ``column`` value not in the dimension table, including null."""
    totals_df = df.groupBy(column).agg(F.count("*").alias("n_rows"), *aggregates)
    return totals_df.join(
        dimension_df.select(F.col(dimension_key).alias(column)), column, "left_anti"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key with its total (``n_rows``) and distinct (``n_versions``) row counts."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )
