"""Atomic, idempotent loading of delivered files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.constraints import TableRules
from fenceline.operators.joins import broadcast_if_small
from fenceline.operators.lineage import checkpoint
from fenceline.operators.validation import validate_files
from fenceline.sources.table import Table


def append_valid_files(
    validated: DataFrame,
    rules: TableRules,
    table: Table,
    extra_checks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Append the typed rows of every valid file that is not already in ``table``.

    Returns each file's validation result with ``n_stored``, its row count in the table after the append. The append
    is a single commit, so files are never partially loaded, and a rerun skips files that are already stored.
    """
    results = checkpoint(validate_files(validated, rules, extra_checks or {}))
    typed_rows = validated.select("file_name", "typed.*")
    table.ensure_columns(typed_rows.schema)

    def count_stored_rows() -> DataFrame:
        return table.read().groupBy("file_name").agg(F.count("*").alias("n_stored"))

    new_files = (
        results.filter("accepted")
        .select("file_name")
        .join(count_stored_rows(), "file_name", "left_anti")
    )
    table.append(
        typed_rows.join(broadcast_if_small(new_files), "file_name", "left_semi")
    )
    return results.join(count_stored_rows(), "file_name", "left").fillna(0, "n_stored")
