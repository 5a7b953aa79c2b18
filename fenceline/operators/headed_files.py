"""Parse CSV files with headers, stored as rows of ``file_name`` and ``file_text`` or as numbered lines.

Each file has its own header, so columns may be reordered, missing or extra. Empty lines are skipped and lines
are split on every comma. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.cells import (
    TYPE_WIDENING_ORDER,
    as_number,
    infer_narrowest_type,
)
from fenceline.functions.csv_text import CSV_SUFFIX, split_non_empty_lines
from fenceline.operators.lineage import with_column_evaluated_once


def _split_header_and_lines(files_df: DataFrame) -> DataFrame:
    csv_files_df = files_df.filter(F.col("file_name").endswith(CSV_SUFFIX))
    return with_column_evaluated_once(
        csv_files_df, "lines", split_non_empty_lines(F.col("file_text"))
    ).select(
        "file_name",
        F.split(F.get("lines", 0), ",").alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
    )


def _with_column_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``positions`` struct with each column's first 0-based index in the header, or -1 if absent."""
    positions = [
        (F.array_position("header", name) - 1).cast("int").alias(name)
        for name in columns
    ]
    return with_column_evaluated_once(df, "positions", F.struct(*positions))


def _parse_numeric_columns(cells: Column, columns: Sequence[str]) -> list[Column]:
    return [
        as_number(F.get(cells, F.col("positions")[name])).alias(name)
        for name in columns
    ]


def select_fields_by_name(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_name``, ``record_no`` and the requested string fields of ``text``, looked up by ``header``."""
    indexed_df = _with_column_positions(
        lines_df.withColumn("header", F.split("header", ",")), columns
    )
    cells = [F.get("cells", F.col("positions")[name]).alias(name) for name in columns]
    return with_column_evaluated_once(indexed_df, "cells", F.split("text", ",")).select(
        "file_name", "record_no", *cells
    )


def parse_records_per_file(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file, including empty files, with ``records`` as an array of structs in file order."""
    rows = F.transform("lines", lambda line: F.split(line, ","))
    records = F.transform(
        rows, lambda cells: F.struct(*_parse_numeric_columns(cells, columns))
    )
    indexed_df = _with_column_positions(_split_header_and_lines(files_df), columns)
    return with_column_evaluated_once(indexed_df, "records", records).select(
        "file_name", "records"
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    split_df = with_column_evaluated_once(
        _split_header_and_lines(files_df),
        "rows",
        F.transform("lines", lambda line: F.split(line, ",")),
    )

    def profile_column(name: Column, position: Column) -> Column:
        types = F.transform(
            "rows", lambda cells: infer_narrowest_type(F.get(cells, position))
        )
        return F.struct(
            name.alias("name"),
            F.array_remove(types, TYPE_WIDENING_ORDER.index("void")).alias("present"),
        )

    n_present = F.size("column.present").cast("bigint")
    return split_df.select(
        "file_name",
        F.size("rows").alias("n_records"),
        F.posexplode(F.transform("header", profile_column)).alias("position", "column"),
    ).select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.col("column.name").alias("column_name"),
        F.lit(list(TYPE_WIDENING_ORDER))[
            F.zeroifnull(F.array_max("column.present"))
        ].alias("inferred_type"),
        n_present.alias("n_present"),
        (F.col("n_records") - n_present).alias("n_missing"),
    )
