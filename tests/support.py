"""Shared test helpers."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.sources.catalog import SCHEMAS


def get_test_data_dir(size: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_keys = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return exact_keys + [
        (True, value) if isinstance(value, float) else (False, 0) for value in row
    ]


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_results_equal(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
