"""Readers for folders of CSV files with headers. Every ``.csv`` file is read; a folder with none raises an error."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.functions.cells import (
    CELL_PARSERS,
    TYPE_WIDENING_ORDER,
    infer_narrowest_type,
)
from fenceline.functions.csv_text import (
    CSV_SUFFIX,
    LENIENT_FIELD_PATTERN,
    map_fields_to_columns,
    has_field_count,
    split_fields,
)
from fenceline.functions.names import named
from fenceline.operators.joins import broadcast_if_small
from fenceline.operators.lineage import with_column_evaluated_once
from fenceline.operators.ranking import with_presorted_row_numbers
from fenceline.operators.validation import MALFORMED
from fenceline.sources import filesystem
from fenceline.sources.records import RecordFormat, parse_numbered_records


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` (0 for the header) and ``line_text``."""
    return _records(spark, folder, RecordFormat(skips_empty_lines=False)).toDF(
        "file_name", "line_no", "line_text"
    )


def read_lines_with_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name``, ``record_no`` (1-based), ``text`` and the file's ``header``, skipping empty lines."""
    return _records(spark, folder, RecordFormat(exact_header=True)).filter(
        F.col("record_no") > 0
    )


def read_records(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Read ``file_name``, ``record_no`` (1-based) and string fields mapped to ``names`` by position.

    Quoted fields may contain line breaks. A record with the wrong field count or invalid quoting is flagged as
    ``malformed`` and keeps its full ``raw_text`` and ``n_lines``, which show the input consumed by an unclosed quote.
    """
    text = F.col("text")
    is_malformed = F.col(MALFORMED)
    records = _records(spark, folder, RecordFormat(quoted=True)).filter(
        F.col("record_no") > 0
    )
    records = with_column_evaluated_once(
        records, MALFORMED, ~has_field_count(text, len(names), LENIENT_FIELD_PATTERN)
    )
    columns = map_fields_to_columns(F.col("fields"), names)
    return with_column_evaluated_once(
        records, "fields", split_fields(text, LENIENT_FIELD_PATTERN)
    ).select(
        "file_name",
        "record_no",
        *(column.alias(name) for name, column in columns.items()),
        MALFORMED,
        F.when(is_malformed, text).alias("raw_text"),
        F.when(is_malformed, F.regexp_count(text, F.lit("\n")) + 1).alias("n_lines"),
    )


def read_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``file_text``, one row per file, for files that each contain one request."""
    text_dfs = []
    for scan, file_name in _build_scans(spark, folder, format="binaryFile"):
        non_empty_files = scan.select(
            "_metadata.file_path", F.col("content").cast("string").alias("file_text")
        )
        # The scan skips zero-byte files, so recover them from the file listing.
        listed_files = filesystem.list_input_files(scan).select(file_name)
        scanned_files = broadcast_if_small(non_empty_files.select(file_name))
        empty_files = listed_files.join(
            scanned_files, "file_name", "left_anti"
        ).withColumn("file_text", F.lit(""))
        text_dfs += [non_empty_files.select(file_name, "file_text"), empty_files]
    return reduce(DataFrame.union, text_dfs)


def read_raw_csv(spark: SparkSession, folder: str, *metadata_fields: str) -> DataFrame:
    """Read files with a common header as string columns, along with the requested Spark file metadata fields."""
    scans = _build_scans(
        spark, folder, format="csv", header=True, enforceSchema=False, escape='"'
    )
    columns = ["*", *(f"_metadata.{name}" for name in metadata_fields)]
    return reduce(DataFrame.unionByName, (scan.select(columns) for scan, _ in scans))


def read_inferred(spark: SparkSession, path: str, row_number: str) -> DataFrame:
    """Read files with a common header, inferring for each column the narrowest type that fits all of its values.

    If the column named by ``row_number`` is missing, it is added and numbers the records in file order.
    """
    position_cols = "file_name", "file_path", "file_block_start"
    raw_df = read_raw_csv(spark, path, *position_cols)
    names = raw_df.columns[: -len(position_cols)]
    type_indices = raw_df.agg(
        *(F.zeroifnull(F.max(infer_narrowest_type(named(name)))) for name in names)
    ).first()
    typed_cols = [
        CELL_PARSERS[TYPE_WIDENING_ORDER[type_index or -1]](named(name)).alias(name)
        for name, type_index in zip(names, type_indices)
    ]
    if row_number in names:
        return raw_df.select(typed_cols)
    return with_presorted_row_numbers(
        raw_df.select(*typed_cols, *position_cols),
        [],
        F.struct(*position_cols),
        row_number,
    ).drop(*position_cols)


def _records(
    spark: SparkSession, folder: str, record_format: RecordFormat
) -> DataFrame:
    def parse_scan(scan: DataFrame, file_name: Column) -> DataFrame:
        block_cols = [
            f"_metadata.file_{name}"
            for name in ("path", "size", "block_start", "block_length")
        ]
        lines = scan.select(*block_cols, F.col("value").cast("binary")).toDF(
            "file", "size", "start", "length", "line"
        )
        records = parse_numbered_records(lines, record_format).withColumnRenamed(
            "file", "file_path"
        )
        return records.select(file_name, *records.columns[1:])

    return reduce(
        DataFrame.union,
        (
            parse_scan(*scan_and_name)
            for scan_and_name in _build_scans(
                spark, folder, format="text", lineSep="\n"
            )
        ),
    )


def _build_scans(
    spark: SparkSession, folder: str, **options: object
) -> list[tuple[DataFrame, Column]]:
    """Build scans that cover the folder, each paired with an expression deriving ``file_name`` from ``file_path``.

    Spark treats files whose names start with ``_`` or ``.`` as metadata and skips them. These files are scanned
    through a Hadoop ViewFs mount table, which exposes them under hex-encoded names without copying data.
    """
    scans = []
    root = filesystem.qualify_path(spark, folder)
    try:
        scan = spark.read.load(folder, pathGlobFilter=f"*{CSV_SUFFIX}", **options)
        if filesystem.count_input_files(scan):
            scans.append((scan, _relative_file_path(root)))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    if hidden_files := filesystem.list_hidden_files(spark, folder, CSV_SUFFIX):
        mount_table = f"hidden{uuid.uuid4().hex}"
        aliases = {
            path.removeprefix(f"{root}/").encode().hex(): uri
            for path, uri in hidden_files.items()
        }
        mount_links = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
            for alias, uri in aliases.items()
        }
        scan = spark.read.load(
            [f"viewfs://{mount_table}/{alias}" for alias in aliases],
            **options,
            **mount_links,
        )
        scans.append(
            (
                scan,
                F.unhex(F.substring_index("file_path", "/", -1))
                .cast("string")
                .alias("file_name"),
            )
        )
    if not scans:
        raise FileNotFoundError(f"There is no {CSV_SUFFIX} file in {folder}.")
    return scans


def _relative_file_path(root: str) -> Column:
    """Return ``file_path`` relative to ``root``, or the full path if ``root`` is a glob pattern or the file itself."""
    local_scheme = "^file:/+"
    prefix = re.sub(local_scheme, "/", root) + "/"
    path = F.url_decode(
        F.replace(
            F.regexp_replace("file_path", local_scheme, "/"), F.lit("+"), F.lit("%2B")
        )
    )
    return (
        F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))
        .otherwise(path)
        .alias("file_name")
    )
