"""Number the records of text files in the tasks that read them, regardless of how Spark splits the files into blocks.

Each block depends on the preceding ones for its record offset and for whether it starts inside a quoted field.
A first pass therefore summarises each block of a split file for both quote states, then stitches the summaries per
file, reassembling the few records that span a block boundary. No other record is shuffled or materialised.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.functions.csv_text import QUOTED_FIELD_PATTERN
from fenceline.operators.lineage import checkpoint_and_count, with_fixed_partitions
from fenceline.session import add_package_to_worker_path

# Maximum record size when quoted fields may contain line breaks. A larger record fails the read.
MAX_RECORD_BYTES = 4 * 2**20

# Limits the broadcast of per-block start states for split files. At Spark's default block size, this is 250 TB.
MAX_BLOCKS = 2_000_000

_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!"))[^,\n]*+'
_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n".encode())

_PARSE_CASE_SCHEMA = "struct<head: binary, closes: boolean, n_records: bigint, first: binary, tail: binary>"
_BLOCK_SUMMARY_SCHEMA = f"file string, size bigint, start bigint, n_bytes bigint, usual {_PARSE_CASE_SCHEMA}, other {_PARSE_CASE_SCHEMA}"
_BLOCK_BOUNDARY_SCHEMA = (
    "file string, start bigint, inside boolean, marked boolean, bare_end boolean, "
    "record_no bigint, text binary, header binary"
)


@dataclass(frozen=True)
class RecordFormat:
    """Record parsing options. Lines end in LF or CRLF. If ``quoted``, double-quoted fields may contain line breaks.

    With ``exact_header``, each data record includes the verbatim header, with any byte-order mark (BOM).
    """

    quoted: bool = False
    skips_empty_lines: bool = True
    exact_header: bool = False


def parse_numbered_records(scan: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse ``file``, ``size``, block ``start`` and ``length``, and ``line`` into ``file``, ``record_no`` and ``text``.

    The header is record 0. A CR not followed by LF is treated as data. An unclosed quote extends its record to EOF.
    """
    add_package_to_worker_path(scan.sparkSession)
    # Spark pushes this filter down to the file listing, so the first pass never opens files too small to be split.
    may_be_split = F.col("size") > _min_block_bytes(scan.sparkSession)
    large_file_lines = with_fixed_partitions(scan.where(may_be_split))
    lines = scan.where(~may_be_split).union(large_file_lines)
    schema = StructType.fromDDL(
        "file string, record_no bigint, text binary"
        + ", header binary" * record_format.exact_header
    )

    def number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_lines in _iter_blocks(batches):
            yield from pa.table(
                _number_block_records(block, block_lines, record_format),
                to_arrow_schema(schema),
            ).to_batches(10_000)

    split_file_lines = large_file_lines.where(F.col("length") < F.col("size"))
    if split_file_lines.isEmpty():
        records = lines.mapInArrow(number_records, schema)
    else:
        boundaries, n_blocks = checkpoint_and_count(
            _resolve_block_boundaries(split_file_lines, record_format),
            F.col("text").isNull(),
        )
        if n_blocks > MAX_BLOCKS:
            raise ValueError(
                f"The files are cut into {n_blocks} blocks; raise spark.sql.files.maxPartitionBytes."
            )
        start_states = F.broadcast(
            boundaries.where(F.col("text").isNull()).drop("text")
        )
        records = lines.join(start_states, ["file", "start"], "left").mapInArrow(
            number_records, schema
        )
        records = records.union(
            boundaries.where(F.col("text").isNotNull()).select(schema.names)
        )
    return records.withColumns(
        {name: F.col(name).cast("string") for name in schema.names[2:]}
    )


def _min_block_bytes(spark: SparkSession) -> int:
    """Return the lower bound on Spark's file split size, regardless of the number of cores."""
    return min(
        spark._jconf.filesMaxPartitionBytes(), spark._jconf.filesOpenCostInBytes()
    )


def _resolve_block_boundaries(
    lines: DataFrame, record_format: RecordFormat
) -> DataFrame:
    """Return one row with the start state of each block, and one with the ``text`` of each record spanning blocks."""
    summary_schema = StructType.fromDDL(_BLOCK_SUMMARY_SCHEMA)
    boundary_schema = StructType.fromDDL(_BLOCK_BOUNDARY_SCHEMA)

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_lines in _iter_blocks(batches):
            yield pa.RecordBatch.from_pylist(
                [_summarise_block(block, block_lines, record_format)],
                to_arrow_schema(summary_schema),
            )

    def stitch_file(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_stitch_blocks(blocks.sort_by("start").to_pylist(), record_format)),
            to_arrow_schema(boundary_schema),
        )

    return (
        lines.mapInArrow(summarise_blocks, summary_schema)
        .groupBy("file")
        .applyInArrow(stitch_file, boundary_schema)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[bytes]]]:
    """Yield each block's metadata and LF-terminated lines. Relies on a task reading its blocks sequentially."""

    def iter_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in filter(len, batches):
            block_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file", "start")
                )
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(block_changed) + 1), len(batch)]
            ):
                yield batch[start : start + 1].drop_columns("line").to_pylist()[
                    0
                ], batch["line"][start:end]

    for block, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield block, [line + b"\n" for _, lines in chunks for line in lines.to_pylist()]


def _split_records(
    lines: list[bytes], record_format: RecordFormat, in_quotes: bool, has_bom: bool
) -> tuple[list[bytes], bytes]:
    """Return the records that end in a block, and the remainder. If it starts ``in_quotes``, the first is partial."""
    if has_bom and record_format.exact_header:
        lines = [codecs.BOM_UTF8 + lines[0], *lines[1:]]
    if not record_format.quoted:
        return lines, b""
    text = b"".join([b'"' * in_quotes, *lines])
    offsets = [0]
    while record_match := _RECORD_PATTERN.match(text, offsets[-1]):
        offsets.append(record_match.end())
    offsets[0] = int(in_quotes)
    return [text[start:end] for start, end in pairwise(offsets)], text[offsets[-1] :]


def _strip_line_endings(
    records: list[bytes], record_format: RecordFormat, missing_newline: bool = False
) -> list[bytes]:
    """Strip line endings. With ``missing_newline``, the last LF is not in the file, so a CR before it is data."""
    texts = [record[:-1].removesuffix(b"\r") for record in records]
    if missing_newline and records:
        texts[-1] = records[-1][:-1]
    return list(filter(None, texts)) if record_format.skips_empty_lines else texts


def _detect_bom_and_missing_newline(
    file_size: int, total_line_bytes: int
) -> tuple[bool, bool]:
    """Infer from the byte counts whether Spark stripped a BOM and whether the file lacks a trailing LF."""
    has_bom = file_size > total_line_bytes
    return has_bom, file_size < total_line_bytes + has_bom * len(codecs.BOM_UTF8)


def _check_record_sizes(records: Iterable[bytes], file: str) -> None:
    if max(map(len, records), default=0) > MAX_RECORD_BYTES:
        raise ValueError(
            f"{file} has a record of over {MAX_RECORD_BYTES} bytes, or a quote that does not close."
        )


def _summarise_block(
    block: dict, lines: list[bytes], record_format: RecordFormat
) -> dict:
    """Summarise a block for both possible start states.

    ``usual`` assumes no BOM or open quote. ``other`` assumes a BOM for the first block, and a start inside quotes
    for later blocks.
    """

    def summarise_case(in_quotes: bool, has_bom: bool) -> dict:
        records, remainder = _split_records(lines, record_format, in_quotes, has_bom)
        head, tail = (
            (b"", remainder)
            if not in_quotes
            else (records[0], remainder) if records else (remainder, b"")
        )
        texts = _strip_line_endings(records[in_quotes:], record_format)
        truncate_at = MAX_RECORD_BYTES + 1
        first_record = texts[0] if texts and record_format.exact_header else None
        return dict(
            head=head[:truncate_at],
            closes=bool(records),
            n_records=len(texts),
            first=first_record,
            tail=tail[:truncate_at],
        )

    alternate_case = summarise_case(
        in_quotes=record_format.quoted and block["start"] > 0,
        has_bom=block["start"] == 0,
    )
    return block | {
        "n_bytes": sum(map(len, lines)),
        "usual": summarise_case(False, False),
        "other": alternate_case,
    }


def _stitch_blocks(blocks: list[dict], record_format: RecordFormat) -> Iterator[dict]:
    file = blocks[0]["file"]
    file_has_bom, file_missing_newline = _detect_bom_and_missing_newline(
        blocks[0]["size"], sum(block["n_bytes"] for block in blocks)
    )
    state = {"file": file, "record_no": 0, "header": None}
    partial_record = b""

    def emit_spanning_record(record: bytes, missing_newline: bool) -> Iterator[dict]:
        (text,) = _strip_line_endings([record], record_format, missing_newline)
        yield state | {"text": text}
        state["record_no"] += 1

    for block in blocks:
        in_quotes, has_bom, missing_newline = (
            bool(partial_record),
            file_has_bom and block is blocks[0],
            file_missing_newline and block is blocks[-1],
        )
        parse_case = block["other" if in_quotes or has_bom else "usual"]
        partial_record += parse_case["head"]
        _check_record_sizes([partial_record, parse_case["tail"]], file)
        if in_quotes and parse_case["closes"]:
            yield from emit_spanning_record(
                partial_record,
                missing_newline and len(parse_case["head"]) == block["n_bytes"],
            )
            partial_record = b""
        state["header"] = state["header"] or parse_case["first"]
        yield state | {
            "start": block["start"],
            "inside": in_quotes,
            "marked": has_bom,
            "bare_end": missing_newline,
        }
        state["record_no"] += parse_case["n_records"]
        partial_record += parse_case["tail"]
    if partial_record:
        yield from emit_spanning_record(partial_record, file_missing_newline)


def _number_block_records(
    block: dict, lines: list[bytes], record_format: RecordFormat
) -> dict:
    is_whole_file = block["length"] == block["size"]
    has_bom, missing_newline = (
        _detect_bom_and_missing_newline(block["size"], sum(map(len, lines)))
        if is_whole_file
        else (block["marked"], block["bare_end"])
    )
    in_quotes, first_record_no = (
        (False, 0) if is_whole_file else (block["inside"], block["record_no"])
    )
    records, remainder = _split_records(lines, record_format, in_quotes, has_bom)
    records = records[in_quotes:] + [remainder] * bool(remainder and is_whole_file)
    if record_format.quoted:
        _check_record_sizes(records, block["file"])
    texts = _strip_line_endings(
        records, record_format, missing_newline and (is_whole_file or not remainder)
    )
    return {
        "file": pa.repeat(block["file"], len(texts)),
        "record_no": first_record_no + np.arange(len(texts)),
        "text": texts,
        "header": (texts[:1] if is_whole_file else [block["header"]]) * len(texts),
    }
