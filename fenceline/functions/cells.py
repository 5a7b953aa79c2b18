"""Parse CSV cells into typed values.

Spark's casts are both too lenient (they accept ``7.5f``, ``inf`` and a bare year) and too strict (they reject
``3.0`` as an integer), so cells are validated against a regex first. Every parser returns null for a missing
or invalid cell; use ``is_missing`` to distinguish the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fenceline.functions.numeric import finite

# Placeholders that exporters write for missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL")

# Accepted formats. Leading and trailing spaces are ignored.
INTEGER_PATTERN = r"[+-]?[0-9]+(\.0+)?"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
)
MONTH_FIRST_TIMESTAMP_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
)


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A *+(?:{pattern}) *\z")


def is_missing(cell: Column) -> Column:
    return F.isnull(cell) | F.array_contains(F.lit(list(NULL_MARKERS)), cell)


def as_text(cell: Column) -> Column:
    """Return the cell without trimming or case folding, or null if it is missing."""
    return F.when(~is_missing(cell), cell)


def as_integer(cell: Column) -> Column:
    """Parse a 64-bit integer without casting through a double, which would lose precision on long ids."""
    return F.when(
        _matches_pattern(cell, INTEGER_PATTERN),
        F.substring_index(cell, ".", 1).try_cast("bigint"),
    )


def as_number(cell: Column) -> Column:
    """Parse a finite double."""
    return F.when(
        _matches_pattern(cell, NUMBER_PATTERN), finite(cell.try_cast("double"))
    )


def as_time(cell: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid date and time as ``timestamp_ntz``, so that daylight saving time cannot shift it.

    ``formats`` are Spark datetime patterns, such as ``M/d/yyyy h:mm a``, which are tried after the two default ones.
    """
    iso_text = F.when(_matches_pattern(cell, ISO_TIMESTAMP_PATTERN), cell).when(
        _matches_pattern(cell, MONTH_FIRST_TIMESTAMP_PATTERN),
        F.regexp_replace(cell, MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
    )
    return F.coalesce(
        iso_text.try_cast("timestamp_ntz"),
        *(_parse_timestamp(cell, pattern) for pattern in formats),
    )


def _parse_timestamp(cell: Column, pattern: str) -> Column:
    """Parse to ``timestamp_ntz`` via UTC, since the only parser that returns null on failure is time-zone-aware."""
    instant = F.try_to_timestamp(
        F.concat(F.trim(cell), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


CELL_PARSERS = {
    "string": as_text,
    "bigint": as_integer,
    "double": as_number,
    "timestamp_ntz": as_time,
}

# Column types from narrowest to widest; each accepts all values of the preceding types.
TYPE_WIDENING_ORDER = ("void", "bigint", "double", "string")


def infer_narrowest_type(cell: Column) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that can represent the cell."""
    return (
        F.when(is_missing(cell), 0)
        .when(~cell.contains(".") & as_integer(cell).isNotNull(), 1)
        .when(as_number(cell).isNotNull(), 2)
        .otherwise(3)
    )
