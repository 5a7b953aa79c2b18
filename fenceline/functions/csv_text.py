"""Split a column of CSV text into lines and fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"

QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'

# A field is either fully quoted or has no quotes. The lenient pattern also allows quotes after the first character.
FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^",]*+)'
LENIENT_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'


def has_field_count(
    line: Column, n_fields: int, field_pattern: str = FIELD_PATTERN
) -> Column:
    """Check whether a line consists of exactly ``n_fields`` well-formed fields."""
    return line.rlike(rf"\A{field_pattern}(?:,{field_pattern}){{{n_fields - 1}}}\z")


def split_fields(line: Column, field_pattern: str = FIELD_PATTERN) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({field_pattern}),")
    )
    return F.when(line.contains('"'), matched_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def map_fields_to_columns(fields: Column, names: Sequence[str]) -> dict[str, Column]:
    return {
        name: unquote(F.get(fields, position)) for position, name in enumerate(names)
    }


def split_non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
