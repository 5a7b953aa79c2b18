"""Strict parsing, validation and serialization of JSON arrays of numeric records.

``from_json`` stops after the first JSON value and ignores trailing content. To detect this, a payload is
parsed as the middle element of an array, between two sentinels derived from its hash. Both sentinels end up
in the expected positions only if the payload is exactly one JSON value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def _record_type(names: Sequence[str], value_type: DataType) -> StructType:
    return StructType([StructField(name, value_type) for name in names])


def _parse_with_sentinels(
    payload: Column, sentinel: Column, item_type: DataType
) -> Column:
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = (
        StructType().add("items", ArrayType(item_type)).add("unparsed", StringType())
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def parse_payload(payload: Column, keys: Sequence[str]) -> Column:
    """Parse a payload once; pass the result to ``extract_records`` and ``get_payload_error``."""
    sentinel = F.concat(
        F.lit(f"[{{{json.dumps(keys[0])}:"), F.hash(payload).cast("string"), F.lit("}]")
    )
    return _parse_with_sentinels(
        payload, sentinel, ArrayType(_record_type(keys, DoubleType()))
    )


def extract_records(parsed: Column) -> Column:
    """Return the records of a valid payload as an array of structs of doubles."""
    return F.get(parsed["items"], 1)


def get_payload_error(payload: Column, parsed: Column, keys: Sequence[str]) -> Column:
    """Return null if the payload is a non-empty array of objects whose known keys have numeric or null values.

    Otherwise return a struct with the error ``reason`` and, for record-level errors, the 1-based ``record_no``.
    The more expensive diagnosis runs only on payloads that did not parse cleanly.
    """
    start_sentinel, records, end_sentinel = (
        F.get(parsed["items"], position) for position in range(3)
    )
    is_valid = (
        parsed["unparsed"].isNull()
        & (F.get(start_sentinel, 0)[keys[0]] == F.hash(payload))
        & (start_sentinel == end_sentinel)
        & (F.size(records) > 0)
        & F.forall(records, lambda record: record.isNotNull())
    )
    return F.when(is_valid, F.lit(None)).otherwise(
        _diagnose_payload_error(payload, keys)
    )


def _diagnose_payload_error(payload: Column, keys: Sequence[str]) -> Column:
    def build_error(reason: str, record_no: Column | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(record_no).cast("bigint").alias("record_no"),
        )

    def has_bad_value(element: Column) -> Column:
        record = F.from_json(
            element, _record_type(keys, StringType()), _STRICT_JSON_OPTIONS
        )
        # String values are already emptied; booleans, objects and arrays are detected by their first character.
        return F.to_json(record).rlike(r'":"["tf{\[]')

    sentinel = F.hash(payload).cast("string")
    items = _parse_with_sentinels(payload, sentinel, StringType())["items"]
    is_json = F.get(items, 0).eqNullSafe(sentinel) & F.get(items, 2).eqNullSafe(
        sentinel
    )

    # Values parsed as strings lose their quotes, so empty all strings except keys to distinguish "41.5" from 41.5.
    masked_payload = F.regexp_replace(
        payload,
        rf'"(?:({_STRING_CONTENT_PATTERN})(?="{_WHITESPACE_PATTERN}:)|{_STRING_CONTENT_PATTERN})"',
        '"$1"',
    )
    elements = F.from_json(
        masked_payload, ArrayType(StringType()), _STRICT_JSON_OPTIONS
    )
    is_object = F.transform(
        elements, lambda element: element.isNotNull() & element.startswith("{")
    )
    first_bad_record = F.array_position(is_object, False)
    first_bad_value = F.array_position(F.transform(elements, has_bad_value), True)
    return (
        F.when(
            payload.isNull() | payload.rlike(rf"\A{_WHITESPACE_PATTERN}\z"),
            build_error("no_body"),
        )
        .when(~is_json, build_error("bad_json"))
        .when(~payload.rlike(rf"\A{_WHITESPACE_PATTERN}\["), build_error("not_array"))
        .when(
            payload.rlike(rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]"),
            build_error("no_records"),
        )
        .when(first_bad_record > 0, build_error("bad_record", first_bad_record))
        .when(first_bad_value > 0, build_error("bad_value", first_bad_value))
    )


def to_records_json(records: Column) -> Column:
    """Serialize to JSON with one object per record: ``[{"a":1.0,"b":null},...]``."""
    return F.to_json(records, _KEEP_NULLS_OPTIONS)


def to_columnar_json(records: Column, keys: Sequence[str]) -> Column:
    """Serialize to JSON with one array per key: ``{"a":[1.0,...],"b":[null,...]}``."""
    return F.to_json(
        F.struct(*(records[key].alias(key) for key in keys)), _KEEP_NULLS_OPTIONS
    )
