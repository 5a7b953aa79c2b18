"""Column expressions for strings and arrays. Each runs in O(n log n) time or better on n characters or elements."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster, but is equivalent only for pure ASCII input."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return F.size(extract_matches(text, pattern)).cast("bigint")


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in one call and without a Python worker."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan, e.g. running sums. ``combine`` must be associative and type-preserving.

    Each pass doubles the range that an element covers. This avoids appending, which would copy the array every time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))),
            array,
            scan_step,
        )

    return bind(values, scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each span, given as zero-based code point offsets ``start`` and ``end`` (exclusive).

    UTF-32 allows constant-time offset lookups, whereas ``substr`` on a string would rescan it for every span.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substr(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``keys``, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
