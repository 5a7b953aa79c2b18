"""Arithmetic with defined results for nulls, zeros and non-finite numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance from the quartiles to Tukey's fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through aggregates."""
    return F.when(F.abs(number) < math.inf, number)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, or null if the divisor is zero."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def per_mille(count: Column, total: Column) -> Column:
    """Return ``1000 * count / total`` as an exact integer truncated toward zero, or null if the total is zero."""
    count = count.cast("bigint")
    max_safe_count = (2**63 - 1) // 1000
    # Decimal arithmetic is slow, so use it only for products that would overflow 64 bits.
    return F.when(
        count.between(-max_safe_count, max_safe_count),
        integer_divide(count * 1000, total),
    ).otherwise(integer_divide(count.cast("decimal(19,0)") * 1000, total))


def bucket_end(n_rows: Column, bucket: Column | int, n_buckets: int) -> Column:
    """Return the 1-based position of a bucket's last row when ``n_rows`` sorted rows are split by SQL's ``NTILE``."""
    return integer_divide(n_rows, F.lit(n_buckets)) * bucket + F.least(
        F.lit(bucket), n_rows % n_buckets
    )


def tukey_fences(
    q1: Column, q3: Column, iqr_multiplier: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return the ``lower_fence`` and ``upper_fence`` columns. They are not clamped to the data range."""
    q1, q3 = q1.cast("double"), q3.cast("double")
    margin = (q3 - q1) * iqr_multiplier
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def outlier_side(value: Column) -> Column:
    """Return 'low' or 'high' for a value strictly outside the row's fence columns, otherwise null."""
    return F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )
