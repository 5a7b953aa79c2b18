import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fenceline.functions.cells import as_integer, as_number, as_text, as_time
from fenceline.functions.numeric import finite, per_mille
from fenceline.session import temporary_settings

# Synthetic cell values, many deliberately malformed, and the expected result for each parser.
VALID_INTEGERS = {
    "3": 3,
    " +3.00 ": 3,
    "-0": 0,
    "007": 7,
    "9007199254740993.0": 2**53 + 1,
    str(-(2**63)): -(2**63),
}
INVALID_INTEGERS = [
    "12.5",
    "1,204",
    "9.1E+15",
    "3.",
    ".0",
    str(2**63),
    "\t3",
    "3\n",
    "3\u00a0",
    "٣",
    "3L",
    "-",
    " ",
    "NA",
]
VALID_NUMBERS = {"1": 1.0, " -.5 ": -0.5, "5.": 5.0, "+1.5E-2": 0.015, "1e-999": 0.0}
INVALID_NUMBERS = [
    "12,50",
    "7.5f",
    "7d",
    "inf",
    "Infinity",
    "nan",
    "1e999",
    "0x1p3",
    ".",
    "1e",
    "1\n",
    "NaN",
]
VALID_TIMESTAMPS = {
    "01/02/2023 07:05": datetime(2023, 1, 2, 7, 5),
    " 3/10/2024 2:30 ": datetime(2024, 3, 10, 2, 30),
    "2/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    "2024-03-10T02:30:59": datetime(2024, 3, 10, 2, 30, 59),
    "1582-10-10 00:00:00": datetime(1582, 10, 10),
}
INVALID_TIMESTAMPS = [
    "25/03/2024 10:15",
    "2/29/2023 10:15",
    "1/2/2024 24:00",
    "1/2/2024 7:5",
    "1/2/24 7:05",
    "1/2/2024 7:05:00",
    "2024-01-02",
    "2024-1-2 07:05:00",
    "2024-01-02 07:05:60",
    "2024-01-02 07:05:00Z",
    "0000-01-02 07:05:00",
    "now",
]
VALID_STRINGS = {text: text for text in (" ", " NA", "na", "null", " a\n")}
NULL_STRINGS = [None, "", "NA", "N/A", "NaN", "NULL"]


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize(
    ("read", "readable", "unreadable"),
    [
        (as_integer, VALID_INTEGERS, INVALID_INTEGERS),
        (as_number, VALID_NUMBERS, INVALID_NUMBERS),
        (as_time, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (as_text, VALID_STRINGS, NULL_STRINGS),
    ],
)
def test_cells_are_parsed_strictly(spark, either_mode, read, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    assert dict(df.select("cell", read(F.col("cell"))).collect()) == expected


def test_per_mille_truncates_toward_zero_without_overflow(spark, either_mode):
    cases = [
        (7, 2000, 3),
        (-7, 2000, -3),
        (7, 0, None),
        (None, 10, None),
        (3 * 10**9, 4 * 10**9, 750),
        (2**63 - 2, 2**63 - 1, 999),
        (2**62, 0, None),
    ]
    df = spark.createDataFrame(cases, "part bigint, total bigint, expected bigint")
    assert (
        df.select("part", "total", per_mille(F.col("part"), F.col("total"))).collect()
        == cases
    )


def test_non_finite_numbers_become_null(spark):
    df = spark.createDataFrame(
        [(1e308,), (math.nan,), (math.inf,), (-math.inf,), (None,)], "x double"
    )
    assert [x for (x,) in df.select(finite(F.col("x"))).collect()] == [
        1e308,
        None,
        None,
        None,
        None,
    ]
