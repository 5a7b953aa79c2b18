"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = tuple("""
    row key group document text_hash kept copies size weight words spans place hash count name salt rate run
    fingerprint root part event proposed host known length.cm
    """.split())

PYTHON_OPERATOR_PATTERN = r"Python|InPandas|InArrow"


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the given schema, plus columns whose names collide with the operators' internal ones."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_columns = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct_type.names
    ]
    return spark.createDataFrame(arrow_table, struct_type).select("*", *extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id``, ``text`` and, optionally, ``source`` and ``lang``."""
    return table(spark, "doc_id bigint, text string, source string, lang string", rows)


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices("aeioulmnrst", k=6))
        )

    return " ".join(generate_word() for _ in range(n_words))


# Covers null and duplicate IDs, duplicate rows, and null, empty, whitespace-only, non-ASCII and very long texts.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "Élan ÉLAN 😀\u00a0İ \x00"),
    (-5, generate_text(5)),
    (-5, generate_text(5)),
    (-5, generate_text(6)),
    (None, generate_text(6)),
    (None, generate_text(7)),
    (-6, generate_text(8, 70_000)),
]
