"""Score a folder of unlabelled CSV files as a scoring service client would, with one request per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.domain.specimens import FEATURES
from fenceline.functions.cells import as_integer, as_number
from fenceline.functions.json_records import to_columnar_json, to_records_json
from fenceline.functions.names import named
from fenceline.model.bundle import Bundle
from fenceline.model.serving import score_requests
from fenceline.operators.headed_files import (
    select_fields_by_name,
    parse_records_per_file,
)
from fenceline.sources.csv_files import read_lines_with_header, read_texts
from fenceline.sources.table import Table


def scan_folder(
    spark: SparkSession, input_folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read all CSV files in a folder into one typed DataFrame, resolving columns from each file's own header."""
    raw_records = select_fields_by_name(
        read_lines_with_header(spark, input_folder), features
    )
    return raw_records.withColumns({name: as_number(named(name)) for name in features})


def build_file_payloads(
    files: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Encode each CSV file as both record-oriented and columnar JSON."""
    records = F.col("records")
    return parse_records_per_file(files, features).select(
        "file_name",
        F.size(records).cast("bigint").alias("n_records"),
        to_records_json(records).alias("records_json"),
        to_columnar_json(records, features).alias("columns_json"),
    )


def write_payloads(
    files: DataFrame, location: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the file payloads to a JSON Lines folder and return them, skipping files with no records."""
    payloads = build_file_payloads(files, features).filter(F.col("n_records") > 0)
    return Table(files.sparkSession, location, file_format="json").replace(payloads)


def score_folder(
    spark: SparkSession,
    input_folder: str,
    bundle: Bundle,
    location: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Store and return the scoring response for each CSV file in a folder. Files with no records get an error."""
    payloads = build_file_payloads(read_texts(spark, input_folder), features)
    responses = score_requests(
        payloads.select("file_name", F.col("records_json").alias("payload")),
        bundle,
        features,
    )
    return Table(spark, location).replace(
        responses.select("file_name", "status", "n_records", "response")
    )


def label_records(
    spark: SparkSession, input_folder: str, responses: DataFrame, key: str
) -> DataFrame:
    """Join ``score_folder`` predictions to input records by file and position; return ``key`` and ``prediction``."""
    labels = F.from_json("response", "predictions array<int>")["predictions"]
    predictions = responses.select(
        "file_name", F.posexplode(labels).alias("position", "prediction")
    )
    predictions = predictions.withColumn("record_no", F.col("position") + 1)
    records = select_fields_by_name(read_lines_with_header(spark, input_folder), [key])
    return records.join(predictions, ["file_name", "record_no"]).select(
        as_integer(named(key)).alias(key), "prediction"
    )
