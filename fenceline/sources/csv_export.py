"""Export a DataFrame as plain CSV files at the top level of a folder, for use by external programs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fenceline.functions.csv_text import CSV_SUFFIX
from fenceline.functions.names import named
from fenceline.operators.profiling import compute_content_hash
from fenceline.sources import filesystem
from fenceline.sources.csv_files import read_raw_csv

# A scoring client sends each file as one request.
RECORDS_PER_FILE = 20_000


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as CSV files with headers, and return the data read back from them.

    Files previously exported by this application are replaced. Other CSV files are never deleted: if the folder
    has any, the export is skipped when its contents already match ``df`` and raises ``FileExistsError`` otherwise.
    """
    spark, pattern = df.sparkSession, f"*{CSV_SUFFIX}"

    def read_export() -> DataFrame:
        return read_raw_csv(spark, folder).select(
            *(named(field.name).try_cast(field.dataType) for field in df.schema)
        )

    existing_paths = filesystem.glob_paths(spark, f"{folder}/{pattern}")
    if not all(filesystem.is_owned_path(spark, path) for path in existing_paths):
        if read_raw_csv(spark, folder).columns == df.columns and compute_content_hash(
            read_export()
        ) == compute_content_hash(df):
            return read_export()
        raise FileExistsError(
            f"{folder} holds other CSV files, which this run did not write. Name another folder."
        )

    staging_dir = f"{folder}/_draft-{uuid.uuid4().hex}"
    filesystem.register_owned_path(spark, staging_dir)
    try:
        df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            staging_dir, header=True, escape='"'
        )
        for path in existing_paths:
            filesystem.remove_if_owned(spark, path)
        for path in filesystem.glob_paths(spark, f"{staging_dir}/{pattern}"):
            filesystem.publish(spark, path, f"{folder}/{path.rpartition('/')[2]}")
    finally:
        filesystem.remove_if_owned(spark, staging_dir)
    return read_export()
