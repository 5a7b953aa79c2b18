"""Turn raw documents into packed training sequences: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last preserve
the columns of ``docs``, whatever their names, and every stage returns an empty result for empty input. Texts are never
truncated. Settings come from ``fenceline.llm.recipe``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm import recipe
from fenceline.llm.exact_dedup import drop_exact_duplicates
from fenceline.llm.mixing import assign_cyclic_weights, mix_sources
from fenceline.llm.packing import pack_pieces, assemble_sequences
from fenceline.llm.quality import drop_low_quality
from fenceline.llm.simhash import drop_near_duplicates
from fenceline.llm.tables import read_table
from fenceline.llm.tokens import tokenize_documents
from fenceline.session import build_session, create_scratch_dir
from fenceline.sources import filesystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null texts count as empty and null ids rank lowest."""
    return drop_exact_duplicates(docs, recipe.EXACT_DEDUP)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null texts and texts without words form one group."""
    return drop_near_duplicates(docs, recipe.NEAR_DEDUP)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the source weights, keeping ids. Null counts as a source; texts without words are dropped."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS), recipe.MIXING
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece with its token ``ids``, checksum and position, as input for ``packing.assemble_sequences``.

    Every row is packed, so an upsampled document's pieces appear once per copy. A null text yields only the end token.
    """
    pieces = tokenize_documents(docs, recipe.get_vocabulary(), recipe.SEQUENCE_LENGTH)
    return pack_pieces(pieces, recipe.SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in shared scratch storage and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_dir = create_scratch_dir(spark)
        result.write.mode("append").parquet(stage_dir)
        if previous_dir:
            filesystem.remove_if_owned(spark, previous_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
