"""Predefined queries taking ``(spark, data_dir)``. Each runs one operator on a full table with ``recipe`` settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm import recipe
from fenceline.llm.exact_dedup import find_exact_duplicates
from fenceline.llm.language import fit_language_models, predict_language
from fenceline.llm.license_templates import FAMILY_NAME_TEMPLATES, TEMPLATES
from fenceline.llm.licenses import scan_licenses
from fenceline.llm.mixing import assign_cyclic_weights, plan_mix
from fenceline.llm.packing import pack_pieces
from fenceline.llm.pii import detect_pii, fit_detector
from fenceline.llm.pii_candidates import PII_KINDS
from fenceline.llm.pii_examples import generate_synthetic_examples
from fenceline.llm.quality import evaluate_text_quality
from fenceline.llm.segmentation import count_words
from fenceline.llm.simhash import find_near_duplicates
from fenceline.llm.tables import read_table
from fenceline.llm.tokens import tokenize_documents
from fenceline.llm.url_filter import (
    classify_urls,
    extract_visible_text,
    replace_addresses_with_tlds,
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URL segmentation uses word counts from the text of all pages."""
    pages_df = read_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages_df,
        count_words(
            pages_df, replace_addresses_with_tlds(extract_visible_text("html"))
        ),
        recipe.URL_POLICY,
    )
    return classified_df.withColumn("words", F.array_join("words", " "))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), recipe.NEAR_DEDUP
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group, ignoring ASCII case."""
    groups_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), recipe.EXACT_DEDUP
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest similarity. Base columns cover only the four family names."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    spans = F.col("spans")
    base_spans = F.filter(
        spans,
        lambda span: span["template"].isin(
            [TEMPLATES.index(name) for name in FAMILY_NAME_TEMPLATES]
        ),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(base_spans["first_word"]).cast("bigint").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.zeroifnull(F.array_max(spans["similarity"])).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and token id checksum for each document piece."""
    pieces_df = tokenize_documents(
        read_table(spark, data_dir, "documents"),
        recipe.get_vocabulary(),
        recipe.SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_LENGTH,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with about 20% of the documents held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = predict_language(
        spark, fit_language_models(docs_df.filter(~is_held_out)), F.col("text")
    )
    predictions_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with reweighted sources."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, recipe.SOURCE_WEIGHTS), recipe.MIXING
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures and failed rules. The base rules check length and repetition."""
    quality_df = read_table(spark, data_dir, "documents").select(
        "doc_id", evaluate_text_quality("text").alias("quality")
    )
    measure_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id",
        *(f"quality.measures.{name}" for name in measure_names),
        F.arrays_overlap(
            "quality.failed", F.lit(["too_short", "repeated_passages"])
        ).alias("base_failed"),
        "quality.kept",
        F.array_join("quality.failed", ",").alias("failed_rules"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and the digest cover only format-validated spans."""

    def format_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            entry = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
                span["start"],
                entry.alias("entry"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, with_sort_key))["entry"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["validated"])
    detected_df = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return detected_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
