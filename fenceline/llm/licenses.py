"""Detection of licence names and notices by diagonal voting.

The word k-grams of each text are joined to the template k-grams on their hash. Each match votes for its diagonal: the
text position minus the template position. A verbatim passage puts all its votes on one diagonal, while an inserted or
deleted word shifts later votes to an adjacent one, so neighbouring diagonals are merged into a span. Spans with enough
votes are then aligned with the template word by word. Texts are scanned once, and only matches are passed downstream.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fenceline.llm.columns import nested_literal, lower_ascii, extract_matches
from fenceline.llm.license_templates import TEMPLATES, LicenseTemplate
from fenceline.operators.joins import MAX_BROADCAST_ROWS
from fenceline.operators.lineage import materialize
from fenceline.session import add_package_to_worker_path

# After ASCII lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
# List the separators individually: Java's regex engine uses a lookup table for those, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

_TEMPLATES = (
    "array<struct<template: int, label: string, min_similarity: double, min_votes: int, max_shift: int, k: int, "
    "words: array<string>>>"
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Licence scan settings. ``gram_words`` is the k-gram size in words, capped at each template's length."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    gram_words: int = 3

    def __post_init__(self) -> None:
        lengths = [len(words) for words in self.template_words()]
        if not lengths or not all(lengths) or sum(lengths) > MAX_BROADCAST_ROWS:
            raise ValueError(
                f"Every template needs a word, and all together 1 to {MAX_BROADCAST_ROWS} words."
            )

    def template_words(self) -> list[list[str]]:
        return [
            re.findall(_WORD, template.text.encode().lower().decode())
            for template in self.templates
        ]


def scan_licenses(
    docs: DataFrame, scan: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified ``spans``.

    Spans have ``first_word`` (zero-based), ``template`` (its index), ``label``, ``n_words`` and ``similarity``, and
    are sorted by those fields. Spans of different templates may overlap. Reads ``doc_id`` and the full ``text``,
    without truncation. Null or empty text has no words or spans. Each row is scanned independently, even if its id
    is null or duplicated. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    add_package_to_worker_path(docs.sparkSession)
    templates = _build_template_table(docs.sparkSession, scan)
    matches = materialize(find_kgram_matches(docs, templates, scan))
    spans = _merge_diagonals(
        _count_diagonal_votes(matches.filter(F.col("template").isNotNull()))
    )
    spans = spans.join(F.broadcast(templates.drop("words")), "template").filter(
        F.col("votes") >= F.col("min_votes")
    )
    spans = spans.withColumn(
        "n_words", F.col("last_gram") + F.col("k") - F.col("first_word")
    )
    spans = spans.withColumn("similarity", _similarity(scan.template_words()))

    span = F.struct("first_word", "template", "label", "n_words", "similarity")
    verified_spans = F.collect_list(
        F.when(F.col("similarity") >= F.col("min_similarity"), span)
    )
    spans_by_row = spans.groupBy("row").agg(F.sort_array(verified_spans).alias("spans"))
    doc_rows = (
        matches.filter("opens_text").select("row", "doc_id", "n_words").distinct()
    )
    return doc_rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def find_kgram_matches(
    docs: DataFrame, templates: DataFrame, scan: LicenseScanConfig
) -> DataFrame:
    """Return k-grams that match a template, plus each text's first k-gram (``opens_text``) so that no row is lost.

    Each match includes its words as ``context``, which is used to reconstruct the span's text. If the text then
    diverges from the template, ``context`` also includes as many following words as an accepted span could contain.
    """
    kgram_sizes = sorted(
        {min(scan.gram_words, len(words)) for words in scan.template_words()}
    )
    template_index = (
        _with_kgram_hashes(
            _explode_word_positions(
                templates.withColumn("n_grams", F.size("words") - F.col("k") + 1)
            ),
            kgram_sizes,
        )
        .filter(
            (F.col("gram_words") == F.col("k")) & (F.col("place") < F.col("n_grams"))
        )
        .select(
            "hash",
            "template",
            "n_grams",
            "max_shift",
            F.col("place").alias("template_place"),
            F.get("words", F.col("place") + F.col("k")).alias("next_word"),
            (F.size("words") - F.col("place") + F.col("max_shift")).alias("reach"),
        )
    )

    words = extract_matches(lower_ascii(F.col("text")), _WORD)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")
    )
    is_match = F.col("template").isNotNull()
    is_first_position = F.zeroifnull("place") == 0
    positions = _explode_word_positions(texts).filter(
        is_first_position | _is_candidate_position(scan, kgram_sizes[0])
    )
    is_first_kgram = is_first_position & (F.col("gram_words") == kgram_sizes[0])
    next_word_matches = F.get("words", F.col("place") + F.col("gram_words")) == F.col(
        "next_word"
    )
    context_length = F.when(next_word_matches, F.col("gram_words")).otherwise(
        F.col("reach")
    )
    context = F.when(is_match, F.slice("words", F.col("place") + 1, context_length))
    kgrams = _with_kgram_hashes(positions, kgram_sizes).join(
        F.broadcast(template_index), "hash", "left"
    )
    return kgrams.filter(is_match | is_first_kgram).select(
        "row",
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        is_first_kgram.alias("opens_text"),
        "template",
        "n_grams",
        "max_shift",
        "template_place",
        "place",
        context.alias("context"),
    )


def lcs_length(first: Sequence[str], second: Sequence[str]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Allison and Dix (1986)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    row_bits = 0
    for word in second:
        candidate_bits = row_bits | position_masks.get(word, 0)
        row_bits = candidate_bits & (
            candidate_bits ^ (candidate_bits - (row_bits << 1 | 1))
        )
    return row_bits.bit_count()


def _build_template_table(spark: SparkSession, scan: LicenseScanConfig) -> DataFrame:
    rows = []
    for template_id, (template, words) in enumerate(
        zip(scan.templates, scan.template_words())
    ):
        k = min(scan.gram_words, len(words))
        # Each word edit removes at most k votes and shifts later matches by at most one diagonal.
        max_edits = math.ceil(len(words) * (1 / template.min_similarity - 1))
        min_votes = max(1, len(words) - k + 1 - k * max_edits)
        thresholds = {"min_votes": min_votes, "max_shift": max_edits}
        rows.append(
            {
                **template._asdict(),
                **thresholds,
                "template": template_id,
                "k": k,
                "words": words,
            }
        )
    return spark.range(1).select(F.inline(nested_literal(rows, _TEMPLATES)))


def _explode_word_positions(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per position (``place``). Spark's generated code never copies the array."""
    return texts.select("*", F.posexplode_outer("words").alias("place", "word"))


def _is_candidate_position(scan: LicenseScanConfig, min_kgram_size: int) -> Column:
    """Check that the shortest k-gram at ``place`` has only template words. If not, hashing can be skipped there."""
    vocabulary = [
        F.lit(word)
        for word in sorted({word for words in scan.template_words() for word in words})
    ]
    return reduce(
        and_,
        (
            F.get("words", F.col("place") + i).isin(vocabulary)
            for i in range(min_kgram_size)
        ),
    )


def _with_kgram_hashes(positions: DataFrame, kgram_sizes: Sequence[int]) -> DataFrame:
    """Add ``gram_words`` and ``hash`` for the k-gram of each size that starts at ``place``."""

    def hash_kgram(size: int) -> Column:
        words = (F.get("words", F.col("place") + i) for i in range(size))
        return F.struct(
            F.lit(size).alias("gram_words"),
            F.xxhash64(F.lit(size), *words).alias("hash"),
        )

    return positions.select("*", F.inline(F.array(*map(hash_kgram, kgram_sizes))))


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    # All later aggregations and windows are keyed by "row", so they reuse this partitioning without another shuffle.
    diagonals = matches.repartition("row").groupBy(
        "row", "template", "n_grams", "max_shift", diagonal
    )
    return diagonals.agg(
        F.count("*").alias("votes"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_gram"),
        F.collect_list(F.struct("place", "context")).alias("hits"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Group neighbouring diagonals into bands, and within each band chain those with increasing template offsets.

    A diagonal that matches all of its template's k-grams always forms its own span. A diagonal nested within another,
    e.g. where the template repeats a phrase, joins the enclosing chain and does not affect subsequent chaining.
    """
    diagonal = F.col("diagonal")
    template_start = F.col("first_word") - diagonal
    is_partial = F.col("votes") < F.col("n_grams")
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_neighbour = diagonal - F.lag(diagonal).over(diagonal_window) <= F.col(
        "max_shift"
    )
    banded = _assign_run_ids(diagonals, "band", diagonal_window, is_neighbour)
    position_window = Window.partitionBy("row", "template", "band").orderBy(
        "first_word", F.desc("last_gram"), "diagonal"
    )
    previous_max_end = F.max("last_gram").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    banded = banded.withColumn(
        "is_inner",
        is_partial & (F.col("last_gram") <= F.coalesce(previous_max_end, F.lit(-1))),
    )
    outer_diagonal = F.when(
        ~F.col("is_inner"),
        F.struct(is_partial.alias("is_partial"), template_start.alias("start")),
    )
    previous_outer = F.last(outer_diagonal, ignorenulls=True).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_chain = (
        is_partial
        & previous_outer["is_partial"]
        & (F.col("is_inner") | (template_start > previous_outer["start"]))
    )
    chained = _assign_run_ids(banded, "chain", position_window, continues_chain)
    return chained.groupBy("row", "template", "band", "chain").agg(
        F.sum("votes").alias("votes"),
        F.min("first_word").alias("first_word"),
        F.max("last_gram").alias("last_gram"),
        F.flatten(F.collect_list("hits")).alias("hits"),
    )


def _assign_run_ids(
    df: DataFrame, name: str, window: WindowSpec, continues_run: Column
) -> DataFrame:
    return df.withColumn("opens", F.when(continues_run, 0).otherwise(1)).withColumn(
        name, F.sum("opens").over(window)
    )


def _similarity(template_words: list[list[str]]) -> Column:
    """Return the word-level LCS length of a span and its template, divided by the length of the longer one."""

    def score_span(
        template_id: int, matches: list[dict], first_word: int, n_words: int
    ) -> float:
        words_by_position = {
            match["place"] + i: word
            for match in matches
            for i, word in enumerate(match["context"])
        }
        span_words = [
            words_by_position.get(position, "")
            for position in range(first_word, first_word + n_words)
        ]
        return lcs_length(template_words[template_id], span_words) / max(
            n_words, len(template_words[template_id])
        )

    @F.arrow_udf("double")
    def similarity(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [score_span(*(value.as_py() for value in span)) for span in zip(*columns)],
            pa.float64(),
        )

    return similarity("template", "hits", "first_word", "n_words")
