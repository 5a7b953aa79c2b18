"""Word segmentation of concatenated names, such as ``cheapflights``, using a unigram language model.

Word counts stay in a DataFrame and are joined to each name's substrings, so the vocabulary can be any size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import extract_matches
from fenceline.operators.lineage import materialize
from fenceline.session import add_package_to_worker_path

# A name is a run of letters. Runs longer than a DNS label are split into several names to bound the work per name.
NAME_PATTERN = r"\p{L}{1,63}"

# Longer words are not looked up and are treated as out of vocabulary.
MAX_WORD_LETTERS = 24

# An out-of-vocabulary word gets a pseudo-count of 0.5, divided by this factor once per letter.
_UNKNOWN_LETTER_ODDS = 10


def extract_names(text: Column) -> Column:
    return extract_matches(F.lower(text), NAME_PATTERN)


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return each lowercased ``word`` in ``text`` with its ``count`` over all rows."""
    return (
        df.select(F.explode(extract_names(text)).alias("word")).groupBy("word").count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its ``words``. A name that contains no known word is not split.

    Counts are summed when ``word_counts`` has multiple rows for the same word.
    """
    add_package_to_worker_path(names.sparkSession)
    word_counts = materialize(
        word_counts.filter(F.col("count") > 0).select("word", "count")
    )
    total_count = word_counts.agg(F.sum("count")).first()[0] or 1

    @F.arrow_udf("array<string>")
    def viterbi(names: pa.Array, counts: pa.Array) -> pa.Array:
        words = [
            viterbi_segment(
                name.as_py(), _sum_word_counts(entries.as_py()), total_count
            )
            for name, entries in zip(names, counts)
        ]
        return pa.array(words, pa.list_(pa.string()))

    candidates = (
        names.select("name")
        .distinct()
        .withColumn("word", F.explode(_substrings(F.col("name"))))
    )
    matched_counts = F.collect_list(
        F.when(F.col("count").isNotNull(), F.struct("word", "count"))
    )
    lattices = (
        candidates.join(word_counts, "word", "left")
        .groupBy("name")
        .agg(matched_counts.alias("counts"))
    )
    return lattices.select("name", viterbi("name", "counts").alias("words"))


def viterbi_segment(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the most probable segmentation of ``name``, breaking ties in favour of the longer last word."""

    def neg_log_prob(word: str) -> float:
        return math.log(
            total_count / counts.get(word, 0.5 / _UNKNOWN_LETTER_ODDS ** len(word))
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + neg_log_prob(name[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _sum_word_counts(entries: list[dict]) -> Counter:
    counts = Counter()
    for entry in entries:
        counts[entry["word"]] += entry["count"]
    return counts


def _substrings(name: Column) -> Column:
    def substrings_from(start: Column) -> Column:
        lengths = F.sequence(
            F.lit(1), F.least(F.length(name) - start + 1, F.lit(MAX_WORD_LETTERS))
        )
        return F.transform(lengths, lambda length: F.substr(name, start, length))

    return F.array_distinct(
        F.flatten(F.transform(F.sequence(F.lit(1), F.length(name)), substrings_from))
    )
