"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's sample. A phrase costs the number of
bits needed to reference it in that sample, which makes samples of different lengths comparable. The language with the
lowest total cost is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.columns import extract_substrings, uniform
from fenceline.llm.suffix_automaton import PADDING, SuffixAutomaton
from fenceline.operators.lineage import checkpoint_and_count
from fenceline.session import add_package_to_worker_path

UNDETERMINED = "und"

# Block size for vectorised parsing of full texts. It does not affect the results.
BLOCK_BYTES = 512

_BITS_FOR_PHRASE_LENGTH = 8
_LETTER = r"\p{L}"

# Lowercases ASCII letters and maps all other ASCII characters to a space.
_BYTE_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings for language model training.

    Each language uses at most ``passages`` passages of ``passage_chars`` characters, sampled from all of its text.
    Together with ``max_languages`` this bounds the model size, at about 2 MB per language by default.
    """

    passages: int = 512
    passage_chars: int = 128
    max_languages: int = 256
    seed: int = 0


def fit_language_models(
    labelled_docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton per ``lang`` from ``text``, ignoring rows with no label or no letters.

    Duplicate texts and passages count once. Sampling is independent of row order and partitioning.
    """
    n_passages = F.ceil(F.length("text") / config.passage_chars).cast("int")
    texts = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    # Duplicates yield the same passages, so they must not lower the sampling rate. Only their hashes are shuffled.
    passage_counts = texts.select(
        "lang", F.xxhash64("text"), n_passages.alias("n_passages")
    ).distinct()
    # Oversample by 4x so that enough distinct passages remain even when many texts share passages.
    rates = passage_counts.groupBy("lang").agg(
        (4 * config.passages / F.sum("n_passages")).alias("rate")
    )
    rates, n_languages = checkpoint_and_count(rates)
    if n_languages > config.max_languages:
        raise ValueError(
            f"There are {n_languages} languages, but max_languages is {config.max_languages}."
        )

    def get_passage_span(index: Column) -> Column:
        start = index * config.passage_chars
        return F.struct(
            start.alias("start"), (start + config.passage_chars).alias("end")
        )

    sampled_indices = F.filter(
        F.sequence(F.lit(0), n_passages - 1),
        lambda i: uniform("salt", i) < F.col("rate"),
    )
    passages = (
        texts.join(F.broadcast(rates), "lang")
        .withColumn("salt", F.explode(F.array(F.xxhash64(F.lit(config.seed), "text"))))
        .withColumn("spans", F.transform(sampled_indices, get_passage_span))
        .filter(F.size("spans") > 0)
        .select(
            "lang",
            F.explode(extract_substrings(F.col("text"), F.col("spans"))).alias(
                "passage"
            ),
        )
    )
    sorted_by_hash = F.sort_array(
        F.collect_set(F.struct(F.xxhash64("passage"), "passage"))
    )
    samples = passages.groupBy("lang").agg(
        F.array_join(F.slice(sorted_by_hash["passage"], 1, config.passages), " ")
    )
    return {
        lang: SuffixAutomaton.of(sample.encode().translate(_BYTE_NORMALISATION_TABLE))
        for lang, sample in samples.collect()
    }


def predict_language(
    spark: SparkSession, model: Mapping[str, SuffixAutomaton], text: Column
) -> Column:
    """Return a struct of the predicted ``lang`` and a ``score`` from 0 to 1, computed per row without a shuffle.

    The score is the predicted language's probability, assuming each additional normalised phrase halves a language's
    odds. Ties go to the first label in code point order. Text that is null or has no letters returns ``und`` with
    score 0, as does all text if the model was fitted on empty input. Only ``text`` is read, without truncation, so
    identical texts get identical results regardless of the names and values of other columns.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model:
        return undetermined
    add_package_to_worker_path(spark)
    labels = sorted(model)
    broadcast_automata = spark.sparkContext.broadcast(
        [model[label] for label in labels]
    )

    @F.arrow_udf("lang string, score double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        phrase_counts = _normalised_phrase_counts(broadcast_automata.value, texts)
        scores = 1 / np.exp2(phrase_counts.min(axis=0) - phrase_counts).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(phrase_counts.argmin(axis=0)), scores],
            ["lang", "score"],
        )

    return F.when(text.rlike(_LETTER), cross_parse(text.cast("binary"))).otherwise(
        undetermined
    )


def _normalised_phrase_counts(
    automata: list[SuffixAutomaton], texts: pa.Array
) -> np.ndarray:
    """Return phrase counts of shape (languages, texts), weighted by bits per phrase relative to the maximum."""
    padded, block_offsets = bytearray(), [0]
    for text in texts:
        padded += (text.as_py() or b"").translate(_BYTE_NORMALISATION_TABLE)
        padded += bytes([PADDING]) * (BLOCK_BYTES - len(padded) % BLOCK_BYTES)
        block_offsets.append(len(padded) // BLOCK_BYTES)
    blocks = np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES)

    phrase_counts = np.diff(
        [
            np.append(0, automaton.count_phrases(blocks).cumsum())[block_offsets]
            for automaton in automata
        ]
    )
    bits_per_phrase = np.array(
        [
            math.log2(automaton.sample_length) + _BITS_FOR_PHRASE_LENGTH
            for automaton in automata
        ]
    )
    return phrase_counts * (bits_per_phrase / bits_per_phrase.max())[:, None]
