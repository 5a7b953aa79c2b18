"""Threshold-based text quality filters, compiled into a single projection of built-in functions with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import (
    WORD_PATTERN,
    bind,
    count_matches,
    extract_matches,
    null_to_empty,
)


class Threshold(NamedTuple):
    """A text fails if ``measure``, divided by the measure ``per`` if given, lies strictly outside the bounds.

    Ratios over only a few words or lines are noisy, so the rule applies only when ``per`` is at least ``applies_from``.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    applies_from: int = 1


THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=20),
    Threshold("repeated_passages", "n_repeat_words", "n_words", at_most=0.3),
    Threshold("doubled_words", "n_doubled_words", "n_words", at_most=0.4),
    Threshold("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("few_letters", "n_non_letters", "word_chars", at_most=0.5),
    Threshold("capitals", "n_capitals", "word_chars", at_most=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.02, applies_from=40),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, applies_from=4),
    Threshold(
        "cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, applies_from=4
    ),
)

# Common stop words in English, French, German and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from or have not but
    de la le et les des en un une du que qui est pour dans par au sur pas avec il ce ne se
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    de la que el en y los las se del un una por con no su para al es lo como más pero
    """.split())


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, stop words for the corpus's languages, and the n-gram size for repetition detection."""

    thresholds: Sequence[Threshold] = THRESHOLDS
    stop_words: Sequence[str] = STOP_WORDS
    window: int = 8


def evaluate_text_quality(
    text: Column | str, rules: QualityRules = QualityRules()
) -> Column:
    """Return a struct with the full text's ``measures``, the names of the ``failed`` thresholds, and a ``kept`` flag.

    The measures are ``n_words``, ``word_chars``, ``n_symbols``, ``n_non_letters``, ``n_capitals``, ``n_stop_words``,
    ``n_doubled_words`` (consecutive duplicates), ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of
    an earlier line), ``n_bullet_lines``, ``n_ellipsis_lines`` and ``n_repeat_words`` (words in a repeated n-gram).
    All are zero for null or empty text, which can therefore only fail thresholds without ``per``. Bounds are
    inclusive.
    """
    lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    parts = F.struct(
        null_to_empty(text).alias("text"),
        extract_matches(text, WORD_PATTERN).alias("words"),
        lines.alias("lines"),
    )

    def apply_thresholds(measures: Column) -> Column:
        violations = F.array(
            *(
                F.when(_violates_threshold(measures, rule), rule.name)
                for rule in rules.thresholds
            )
        )
        failed = F.array_compact(violations.cast("array<string>"))
        return F.struct(
            measures.alias("measures"),
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        )

    return bind(
        bind(
            parts,
            lambda doc: _compute_measures(
                doc["text"], doc["words"], doc["lines"], rules
            ),
        ),
        apply_thresholds,
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep the rows whose full ``text`` passes ``evaluate_text_quality``.

    Rows are evaluated independently, so duplicates get the same result. Other columns pass through regardless of
    their names or null values, and empty input returns no rows.
    """
    return docs_df.filter(evaluate_text_quality("text", rules)["kept"])


def _violates_threshold(measures: Column, rule: Threshold) -> Column:
    """Check for a threshold violation, using integer arithmetic to avoid rounding errors and division by zero."""
    denominator = measures[rule.per] if rule.per else F.lit(1)

    def compare_to(bound: float) -> Column:
        ratio = Fraction(str(bound))
        return (
            measures[rule.measure] * ratio.denominator - ratio.numerator * denominator
        )

    too_low = F.lit(False) if rule.at_least is None else compare_to(rule.at_least) < 0
    too_high = F.lit(False) if rule.at_most is None else compare_to(rule.at_most) > 0
    return (denominator >= rule.applies_from) & (too_low | too_high)


def _compute_measures(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    stop_words = sorted(
        {variant for word in rules.stop_words for variant in (word, word.capitalize())}
    )
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_non_letters": count_matches(text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        "n_repeat_words": _count_repeated_words(words, rules.window),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(r"(\.\.\.|…)\s*$")


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have none, which hashing confirms cheaply. N-gram strings are compared only if a hash is duplicated.
    """
    hashes, n_hashed_words = words, 1
    while n_hashed_words < ngram_size:
        step = min(n_hashed_words, ngram_size - n_hashed_words)
        hashes, n_hashed_words = _hash_pairs(hashes, step), n_hashed_words + step

    def count_repeats(hashes: Column) -> Column:
        def build_ngram(_: Column, start: Column) -> Column:
            ngram = F.concat_ws(" ", *(words[start + i] for i in range(ngram_size)))
            return F.struct(ngram.alias("passage"), start.alias("start"))

        repeat_starts = bind(
            F.sort_array(F.transform(hashes, build_ngram)), _find_repeat_starts
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind(repeat_starts, lambda starts: _count_covered_words(starts, ngram_size))
        )

    return bind(hashes, count_repeats)


def _hash_pairs(values: Column, step: int) -> Column:
    """Hash each pair of elements that are ``step`` positions apart."""

    def zip_and_hash(items: Column) -> Column:
        n_pairs = F.greatest(F.size(items) - step, F.lit(0))
        return F.zip_with(
            F.slice(items, 1, n_pairs),
            F.slice(items, step + 1, n_pairs),
            lambda a, b: F.xxhash64(a, b),
        )

    return bind(values, zip_and_hash)


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["passage"].isin(
            F.get(ordered, i - 1)["passage"], F.get(ordered, i + 1)["passage"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column, ngram_size: int) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(ngram_size)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
