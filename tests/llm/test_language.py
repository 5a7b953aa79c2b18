"""Tests for language identification. The example sentences are synthetic."""

import zlib
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fenceline.llm import queries
from fenceline.llm.language import SamplingConfig, fit_language_models, predict_language
from fenceline.llm.suffix_automaton import PADDING, SuffixAutomaton
from fenceline.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import get_test_data_dir, sorted_rows


def predictions(docs_df, models):
    predictions_df = docs_df.select(
        "doc_id",
        predict_language(docs_df.sparkSession, models, F.col("text")).alias(
            "prediction"
        ),
    )
    return sorted_rows(predictions_df.select("doc_id", "prediction.*"))


def phrase_counts(sample, texts, block_size):
    padded = [
        text.encode().ljust(
            (len(text) // block_size + 1) * block_size, bytes([PADDING])
        )
        for text in texts
    ]
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, block_size)
    counts = iter(SuffixAutomaton.of(sample.encode()).count_phrases(blocks))
    return [sum(islice(counts, len(text) // block_size)) for text in padded]


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=40)),
    st.integers(1, 48),
)
def test_automaton_phrase_counts_match_brute_force_for_any_block_size(
    sample, texts, block_size
):
    assert phrase_counts(sample, texts, block_size) == [
        brute_force.count_cross_parse_phrases(sample, text) for text in texts
    ]


def test_phrase_count_is_exact_for_periodic_text_whose_parses_never_converge():
    assert phrase_counts("aaaaaaa", ["a" * 700_001, "aa"], 512) == [100_001, 1]


def test_predicts_language_of_held_out_documents(spark):
    predictions_df = queries.predicted_languages(spark, get_test_data_dir("sf0.01"))
    rows = predictions_df.join(
        read_table(spark, get_test_data_dir("sf0.01"), "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(30)
    }
    rows = [
        (doc_id, generate_text(doc_id), None, "unseen" if is_held_out else "seen")
        for doc_id, is_held_out in held_out.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred
        for row in queries.predicted_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_handles_edge_case_rows_non_latin_scripts_and_ties(spark):
    greek = "το σπίτι είναι μεγάλο και ο κήπος είναι μικρός "
    train_rows = [
        (1, generate_text(1, 900), None, "en"),
        (2, greek, None, "el"),
        (2, greek, None, "grc"),
        (3, "ab", None, "x"),
    ]
    models = fit_language_models(
        documents(
            spark,
            [*train_rows, (4, None, None, "de"), (5, "12", None, "fr"), (6, "abc")],
        )
    )
    assert set(models) == {"en", "el", "grc", "x"}

    greek_prefixed_text = greek * 20 + generate_text(9, 2000)
    actual = predictions(
        documents(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (1, "12 ?"),
                (2, greek * 3),
                (3, greek_prefixed_text),
            ],
        ),
        models,
    )
    assert [row[1] for row in actual if row[0] in (None, -6, -5, 3)] == ["en"] * 7
    assert [row[1:] for row in actual if row[0] in (-3, -2, -1, 1)] == [
        ("und", 0.0)
    ] * 4
    assert [row[1:] for row in actual if row[0] == 2] == [("el", pytest.approx(0.5))]


def test_model_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 300), None, "ab"[i % 2]) for i in range(60)]
    )
    config = SamplingConfig(passages=10, passage_chars=20)
    first, second = (
        fit_language_models(docs_df.repartition(n), config)["a"] for n in (1, 5)
    )
    assert (
        first.sample_length <= 10 * 21
        and first.targets.tolist() == second.targets.tolist()
    )
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_models(docs_df, SamplingConfig(max_languages=1))


def test_duplicates_do_not_affect_training_sample(spark):
    rows = [(i, generate_text(i, 30), None, "a") for i in range(20)] + [
        (20, generate_text(20, 30), None, "b")
    ]
    config = SamplingConfig(passages=10, passage_chars=20)
    baseline, with_duplicates = (
        fit_language_models(documents(spark, rows + rows[-2:] * n), config)
        for n in (0, 3_000)
    )
    assert set(with_duplicates) == {"a", "b"}
    assert all(
        with_duplicates[lang].targets.tolist() == baseline[lang].targets.tolist()
        for lang in baseline
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    assert predictions(
        documents(spark, [(1, "text")]), fit_language_models(documents(spark, []))
    ) == [(1, "und", 0.0)]
