"""Tests for the corpus pipeline, using a synthetic corpus with injected low-quality and duplicate documents."""

from collections import Counter

import corpus_pipeline
from fenceline.operators.lineage import materialize
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(i, generate_text(100 + i, 200), "ab"[i % 2]) for i in range(60)]
    bad_rows = [
        (70, "buy " * 99, "a"),
        (71, clean_rows[1][1].capitalize(), "b"),
        (72, clean_rows[2][1].replace(" ", "  "), "a"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *bad_rows,
            *EDGE_CASE_DOCUMENTS[:-1],
            (-6, generate_text(8, 20_000), "c"),
        ],
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    filtered, exact_deduped, near_deduped, mixed, _ = id_counts_by_stage
    assert filtered == Counter([*range(60), 71, 72, -5, -5, -5, None, None, -6])
    assert filtered - exact_deduped == Counter([1, -5, None])
    assert exact_deduped - near_deduped == Counter([72])
    assert set(mixed) < set(near_deduped) and {mixed[i] for i in range(3, 60, 2)} == {
        1,
        2,
    }

    pieces = docs_df.toArrow().to_pylist()
    assert Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == mixed
    assert all(len(piece["ids"]) == 4 * piece["length"] for piece in pieces)
    assert max(brute_force.compute_sequence_lengths(pieces)) <= 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
