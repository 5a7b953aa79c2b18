"""Tests for quality filtering. Each synthetic low-quality text is designed to violate one rule."""

import random
import re
from collections import Counter

from fenceline.llm import queries
from fenceline.llm.quality import (
    QualityRules,
    Threshold,
    drop_low_quality,
    evaluate_text_quality,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    PYTHON_OPERATOR_PATTERN,
    documents,
    generate_text,
)
from tests.support import get_test_data_dir, sorted_rows


def test_quality_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "#", " \n", "é|"]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(1, 120)),
        (200, "a " * 50_000),
    ]
    rows += [(201, "a " * 8), (202, "a " * 9), (203, "ab c " * 4 + "a bc " * 4)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *metrics, metrics[0] < 20 or 100 * metrics[-1] > 30 * metrics[0])
        for doc_id, text in rows
        for metrics in [brute_force.compute_quality_metrics(text)]
    ]
    actual = sorted_rows(queries.quality_verdicts(spark, str(tmp_path)))
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    words = generate_text(1).split()
    lines = [generate_text(seed, 7) for seed in range(10)]
    failing_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "doubled_words": " ".join(word for word in words for _ in range(2)),
        "word_length": " ".join(word if len(word) < 4 else word * 9 for word in words),
        "symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} {i:08}" for i, word in enumerate(words)),
        "capitals": " ".join(word if len(word) < 4 else word.upper() for word in words),
        "stop_words": " ".join(
            word for word in generate_text(1, 90).split() if len(word) > 3
        ),
        "repeated_lines": "\nHome\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "…\n".join(lines),
    }
    docs_df = documents(
        spark, [(0, text, rule) for rule, text in failing_text_by_rule.items()]
    )
    assert sorted_rows(
        docs_df.select("source", evaluate_text_quality("text")["failed"])
    ) == [(rule, [rule]) for rule in sorted(failing_text_by_rule)]


def test_threshold_bounds_are_inclusive(spark):
    rules = QualityRules(
        [Threshold("symbols", "n_symbols", "n_words", at_least=0.1, at_most=0.3)]
    )
    docs_df = documents(spark, [(n, "# " * n + "a " * (30 - n)) for n in (2, 3, 9, 10)])
    assert sorted_rows(drop_low_quality(docs_df, rules).select("doc_id")) == [
        (3,),
        (9,),
    ]


def test_short_text_is_exempt_from_noisy_ratio_rules(spark):
    text = (
        "- "
        + " ".join([word for word in generate_text(1).split() if len(word) > 3][:25])
        + "..."
    )
    assert drop_low_quality(documents(spark, [(1, text)])).count() == 1


def test_filter_preserves_duplicate_rows_and_schema(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    assert drop_low_quality(docs_df).dtypes == docs_df.dtypes
    assert [row[0] for row in sorted_rows(drop_low_quality(docs_df))] == [
        None,
        None,
        -6,
        -5,
        -5,
        -5,
    ]
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_verdicts_match_labels_and_are_computed_in_single_pass(spark, plan_of):
    verdicts_df = queries.quality_verdicts(spark, get_test_data_dir("sf0.01"))
    plan = plan_of(verdicts_df)
    assert (
        not re.search(f"Exchange|{PYTHON_OPERATOR_PATTERN}", plan)
        and plan.count("split(") == 1
    )
    labeled_df = verdicts_df.join(
        spark.read.parquet(f"{get_test_data_dir('sf0.01')}/labels.parquet"), "doc_id"
    )
    assert (
        labeled_df.filter("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        >= 0.99
    )
