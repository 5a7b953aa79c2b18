import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fenceline.llm import licenses, queries
from fenceline.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from fenceline.llm.licenses import LicenseScanConfig, lcs_length, scan_licenses
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import get_test_data_dir, sorted_rows


def test_license_family_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "GNU General Public",
        "general public",
        "License",
        "cc",
        "BY",
        "mit",
        "apache",
        "licensé",
        "x",
    ]
    rows = [
        (i, rng.choice(" -_\n").join(rng.choices(fragments, k=i)))
        for i in range(1, 150)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (200, "cc by " * 5_000),
        (201, generate_text(1, 30_000) + " MIT License"),
    ] + rows[-1:]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        n_words, matches = brute_force.find_license_names(text)
        positions = [position for position, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            n_words,
            len(matches),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )

    findings = sorted_rows(queries.license_findings(spark, str(tmp_path)))
    assert Counter(row[:6] for row in findings) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert all(
        base_labels == labels and score == bool(base_labels)
        for *_, base_labels, labels, score in findings
    )


def test_matches_edited_notice_as_one_span_and_ignores_partial_or_reordered_text(spark):
    words = [f"w{i}" for i in range(40)]
    texts = {
        1: ["intro", *words[:10], "new", "words", *words[10:25], *words[26:]],
        2: [*words[:20], "other", words[21], "other", *words[23:]],
        3: words + words,
        4: words[:25],
        5: words[20:] + words[:20],
        6: [*words[:20], *["filler"] * 30, *words[20:]],
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    findings_df = scan_licenses(
        docs_df, LicenseScanConfig([LicenseTemplate("own", " ".join(words), 0.8)])
    )
    assert sorted_rows(
        findings_df.selectExpr("doc_id", "inline(spans)").drop("template", "label")
    ) == [
        (1, 1, 41, 39 / 41),
        (2, 0, 40, 38 / 40),
        (3, 0, 40, 1.0),
        (3, 40, 40, 1.0),
    ]


def test_labels_every_standard_notice_despite_word_substitution(spark):
    texts = [
        re.sub(r"^((?:\S+ ){9})\S+", r"\1Acme Inc.", notice.text).replace(", ", ",\n# ")
        for notice in NOTICE_TEMPLATES
    ]
    findings_df = scan_licenses(
        documents(spark, list(enumerate(texts))), LicenseScanConfig(NOTICE_TEMPLATES)
    )
    assert sorted_rows(findings_df.select("doc_id", "spans.label")) == [
        (i, [notice.label]) for i, notice in enumerate(NOTICE_TEMPLATES)
    ]


def test_tolerates_insertions_up_to_similarity_threshold(spark):
    config = LicenseScanConfig(
        [
            *NOTICE_TEMPLATES,
            LicenseTemplate("long", " ".join(f"w{i}" for i in range(120)), 0.8),
        ]
    )
    texts, expected = [], []
    for template, words in zip(config.templates, config.template_words()):
        for position in range(3, len(words) - 2):
            for n_inserted in (1, len(words) // 4, len(words) // 4 + 1):
                tokens = [
                    *words[:position],
                    *["filler"] * n_inserted,
                    *words[position:],
                ]
                if len(words) / len(tokens) >= template.min_similarity:
                    expected.append(
                        (
                            len(texts),
                            0,
                            template.label,
                            len(tokens),
                            len(words) / len(tokens),
                        )
                    )
                texts.append(" ".join(tokens))
    findings_df = scan_licenses(documents(spark, list(enumerate(texts))), config)
    spans = sorted_rows(
        findings_df.selectExpr("doc_id", "inline(spans)").drop("template")
    )
    assert [
        span for span in spans if span[3] == len(texts[span[0]].split())
    ] == expected


def test_similarity_counts_matching_words_in_long_densely_edited_region(spark):
    words = [f"w{i}" for i in range(100)]
    text = " ".join(
        "other" if 20 <= i < 80 and i % 3 == 0 else word for i, word in enumerate(words)
    )
    findings_df = scan_licenses(
        documents(spark, [(1, text)]),
        LicenseScanConfig([LicenseTemplate("own", " ".join(words), 0.8)]),
    )
    assert sorted_rows(findings_df.select("spans.similarity")) == [([0.8],)]


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_recursive_definition(first, second):
    @cache
    def naive_lcs(a, b):
        if not (a and b):
            return 0
        return (
            1 + naive_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(naive_lcs(a[1:], b), naive_lcs(a, b[1:]))
        )

    assert lcs_length(first, second) == naive_lcs(first, second)


def test_kgram_generation_and_template_join_share_one_codegen_stage(
    spark, monkeypatch, capsys
):
    def collect_and_explain(matches_df):
        matches_df.collect()
        matches_df.explain()
        return matches_df

    monkeypatch.setattr(licenses, "materialize", collect_and_explain)
    queries.license_findings(spark, get_test_data_dir("sf0.001"))
    plan = (
        capsys.readouterr().out.split("Initial Plan")[0].split("BroadcastQueryStage")[0]
    )
    stages = re.findall(r"(\S*) (?:Generate|BroadcastHashJoin)", plan)
    assert len(stages) == 3 and len(set(stages)) == 1 and stages[0].startswith("*")
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_filters_positions_without_template_words_before_hashing_kgrams(spark, capsys):
    config = LicenseScanConfig()
    licenses.find_kgram_matches(
        documents(spark, [(1, generate_text(1))]),
        licenses._build_template_table(spark, config),
        config,
    ).explain()
    probe_side_plan = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert re.search(
        r"(?s)Generate inline.*Filter [^\n]*INSET.*Generate posexplode", probe_side_plan
    )


def test_tokenizer_regex_avoids_character_ranges(spark, plan_of):
    config = LicenseScanConfig()
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    plan = plan_of(
        licenses.find_kgram_matches(
            docs_df, licenses._build_template_table(spark, config), config
        )
    )
    (separators,) = re.findall(r"regexp_extract_all\(.*\[\^(.*?)\]\+", plan)
    assert "-" not in separators


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(0x180)), "\u2028", "\N{KELVIN SIGN}", "😀"]
    findings_df = scan_licenses(
        documents(spark, [(i, f"an MIT{char}License") for i, char in enumerate(chars)])
    )
    assert sorted_rows(findings_df.select("doc_id", "n_words", "spans.label")) == [
        (i, 3, ["mit"]) if char.isascii() and not char.isalnum() else (i, 2, [])
        for i, char in enumerate(chars)
    ]


@pytest.mark.parametrize(
    "name", ["Libre", "Licence Équitable", "Licence Libre du Québec"]
)
def test_finds_custom_names_at_text_boundaries_and_preserves_edge_case_rows(
    spark, name
):
    text = f"{name} or else {name}"
    n_name_words = len(name.split())
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (None, text),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "other words"),
        ],
    )
    findings_df = scan_licenses(
        docs_df, LicenseScanConfig([LicenseTemplate("own", name), *NOTICE_TEMPLATES])
    )
    assert sorted_rows(findings_df.select("doc_id", "n_words", "spans.first_word")) == [
        *(
            (doc_id, 2 * n_name_words + 2, [0, n_name_words + 2])
            for doc_id in (None, 1, 1)
        ),
        *((doc_id, 0, []) for doc_id in (2, 3, 4)),
        (5, 2, []),
    ]


def test_empty_input_returns_no_findings_and_template_without_words_raises(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="needs a word"):
        LicenseScanConfig([LicenseTemplate("none", "?!")])
