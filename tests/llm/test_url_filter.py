"""Tests for URL filtering. All hosts and pages are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fenceline.llm import queries, url_filter
from fenceline.llm.columns import extract_matches
from fenceline.llm.segmentation import viterbi_segment, count_words
from fenceline.llm.url_filter import (
    UrlRule,
    UrlPolicy,
    classify_urls,
    extract_visible_text,
    replace_addresses_with_tlds,
)
from tests.llm.support import table
from tests.support import sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, is_bad boolean"
WORDS = "daily news garden tools city library lucky spins bonus example www com middlesex roads recipes".split()


@pytest.fixture
def word_counts(spark):
    return table(spark, "word string, count bigint", [(word, 100) for word in WORDS])


@pytest.fixture
def jumbled_pages(spark):
    """Return synthetic pages with malformed markup and addresses, plus null, empty and duplicate pages."""
    rng = random.Random(1)
    tokens = [
        *"   ..@:/?#aé𝐀8_-\n<>&;$\\",
        "bc",
        "://",
        "<script",
        "</script>",
        "<STYLE ",
        "</style >",
        "&amp;",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(5_000)]
    texts += [None, "", texts[0], " word" * 50_000 + ".example", " " + "a" * 200_000]
    return table(spark, PAGE_SCHEMA, [(1, None, text) for text in texts])


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", max_size=4), st.integers(1, 50)),
)
def test_viterbi_finds_most_probable_segmentation(name, counts):
    def probability(words):
        return math.prod(
            counts.get(word, 0.5 / 10 ** len(word)) / 1000 for word in words
        )

    splits = (
        offsets
        for n in range(len(name))
        for offsets in combinations(range(1, len(name)), n)
    )
    max_prob = max(
        probability([name[a:b] for a, b in pairwise([0, *offsets, len(name)])])
        for offsets in splits
    )
    words = viterbi_segment(name, counts, 1000)
    assert "".join(words) == name and math.isclose(probability(words), max_prob)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    long_host = "a" * 50_000 + ".com"
    cases = {
        "HTTP://WWW.Example.COM/en/A?x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "x://net/fr/%zz\n://b/": ("net", "/fr/%zz\n://b/", "net/fr/", "block"),
        "http://É.net?/es/": ("É.net", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table(
        spark,
        PAGE_SCHEMA,
        [(page_id, url) for url in cases for page_id in (1, 1, None)],
    ).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        (page_id, *fields) for fields in cases.values() for page_id in (1, 1, None)
    ]
    assert Counter(
        row[:5] for row in sorted_rows(queries.url_verdicts(spark, str(tmp_path)))
    ) == Counter(expected)


def test_segments_urls_and_learns_words_cooccurring_with_seed_words(spark, word_counts):
    clean = [f"www.{a}{b}.example/{b}" for a, b in combinations(WORDS[:6], 2)] + [
        "middlesexroads.example/news"
    ]
    seeded = [
        f"{name}.example/"
        for name in (
            "luckycasinospins",
            "pokerbonusspins",
            "luckybetsbonus",
            "x.casinobonus",
        )
    ]
    suspect = [*seeded, "files.example/online%50oker/bonus", "luckyspinsbonus.example/"]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(i, f"https://{url}") for i, url in enumerate(clean + suspect)],
    )
    by_host = {row.host: row for row in classify_urls(pages_df, word_counts).collect()}
    assert by_host["luckycasinospins.example"].words == [
        "lucky",
        "casino",
        "spins",
        "example",
    ]
    assert by_host["middlesexroads.example"].words == [
        "middlesex",
        "roads",
        "example",
        "news",
    ]
    assert {host for host, row in by_host.items() if row.verdict == "block"} == {
        url.split("/")[0] for url in suspect
    }


def test_segments_concatenated_host_even_if_it_appears_in_page_text(spark, tmp_path):
    footers = {
        "freebets.example.org": "&copy; freebets.example.org &middot; Partner: CasinoWin.example.org.",
        "casinowin.example.org": "Write to info@casinowin.example.org or see example.org:80/cheappills",
        "cheappills.example.org": "(https://cheappills.example.org/freebets?from=casinowin), http://freebets/",
        "gardentools.example.org": "Win free or cheap garden tools, for example. gardentools.example.org",
    }
    pages = [
        (i, f"https://{host}/", f"<footer>{text}</footer>")
        for i, (host, text) in enumerate(footers.items())
    ]
    table(spark, PAGE_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted_rows(
        queries.url_verdicts(spark, str(tmp_path)).select("page_id", "words", "verdict")
    ) == [
        (0, "free bets example org", "block"),
        (1, "casino win example org", "block"),
        (2, "cheap pills example org", "block"),
        (3, "garden tools example org", "allow"),
    ]


def test_classifier_trains_on_known_labels_and_block_rule_wins_ties(spark, word_counts):
    labelled = [
        (0, f"https://{word}recipes.example/{word}", None, True) for word in WORDS[:3]
    ]
    labelled += [
        (0, f"https://{word}.example/{word}", None, False) for word in WORDS[3:9]
    ]
    pages_df = table(spark, PAGE_SCHEMA, [*labelled, (1, "https://tie.test/")])
    policy = UrlPolicy(
        [UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")], seed_words=()
    )
    classified_df = classify_urls(pages_df, word_counts, policy, known=F.col("is_bad"))
    blocked_hosts = {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    }
    assert blocked_hosts == {
        "tie.test",
        *(f"{word}recipes.example" for word in WORDS[:3]),
    }


def test_counts_only_visible_words(spark):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (1, None, '<p class="x">Été&nbsp;été</p><SCRIPT>var a="</p>"</script>b<'),
            (2,),
        ],
    )
    assert sorted_rows(count_words(pages_df, extract_visible_text("html"))) == [
        ("b", 1),
        ("été", 2),
    ]


def test_markup_regex_uses_lookahead_without_missing_matches(
    spark, jumbled_pages, plan_of
):
    assert "(?=[<&])" in plan_of(
        spark.range(1).select(extract_visible_text(F.col("id").cast("string")))
    )
    baseline = F.regexp_replace("html", url_filter._MARKUP_PATTERN, " ")
    assert jumbled_pages.filter(
        ~extract_visible_text("html").eqNullSafe(baseline)
    ).isEmpty()


def test_address_regex_skips_plain_text_in_single_match(spark, monkeypatch):
    monkeypatch.setattr(
        F, "regexp_replace", lambda text, pattern, _: extract_matches(text, pattern)
    )
    matches_df = spark.range(1).select(
        replace_addresses_with_tlds(F.lit("See all of our pages at news.example"))
    )
    assert sorted_rows(matches_df) == [([" all of our pages at ", "news.example"],)]


def test_address_replacement_matches_unoptimised_regex(jumbled_pages):
    baseline = F.regexp_replace("html", url_filter._ADDRESS_PATTERN, " $1 ")
    assert jumbled_pages.filter(
        ~replace_addresses_with_tlds("html").eqNullSafe(baseline)
    ).isEmpty()


def test_empty_input_returns_no_verdicts(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    assert classify_urls(pages_df, count_words(pages_df, F.col("html"))).isEmpty()
