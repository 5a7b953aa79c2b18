"""URL classification: explicit rules first, then multinomial naive Bayes over the segmented words of host and path."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import nested_literal, lower_ascii, null_to_empty
from fenceline.llm.segmentation import extract_names, segment_names
from fenceline.operators.lineage import materialize

# Keywords for gambling, adult, drug, fraud and advertising sites, one category per line.
SEED_WORDS = tuple("""
    casino poker bets betting gambling jackpot slots roulette lottery
    adult porn xxx escort nude erotic
    pills viagra cialis steroids
    spam scam phishing malware warez keygen
    ads adserver popunder clickbait
    """.split())

_PSEUDO_COUNT = 0.1

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w{1,12};"

# This lookahead checks each plain-text character once instead of trying every markup alternative.
_MARKUP_START_PATTERN = r"(?=[<&])"

# Matches a URL, email address or dotted hostname and captures its TLD. Possessive quantifiers ensure linear time.
_DOMAIN_LABEL_CHAR = r"[\p{L}\p{N}_-]"
_ADDRESS_PATTERN = (
    rf"(?<!{_DOMAIN_LABEL_CHAR}){_DOMAIN_LABEL_CHAR}++(?:://{_DOMAIN_LABEL_CHAR}*+|(?=[.@]{_DOMAIN_LABEL_CHAR}))(?:@{_DOMAIN_LABEL_CHAR}++|\.({_DOMAIN_LABEL_CHAR}++))*+"
    r"(?::[0-9]++)?(?:[/?#][\p{L}\p{N}\p{Punct}]*+)?"
)

# Fast path: a span between two spaces with no dot, at sign or colon cannot contain an address. Capturing the whole
# span and substituting it back avoids trying the address pattern at each character.
_PLAIN_TEXT_PATTERN = r" ([^.@:]*) "


class UrlRule(NamedTuple):
    """Matches the lowercase ``host`` and all of its subdomains, if the URL's path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlPolicy:
    """URL filter settings. A URL that matches no rule is blocked if its block probability is at least ``threshold``.

    The classifier is trained on the crawl itself. URLs containing any of the ``seed_words`` are the positive examples,
    from which it learns the words that co-occur with the seeds.
    """

    rules: Sequence[UrlRule] = ()
    seed_words: Sequence[str] = SEED_WORDS
    threshold: float = 0.9


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, tags and entities from HTML. Approximate, but sufficient for word counts."""
    return F.regexp_replace(html, f"{_MARKUP_START_PATTERN}(?:{_MARKUP_PATTERN})", " ")


def replace_addresses_with_tlds(text: Column | str) -> Column:
    """Replace URLs, email addresses and hostnames with their top-level domains.

    Pages often contain their own addresses, and a concatenated name that is counted as a word would not be segmented.
    """
    return F.regexp_replace(text, f"{_PLAIN_TEXT_PATTERN}|{_ADDRESS_PATTERN}", " $1$2 ")


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    policy: UrlPolicy = UrlPolicy(),
    known: Column | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``block_probability``.

    Reads ``page_id`` and ``url`` without truncation. ``word_counts`` provides a ``count`` per ``word`` for
    segmentation, ideally from text cleaned with ``replace_addresses_with_tlds``. Where the boolean ``known`` is not
    null, it overrides the training label derived from the seed words.

    The longest matching rule takes precedence, with ties resolved in favour of blocking. A URL that is null or has no
    ``://`` gets an empty host and path. A URL without words is allowed unless a rule blocks it. Null and duplicate
    ids are preserved, with one result per input row. Other columns are ignored regardless of name, and empty input
    returns no rows.
    """
    url = null_to_empty("url")
    urls = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
            (F.lit(None) if known is None else known).cast("boolean").alias("known"),
        )
    )
    seed_words = nested_literal(list(policy.seed_words), "array<string>")
    urls = materialize(_with_url_words(urls, word_counts, seed_words))
    examples = urls.select(
        "host",
        "words",
        F.coalesce("known", F.arrays_overlap("words", seed_words)).alias("blocked"),
    )
    prior, weights = fit_naive_bayes(examples)

    scores = urls.select("row", F.explode("words").alias("word")).join(weights, "word")
    scores = scores.groupBy("row").agg(F.sum("log_odds").alias("log_odds"))
    probability = F.zeroifnull(1 / (1 + F.exp(-prior - F.col("log_odds"))))
    predicted_verdict = F.when(probability >= policy.threshold, "block").otherwise(
        "allow"
    )
    scored_urls = urls.join(scores, "row", "left").withColumn(
        "fit", _longest_matching_rule(policy.rules)
    )
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        F.concat("fit.host", "fit.path").alias("rule"),
        F.coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "words",
        probability.alias("block_probability"),
    )


def fit_naive_bayes(examples: DataFrame) -> tuple[float, DataFrame]:
    """Fit on ``host``, ``words`` and ``blocked``; return the prior log-odds and each ``word``'s ``log_odds``.

    Each host is counted once per word and class, so large sites cannot dominate. Each class is smoothed in
    proportion to its size, since equal pseudo-counts would bias every rare word towards the minority class.
    """
    is_blocked = F.col("blocked")
    class_counts = F.count_if(is_blocked).alias("n_blocked"), F.count_if(
        ~is_blocked
    ).alias("n_allowed")
    host_words = examples.select(
        "host", "blocked", F.explode("words").alias("word")
    ).distinct()
    counts = materialize(host_words.groupBy("word").agg(*class_counts))
    n_blocked_words, n_allowed_words = (
        n or 1 for n in counts.agg(F.sum("n_blocked"), F.sum("n_allowed")).first()
    )
    n_blocked_hosts, n_allowed_hosts = (
        examples.select("host", "blocked").distinct().agg(*class_counts).first()
    )

    smoothing = _PSEUDO_COUNT / (n_blocked_words + n_allowed_words)
    odds = (F.col("n_blocked") / n_blocked_words + smoothing) / (
        F.col("n_allowed") / n_allowed_words + smoothing
    )
    return math.log((n_blocked_hosts + 1) / (n_allowed_hosts + 1)), counts.select(
        "word", F.log(odds).alias("log_odds")
    )


def _with_url_words(
    urls: DataFrame, word_counts: DataFrame, seed_words: Column
) -> DataFrame:
    """Add a ``words`` column with the words of the host and path, in order. Each distinct name is segmented once."""
    seed_counts = urls.sparkSession.range(1).select(
        F.explode(seed_words).alias("word"), F.lit(1).alias("count")
    )
    vocabulary = word_counts.select("word", "count").union(seed_counts)
    path = F.coalesce(F.try_url_decode("path"), "path")
    names = urls.select(
        "row",
        F.posexplode(extract_names(F.concat_ws("/", "host", path))).alias(
            "place", "name"
        ),
    )
    # Materialize so that AQE can split join partitions skewed by hot keys such as "com".
    segmented = names.join(materialize(segment_names(names, vocabulary)), "name")
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    )
    urls_with_words = urls.join(
        segmented.groupBy("row").agg(ordered_words.alias("words")), "row", "left"
    )
    return urls_with_words.withColumn("words", F.coalesce("words", F.array()))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )
    return F.get(F.filter(rule_array, matches_url), 0)
