"""PII candidate span generation, with format and context features. Uses only built-in functions.

Generators are tuned for recall, and their spans may overlap. Their patterns use possessive quantifiers and match only
from the start of a character run, to avoid quadratic time and stack overflows on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fenceline.llm.columns import (
    bind,
    count_matches,
    extract_substrings,
    extract_matches,
    prefix_scan,
)

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32

# Keywords that typically precede a value of each PII kind.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write|courriel|correo",
    "ip": "ip|address|host|server|client",
    "card": "card|visa|mastercard|amex|carte|karte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|fax|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|compte|konto|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer",
}

# Keywords that typically precede a non-PII number or identifier.
_NON_PII_KEYWORDS = "version|release|build|commit|checksum|sha|md5|order|invoice|tracking|isbn|sku|part|serial|total"

# Prefixes of common API keys and access tokens.
_SECRET_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-|eyJ"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is zero if the last digit is a valid check digit."""

    def weight_digit(char: Column, i: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: (acc + x) % 10,
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(16, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidate spans from the matches of ``pattern``.

    ``clue`` is a prefilter regex: every candidate contains a match of it, so texts without one are skipped. A value
    that passes ``check`` is validated, meaning that its format alone identifies it as PII.
    """

    kind: str
    clue: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(False)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"[\[(](?:at|AT)[\])]"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
_CARD_NUMBER_PATTERN = (
    "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    CandidateGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    # The two patterns above also consume adjacent numbers, such as an expiry date. These match only standard formats.
    CandidateGenerator(
        "card",
        "[0-9]",
        rf"(?=2[2-7]|[3-6])(?<![0-9])(?:{_CARD_NUMBER_PATTERN})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "email",
        r"[\[(]",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?{_OBFUSCATED_AT} ?{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", "[:=]", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}"
    ),
    CandidateGenerator(
        "phone", "[0-9]", r"(?<![0-9])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){6,9}(?![0-9])"
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "[0-9]", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "secret", "[:=]", r"""(?<=[:=] ?["']?)[^\s"'=:,;<>/][^\s"',;<>]{5,}+"""
    ),
    CandidateGenerator(
        "secret",
        r"[0-9_-]|[A-Z]{2}|eyJ",
        r"(?<![\w+/-])(?=[\w+/-]*?(?:[0-9_-]|[A-Z]{2}|eyJ))[\w+/-]{20,}+",
    ),
)


def _has_context_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")


def _has_keyword_for_kind(span: Column) -> Column:
    return F.coalesce(
        *(
            F.when(span["kind"] == kind, _has_context_keyword(span["before"], keywords))
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        )
    )


def _is_well_formed(span: Column) -> Column:
    """Check whether the span's value has a plausible format for its kind."""
    value = span["value"]
    digits = extract_digits(span["value"])
    return (
        F.when(
            span["kind"] == "card",
            F.length(digits).between(13, 19) & (luhn_remainder(digits) == 0),
        )
        .when(span["kind"] == "phone", _is_phone_number(value))
        .when((span["kind"] == "ip") & ~value.contains(":"), _is_ip_address(value))
        .otherwise(True)
    )


def _match_ratio(span: Column, pattern: str) -> Column:
    return count_matches(span["value"], pattern) / F.length(span["value"])


FEATURES: dict[str, Callable[[Column], Column]] = {
    "generator": lambda span: span["generator"],
    "validated": lambda span: span["validated"],
    "length": lambda span: F.length(span["value"]),
    "digits": lambda span: count_matches(span["value"], "[0-9]"),
    "groups": lambda span: count_matches(span["value"], "[A-Za-z0-9]+"),
    "first_group": lambda span: F.length(
        F.regexp_extract(span["value"], "[A-Za-z0-9]+", 0)
    ),
    "last_group": lambda span: F.length(
        F.regexp_extract(F.reverse(span["value"]), "[A-Za-z0-9]+", 0)
    ),
    "lower_share": lambda span: _match_ratio(span, "[a-z]"),
    "upper_share": lambda span: _match_ratio(span, "[A-Z]"),
    "well_formed": _is_well_formed,
    "key_prefix": lambda span: span["value"].rlike(f"^(?:{_SECRET_KEY_PREFIXES})"),
    "joined_left": lambda span: span["before"].rlike(r"\w[./-]?\z"),
    "follows_number": lambda span: span["before"].rlike(r"[0-9]\)? \z"),
    "joined_right": lambda span: span["after"].rlike(r"^(?:[./-]?\w| [0-9])"),
    "own_cue": _has_keyword_for_kind,
    "impersonal_cue": lambda span: _has_context_keyword(
        span["before"], _NON_PII_KEYWORDS
    ),
}


def find_candidates(text: Column) -> Column:
    """Return an array of candidate PII spans.

    Each span has ``kind``, ``start``, ``end`` (code points, exclusive), ``validated`` and ``features``.
    """

    def add_features(span: Column) -> Column:
        features = F.struct(
            *(
                feature(span).cast("double").alias(name)
                for name, feature in FEATURES.items()
            )
        )
        return span.dropFields("generator", "value", "before", "after").withField(
            "features", features
        )

    prefilters = sorted({generator.clue for generator in CANDIDATE_GENERATORS})

    def run_generators(prefilter_hits: Column) -> Column:
        span_arrays = (
            F.when(
                prefilter_hits[prefilters.index(gen.clue)], _find_spans(text, i, gen)
            )
            for i, gen in enumerate(CANDIDATE_GENERATORS)
        )
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    candidates = bind(
        F.array(*(text.rlike(prefilter) for prefilter in prefilters)), run_generators
    )
    return F.transform(
        bind(candidates, lambda spans: _with_context(text, spans)), add_features
    )


def _with_context(text: Column, spans: Column) -> Column:
    """Add ``before`` and ``after`` context fields to each span. The context may overlap other spans."""

    def get_context_ranges(span: Column) -> Column:
        before = F.greatest(span["start"] - _CONTEXT_CHARS, F.lit(0)), span["start"]
        after = span["end"], span["end"] + 2
        return F.array(
            *(
                F.struct(start.alias("start"), end.alias("end"))
                for start, end in (before, after)
            )
        )

    def add_context(contexts: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: span.withField("before", contexts[2 * i]).withField(
                "after", contexts[2 * i + 1]
            ),
        )

    return bind(
        F.when(
            F.size(spans) > 0,
            extract_substrings(text, F.flatten(F.transform(spans, get_context_ranges))),
        ),
        add_context,
    )


def _find_spans(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    """Return one generator's spans, or null if none match. Offsets are cumulative sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                generator.check(matches[i]).alias("validated"),
                F.lit(generator_index).alias("generator"),
                matches[i].alias("value"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, lambda acc, x: acc + x), build_span
        )

    def build_spans(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind(
                F.split(text, generator.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return bind(extract_matches(text, generator.pattern), build_spans)
