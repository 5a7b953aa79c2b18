"""Synthetic annotated sentences for training a PII detector when no labelled data is available.

Every value is randomly generated from a format template and inserted into a sentence after one of several prefixes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenceline.llm.columns import nested_literal, uniform
from fenceline.llm.pii_candidates import extract_digits, luhn_remainder

# Character set for each format placeholder. "?" is the Luhn check digit, and text after "|" is not part of the value.
# "&" separates the values of a list.
_PLACEHOLDERS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ("", "and ", "see ", "it was ", "de la ", "with the ")
_PHONE_PREFIXES = ("phone: ", "call ", "Tel. ", "mobile number is ", "Telefon ")
_SECRET_PREFIXES = (
    "password=",
    "password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "PASSWORD = ",
)
_SETTING_PREFIXES = ("name=", "Note: ", "color: ", 'class="', "x = ")
_NUMERIC_PREFIXES = ("row 17 ", "in 2024 ", "3 ")
_COMMERCE_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "part ",
    "SKU=",
)

# Positive examples as (PII kind, prefixes after which a value counts as that kind, value formats).
_PII_TEMPLATES = (
    (
        "email",
        (*_NEUTRAL_PREFIXES, "email: "),
        (
            "~~~~~.##@~~~~.example",
            "~~~~ [at] ~~~~~ [dot] example",
            "~~~(at)~~~~.example",
        ),
    ),
    (
        "ip",
        (*_NEUTRAL_PREFIXES, "IP ", "client "),
        ("1##.!#.#.1##", "2001:db8:%%%%:%%:%%%:%%%%:%:%%%%", "fe80::%%%%:%%%:%%%%"),
    ),
    (
        "card",
        (*_NEUTRAL_PREFIXES, "card "),
        (
            "4##############?",
            "5### #### #### ###?",
            "37## ###### ####?",
            "34############?",
        ),
    ),
    ("card", ("card number ", "Visa: "), ("4###############", "5###-####-####-####")),
    (
        "card",
        (*_NEUTRAL_PREFIXES, "card "),
        (
            "4##############?| 0!/2#",
            "5### #### #### ###?| ###",
            "37############?| #######",
        ),
    ),
    ("card", _NUMERIC_PREFIXES, ("5##############?", "4###-####-####-###?| 1#/2# ###")),
    (
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("+1 (!##) !##-####| 20##-0!-1#", "+!# !## #######| !####"),
    ),
    (
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("+1 (!##) !##-####", "+!# !## #######", "(!##) !##-####", "!##-!##-####"),
    ),
    (
        "phone",
        _PHONE_PREFIXES,
        ("!##!######", "0!## #######", "0! ## ## ## ##", "!##.!##.####"),
    ),
    ("national_id", (*_NEUTRAL_PREFIXES, "SSN "), ("!##-##-####",)),
    ("national_id", ("SSN: ", "social security number "), ("!########", "!## ## ####")),
    (
        "phone",
        (*_NEUTRAL_PREFIXES, *_PHONE_PREFIXES),
        ("!##-!##-####&!##-!##-####&!##-!##-####", "(!##) !##-####&(!##) !##-####"),
    ),
    ("phone", _PHONE_PREFIXES, ("!##!######&!##!######", "!##.!##.####&!##.!##.####")),
    (
        "national_id",
        (*_NEUTRAL_PREFIXES, "SSN "),
        ("!##-##-####&!##-##-####&!##-##-####",),
    ),
    ("national_id", ("SSN: ",), ("!########&!########&!########",)),
    (
        "iban",
        (*_NEUTRAL_PREFIXES, "IBAN "),
        (
            "^^####################",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### ##",
        ),
    ),
    (
        "secret",
        _SECRET_PREFIXES,
        ("~~~~~~##", "*" * 12, "%" * 18, "%" * 40, "*" * 32, "~~~~~~~~~"),
    ),
    (
        "secret",
        (*_NEUTRAL_PREFIXES, "Bearer "),
        (
            "AKIA^^^!^^^^^!^^^^^^",
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
        ),
    ),
)

# Hard negatives that resemble PII: versions, dates, amounts, order numbers, hashes, long words, settings.
_NON_PII_TEMPLATES = (
    (
        None,
        (*_NEUTRAL_PREFIXES, "version ", "build "),
        ("#.#.!###.#", "1#.0.!####.!##", "!.!#.9##.#"),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "on ", "time: "),
        ("20##-0!-1#", "1#.0!.20##", "0!/1#/20##", "1#:3#:4#", "20##-0!-1# 1#:3#:4#"),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "total "),
        (
            "!## ### ###",
            "!#.###.###",
            "!#####.##",
            "19##-20##",
            "!#######",
            "0.#########",
        ),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_COMMERCE_PREFIXES),
        (
            "!########",
            "!#########",
            "!###########",
            "1############",
            "9###############",
        ),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_NUMERIC_PREFIXES),
        ("4###############", "5### #### #### ####| ###", "3##############| #######"),
    ),
    (
        None,
        _COMMERCE_PREFIXES,
        ("!##-!##-####", "!##-##-####", "!##-#######-#######", "^^#########^^"),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, *_COMMERCE_PREFIXES),
        ("!########&!########&!########", "!#########&!#########"),
    ),
    (
        None,
        _COMMERCE_PREFIXES,
        ("!##-!##-####&!##-!##-####", "!##-##-####&!##-##-####"),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "ISBN "),
        (
            "978-#-###-#####-#",
            "978##########",
            "!# !# !# !# !# !# !#",
            "+!.##",
            "+!# ###",
        ),
    ),
    (
        None,
        (*_NEUTRAL_PREFIXES, "commit ", "checksum: ", "id="),
        ("%" * 40, "%" * 32, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        (
            "^" * 20,
            "^" * 25,
            "~~~~~-~~~-~~~~~~~-~~~~",
            "~~~~_~~~~~~~~_~~~~~~~~",
            "~~~/~~~~~~/20##/~~~~~~~",
        ),
    ),
    (
        None,
        _SETTING_PREFIXES,
        ("~~~~~~~", "^~~~~~~~~", "%%%%%%", "~~~~~~##", "~~~_~~~~"),
    ),
)

_OPENINGS = (
    "",
    "We heard from them yesterday, ",
    "Details follow.\n",
    "Wie besprochen ",
)
_SEPARATORS = (", ", " ", " or ", "/")
_ENDINGS = ("", " and more", ", as agreed.", "\nThanks", '" then')


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` with labelled PII ``spans``: one span per value, or none for negative examples."""
    templates = [
        {"kind": kind, "leads": prefixes, "format": value_format}
        for kind, prefixes, value_formats in _PII_TEMPLATES + _NON_PII_TEMPLATES
        for value_format in value_formats
    ]
    templates = nested_literal(
        templates, "array<struct<kind: string, leads: array<string>, format: string>>"
    )
    charsets = nested_literal(
        {symbol: list(chars) for symbol, chars in _PLACEHOLDERS.items()},
        "map<string, array<string>>",
    )

    def sample_from(options: Column, salt: Column | str) -> Column:
        return options[
            (uniform(F.lit(seed), "id", F.lit(salt)) * F.size(options)).cast("int")
        ]

    def fill_placeholder(symbol: Column, position: Column) -> Column:
        return F.coalesce(
            sample_from(F.try_element_at(charsets, symbol), position), symbol
        )

    def with_check_digit(value: Column) -> Column:
        check_digit = (
            10 - luhn_remainder(F.concat(extract_digits(value), F.lit("0")))
        ) % 10
        return F.replace(value, F.lit("?"), check_digit.cast("string"))

    sampled_df = spark.range(n_examples).withColumn(
        "recipe", sample_from(templates, "recipe")
    )
    filled = F.split(
        F.array_join(F.transform(F.split("recipe.format", ""), fill_placeholder), ""),
        r"\|",
    )
    parts_df = sampled_df.withColumn("filled", filled).select(
        "recipe.kind",
        F.concat(
            sample_from(F.lit(list(_OPENINGS)), "opening"),
            sample_from(F.col("recipe.leads"), "lead"),
        ).alias("before"),
        F.transform(F.split(F.get("filled", 0), "&"), with_check_digit).alias("values"),
        sample_from(F.lit(list(_SEPARATORS)), "separator").alias("separator"),
        F.concat_ws(
            "", F.get("filled", 1), sample_from(F.lit(list(_ENDINGS)), "ending")
        ).alias("after"),
    )

    def render_text_through(n_values: Column) -> Column:
        return F.concat(
            "before",
            F.call_function(
                "concat_ws", F.col("separator"), F.slice("values", 1, n_values)
            ),
        )

    def build_span(value: Column, i: Column) -> Column:
        end = F.length(render_text_through(i + 1))
        span = F.struct(
            "kind", (end - F.length(value)).alias("start"), end.alias("end")
        )
        return F.when(F.col("kind").isNotNull(), span)

    text = F.concat(render_text_through(F.size("values")), "after")
    return parts_df.select(
        text.alias("text"),
        F.array_compact(F.transform("values", build_span)).alias("spans"),
    )
