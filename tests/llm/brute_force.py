"""Brute-force reference implementations of the corpus operators, used to verify results on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction

import xxhash

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[i : i + 3] for i in range(max(1, len(tokens) - 2))] if tokens else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def components(nodes, has_edge) -> list[set]:
    groups = []
    for node in nodes:
        adjacent = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return groups


def find_license_names(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and a (word position, label) pair for each license family name found."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    positions = range(len(tokens))
    return len(tokens), [
        (i, label)
        for i in positions
        for name, label in phrases
        if tokens[i : i + len(name)] == name
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_mix_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    targets, budget, remaining = {}, sum(sizes.values()), dict(weights)
    while remaining:
        quotas = {
            source: Fraction(budget * weight, sum(remaining.values()))
            for source, weight in remaining.items()
        }
        capped_sources = [
            source
            for source, quota in quotas.items()
            if quota > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | {source: float(quota) for source, quota in quotas.items()}
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del remaining[source]
    return targets


def find_validated_pii(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


def compute_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each packed sequence. Raise if its pieces are not contiguous from offset zero."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        if piece["offset"] != sequence_lengths[piece["sequence_id"]]:
            raise AssertionError(f"There is a gap or an overlap before {piece}.")
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return list(sequence_lengths.values())


def count_cross_parse_phrases(sample: str, text: str) -> int:
    n_phrases = 0
    while text:
        match_length = max(
            (n for n in range(1, len(text) + 1) if text[:n] in sample), default=1
        )
        n_phrases, text = n_phrases + 1, text[match_length:]
    return n_phrases
