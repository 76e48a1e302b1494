"""Format and context features of candidate PII spans, used as input to the boosted trees."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from tillback.llm.boosting import NUM_BINS
from tillback.llm.pii_spans import (
    KINDS,
    Span,
    iban_remainder,
    is_ip_address,
    passes_luhn,
)

# Cue words for each kind of PII, in English, German, French and Spanish.
PII_CUES = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip host client server login connected".split(),
    "card": "card visa mastercard amex credit debit payment karte carte tarjeta".split(),
    "phone": "phone tel telephone call mobile cell fax dial telefon téléphone teléfono".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "national_id": "ssn social security taxpayer passport ausweis dni".split(),
    "birth_date": "born birth birthday dob geboren naissance nacimiento".split(),
    "address": "lives address home deliver ship adresse dirección".split(),
    "name": "patient customer dear signed".split(),
}
# Cue words indicating that the following number or name is not PII.
NON_PII_CUES = """order invoice isbn version build release serial sku ref tracking ticket price total
    timestamp population score pages published updated install package""".split()
_EMAIL_TLDS = frozenset("com org net edu gov info io de fr es uk eu".split())

_WORD = re.compile(r"[^\W\d_]+")
_DIGIT_GROUP = re.compile("[0-9]+")
_NUMBER_BEFORE = re.compile(r"[0-9]([ ()./:,-]{0,3})\Z")
_NUMBER_AFTER = re.compile(r"([ ()./:,-]{0,3})[0-9]")
_CONTEXT_CHARS = 48


def build_feature_matrix(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Return one row of uint8 features per (text, span) pair, clipped to ``NUM_BINS - 1``."""
    rows = [_extract_features(text, span) for text, span in candidates]
    return np.minimum(rows, NUM_BINS - 1).astype(np.uint8)


def _extract_features(text: str, span: Span) -> list[int]:
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(span.kind, value),
        *_extract_context_features(span.kind, before, after),
    ]


def _extract_format_features(kind: str, value: str) -> list[int]:
    groups = _DIGIT_GROUP.findall(value) or [""]
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups]
    return [
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        len(groups),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        digits.startswith("0"),
        digits.startswith("1"),
        *(value.count(char) for char in " -./:@+("),
        value.count("(") != value.count(")"),
        any(char in value for char in "[({"),
        " dot " in value.lower(),
        _is_well_formed(kind, value, digits),
    ]


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(digits) and (len(digits) == 16 or digits[0] in "23456")
        case "iban":
            return iban_remainder(value) == 1
        case "ip":
            return is_ip_address(value)
        case "email":
            return re.split(r"\W", value.lower())[-1] in _EMAIL_TLDS
        case "national_id":
            return bool(re.fullmatch(r"\d{3}-\d\d-\d{4}", value))
        case "phone":
            return bool(re.fullmatch(r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", value))
    return False


def _extract_context_features(kind: str, before: str, after: str) -> list[int]:
    words_before = _WORD.findall(before.lower())[::-1]
    words_after = _WORD.findall(after.lower())

    def distance_to_cue(words: list[str], cues: list[str]) -> int:
        return next((i for i, word in enumerate(words) if word in cues), NUM_BINS)

    def encode_adjacency(number_match: re.Match | None) -> int:
        return 0 if number_match is None else 1 if " " in number_match[1] else 2

    return [
        distance_to_cue(words_before, PII_CUES[kind]),
        distance_to_cue(words_after, PII_CUES[kind]),
        distance_to_cue(words_before, NON_PII_CUES),
        encode_adjacency(_NUMBER_BEFORE.search(before[-4:])),
        encode_adjacency(_NUMBER_AFTER.match(after)),
        before[-1:].isalpha() or after[:1].isalpha(),
        before.endswith(tuple("$€£#/=_-")),
    ]
