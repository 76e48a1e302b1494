"""PII span detection: strict base rules and high-recall candidate generators."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "name")
MONTHS = """January February March April May June July August September October November
    December""".split()
STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Place Way".split()
)
TITLES = "Mrs Mr Ms Dr Prof Herr Frau Madame Monsieur Mme Sra Sr".split()


class Span(NamedTuple):
    """A labelled text span, with code point offsets ``start:end`` (end exclusive)."""

    kind: str
    start: int
    end: int


_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9][0-9]*")
_NOT_DIGIT = re.compile("[^0-9]")

_NUMBER_RUN = re.compile(r"\+?\(?[0-9]+(?:[\x20()./-]{1,3}[0-9]+)*")
_NUMBER_GROUP = re.compile(r"\+?\(?([0-9]+)")
_MAX_NUMBER_GROUPS = 7
_DIGIT_RANGES = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_MAILBOX = r"\w[\w%+'-]{0,40}+"
_LABEL = r"[\w-]{1,40}+"
_LOOSE_EMAIL = rf"(?i)\b{_MAILBOX}(?:{_DOT}{_MAILBOX}){{0,3}}{_AT}{_LABEL}(?:{_DOT}{_LABEL}){{1,4}}"
_MONTH = f"(?:{'|'.join(MONTHS)})"
_PROPER_NOUN = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_NAME_PREFIX = rf"(?:{'|'.join(TITLES)})\.? |Name: |name is "

# Anchors are a cheap prefilter: each pattern runs only within _ANCHOR_WINDOW_CHARS of its anchor.
_ANCHOR_WINDOW_CHARS = 120
_PATTERNS_BY_ANCHOR = {
    re.compile(anchor): [(kind, re.compile(pattern)) for kind, pattern in patterns]
    for anchor, patterns in {
        "@": [("email", _LOOSE_EMAIL)],
        r"[\[({](?:at|AT|dot|DOT)": [("email", _LOOSE_EMAIL)],
        " dot ": [("email", _LOOSE_EMAIL)],
        _NAME_PREFIX: [
            (
                "name",
                rf"\b(?:{_NAME_PREFIX})({_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}})\b",
            )
        ],
        _DIGITS.pattern: [
            ("ip", r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))"),
            ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"),
            ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
            ("birth_date", r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"),
            (
                "birth_date",
                rf"\b(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}}\b",
            ),
            (
                "address",
                rf"\b[0-9]{{1,5}} (?:{_PROPER_NOUN} ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)})\b",
            ),
        ],
    }.items()
}


def find_base_spans(text: str) -> list[Span]:
    """Return the spans that are redacted regardless of context, ordered by kind and start.

    Matches email addresses, IPv4 addresses with octets up to 255, numbers of 16 to 19 digits that
    pass the Luhn check, and numbers of 8 to 15 digits after a plus sign. Matches of each kind are
    leftmost and non-overlapping, and a match that fails validation is discarded entirely. Runs in
    linear time.
    """
    spans, min_start = [], 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            spans.append(Span("email", start, domain.end()))
            min_start = domain.end()
    windows = _find_anchor_windows(_DIGITS, text)
    for kind, pattern, is_valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card)):
        matches = (
            match for window in windows for match in pattern.finditer(text, *window)
        )
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return spans + [
        Span("phone", *m.span()) for m in _PHONE.finditer(text) if _is_phone(m[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for anchor, patterns in _PATTERNS_BY_ANCHOR.items():
        for window in _find_anchor_windows(anchor, text):
            for kind, pattern in patterns:
                matches = pattern.finditer(text, *window)
                yield from (
                    Span(kind, *match.span(pattern.groups)) for match in matches
                )
            if anchor == _DIGITS:
                for run in _NUMBER_RUN.finditer(text, *window):
                    yield from _iter_number_spans(text, run)


def extract_digits(value: str) -> str:
    """Return ``value`` with everything but ASCII digits removed."""
    return _NOT_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def is_ip_address(value: str) -> bool:
    """Return whether ``value`` is a valid IPv4 or IPv6 address."""
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _find_anchor_windows(anchor: re.Pattern, text: str) -> list[list[int]]:
    windows = []
    for match in anchor.finditer(text):
        if not windows or match.start() - _ANCHOR_WINDOW_CHARS > windows[-1][1]:
            windows.append([max(match.start() - _ANCHOR_WINDOW_CHARS, 0), 0])
        windows[-1][1] = match.end() + _ANCHOR_WINDOW_CHARS
    return windows


def _iter_number_spans(text: str, run: re.Match) -> Iterator[Span]:
    """Yield each window of adjacent digit groups, once per kind that allows its digit count."""
    groups = list(_NUMBER_GROUP.finditer(text, *run.span()))
    for i, first in enumerate(groups):
        num_digits = 0
        for last in groups[i : i + _MAX_NUMBER_GROUPS]:
            num_digits += len(last[1])
            kinds = (
                kind
                for kind, digit_range in _DIGIT_RANGES.items()
                if num_digits in digit_range
            )
            yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
