"""Detect and redact direct identifiers: email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points from ``start`` to ``end`` (exclusive) and its replacement text."""

    start: int
    end: int
    kind: str
    replacement: str


def _extract_digits(value: str) -> str:
    return regex.sub("[^0-9]", "", value)


def _normalize_ip_address(value: str) -> str | None:
    parts = [part.lstrip("0") or "0" for part in value.split(".")]
    return (
        ".".join(parts)
        if all(len(part) <= 3 and int(part) <= 255 for part in parts)
        else None
    )


def _normalize_card_number(value: str) -> str | None:
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    passes_luhn = (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    return digits if passes_luhn else None


def _normalize_phone_number(value: str) -> str | None:
    digits = _extract_digits(value)
    return digits if 10 <= len(digits) <= 15 else None


class _Detector(NamedTuple):
    """A pattern and its normalizer, ``canonical``, which returns None for invalid values.

    ``guard`` skips start positions inside a run that failed to match, keeping the search linear.
    """

    pattern: str
    canonical: Callable[[str], str | None]
    guard: str = ""


_DETECTORS = {
    "email": _Detector(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        str.lower,
        guard=r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    "ip": _Detector(
        r"[0-9]+(?:\.[0-9]+){3}", _normalize_ip_address, guard=r"(?<![0-9])"
    ),
    "card": _Detector(r"[0-9](?:[ -]?[0-9]){13,}", _normalize_card_number),
    "phone": _Detector(r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone_number),
}
_COMPILED_PATTERNS = {
    kind: regex.compile(detector.guard + detector.pattern)
    for kind, detector in _DETECTORS.items()
}

IDENTIFIER_KINDS = tuple(_DETECTORS)
CANDIDATE_PATTERN = "|".join(detector.pattern for detector in _DETECTORS.values())


def find_identifiers(text: str) -> list[tuple[Span, str]]:
    """Return the span and entity key of each valid identifier. Different kinds may overlap."""
    return [
        (Span(*match.span(), kind, f"[{kind.upper()}]"), f"{kind}:{value}")
        for kind, detector in _DETECTORS.items()
        for match in _COMPILED_PATTERNS[kind].finditer(text)
        if (value := detector.canonical(match.group()))
    ]


def rewrite(text: str, spans: list[Span]) -> str:
    """Replace the spans, merging overlaps into the earliest span (the longest on ties)."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
