"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

# A match that fails at the start of a character run also fails within it, so (*SKIP) keeps the search linear.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
IDENTIFIER_KINDS = tuple(_PATTERNS)
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"


class Mention(NamedTuple):
    """An identifier's span in code points (end exclusive) and its normalized ``entity`` value."""

    kind: str
    start: int
    end: int
    entity: str


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _normalize_entity(kind: str, matched_text: str) -> str | None:
    """Return the canonical form of a match, or None if it fails validation for its kind."""
    if kind == "email":
        return matched_text.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in matched_text.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = "".join(filter(str.isdigit, matched_text))
    if kind == "card":
        return digits if 13 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return f"+{digits}" if 9 <= len(digits) <= 15 else None


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches of each kind in turn. Invalid matches are dropped, not retried."""
    return [
        Mention(kind, *match.span(), entity)
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if (entity := _normalize_entity(kind, match[0]))
    ]
