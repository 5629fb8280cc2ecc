"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# PII patterns in order of precedence. Group 1 captures the entity. The second alternative for emails and
# the lookbehind for IP addresses skip start positions that cannot match, which keeps scans linear.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
    ),
    "ip": re.compile(r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

_DIGITS = "0123456789"


class Entity(NamedTuple):
    """A PII match spanning code points ``[start, end)``, with a normalized ``value`` independent of formatting."""

    kind: str
    start: int
    end: int
    value: str


def find_entities(text: str) -> list[Entity]:
    """Return each kind's leftmost matches that pass validation, sorted by start, then kind. Kinds may overlap."""
    has_at_sign = "@" in text
    has_digit = any(digit in text for digit in _DIGITS)
    entities = [
        Entity(kind, *match.span(), f"{kind}:{value}")
        for kind, pattern in PATTERNS.items()
        if (has_at_sign if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and (value := _normalize_if_valid(kind, match[1]))
    ]
    return sorted(entities, key=lambda entity: entity.start)


def _normalize_if_valid(kind: str, match: str) -> str | None:
    if kind == "email":
        return match.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = re.sub("[^0-9]", "", match)
    is_valid = (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )
    return digits if is_valid else None


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
