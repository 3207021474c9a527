"""Rule-based detection of standard PII formats using regex patterns and checksums."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# These two patterns start with a plain digit so the regex engine can skip quickly over prose.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digit sum of 2 * d for each digit d. The Luhn checksum applies this to every second digit.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A PII entity of a given ``kind`` at code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers in linear time.

    Matches are leftmost and do not overlap within a kind. Those that fail validation are dropped.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        numeric_rules = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in numeric_rules:
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Match domains and extend left, since matching the local part first is slow on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def is_card(number: str) -> bool:
    """Return whether ``number`` has 12 to 19 digits and passes the Luhn checksum."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    checksum = sum(digits[::2]) + sum(
        LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15
