"""Regex-based PII detection with validation: email and IPv4 addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX = (string.ascii_letters + string.digits + "._%+-").encode()
_AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids quadratic time on long digit runs without dropping any matches.
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(byte for byte in range(256) if chr(byte) not in string.digits)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def pattern_spans(text: bytes) -> list[Span]:
    """Return byte spans of the leftmost matches that pass validation, ordered by kind, then start.

    Invalid matches are dropped without retrying substrings. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text)) if b"@" in text else []
    if _extract_digits(text):
        detectors = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: bytes) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @, in linear time even on long words."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = _extract_digits(match).decode()
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)
