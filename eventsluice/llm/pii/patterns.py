"""Match email addresses, IPv4 addresses, card numbers and international phone numbers in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans in code points, sorted by start and then in ``PATTERN_KINDS`` order.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not truncated.
    """
    spans = [("email", *span) for span in _find_emails(text)]
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each ``@``.

    A forward search would rescan a long word from each of its characters.
    """
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
