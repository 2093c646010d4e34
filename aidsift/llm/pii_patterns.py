"""PII kinds, regexes for their standard formats, and validators for the matches."""

import ipaddress
import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "secret")

# Suffixes are optional so that a prefix without one is consumed whole instead of rescanned. No
# match could start later within that prefix, so this finds the leftmost matches in linear time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range of code points containing PII of the given kind."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by kind and start."""
    detectors = (
        (
            "email",
            _EMAIL.finditer(text) if "@" in text else (),
            lambda found: "@" in found,
        ),
        ("ip", _IP.finditer(text), _is_ipv4),
        ("card", _CARD.finditer(text), lambda found: _is_card(found, 16)),
        (
            "phone",
            _PHONE.finditer(text),
            lambda found: 8 <= len(_extract_digits(found)) <= 15,
        ),
    )
    return [
        Span(kind, *match.span())
        for kind, matches, is_valid in detectors
        for match in matches
        if is_valid(match[0])
    ]


def is_plausible(kind: str, found: str) -> bool:
    """Check whether a model prediction is plausible for its kind. More lenient than the regexes."""
    if kind == "email":
        return bool(
            re.search(r"\w ?(@|[\[(]at[\])]) ?[\w-]+ ?(\.|[\[(]dot[\])]) ?\w", found)
        )
    if kind == "ip":
        return _is_ipv4(found) or _is_ipv6(found)
    if kind == "secret":
        return bool(
            re.fullmatch(r"(?=.*[0-9])(?=.*[A-Za-z])[\w+/=-]{20,}", found, re.ASCII)
        )
    if kind == "card":
        return not found.strip("0123456789 -") and _is_card(found, 13)
    is_phone_format = not found.strip("0123456789 ().+-") and not found.isdigit()
    return (
        is_phone_format
        and 10 <= len(_extract_digits(found)) <= 15
        and found.count(".") < 3
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]+", "", found)


def _is_card(found: str, min_digits: int) -> bool:
    digits = _extract_digits(found)
    return min_digits <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_ipv4(found: str) -> bool:
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return bool(re.fullmatch(rf"{octet}(?:\.{octet}){{3}}", found))


def _is_ipv6(found: str) -> bool:
    try:
        return len(found) > 8 and bool(ipaddress.IPv6Address(found))
    except ValueError:
        return False
