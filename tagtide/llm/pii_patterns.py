"""Regex patterns for standard PII formats, and validators for standard and variant formats."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# An email address consists of a local part, "@" and a domain. The patterns are written to run in
# linear time on long sequences of letters or digits.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMERIC_SEQUENCE_RE = re.compile(r"[+0-9][ ().0-9+-]{6,}")

# More permissive patterns for validating spans predicted by the tagger.
_DOT_PATTERN = r"(?:\.| ?[\[(](?:\.|dot)[\])] ?)"
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_LOOSE_EMAIL_RE = re.compile(
    rf"[\w%+-]++(?:{_DOT_PATTERN}[\w%+-]*+)*+{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    re.I,
)
_LOOSE_IP_RE = re.compile(rf"[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}")
_LOOSE_CARD_RE = re.compile(r"[0-9](?:[ .-]?[0-9]){12,18}")
_LOOSE_PHONE_RE = re.compile(
    r"(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{4}"
)


class Span(NamedTuple):
    """A character range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches of each PII kind and return the valid ones.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and
    phone numbers need a leading plus and 8 to 15 digits. Substrings of a rejected match are not
    retried.
    """
    spans = list(_find_email_spans(text))
    for numeric_match in _NUMERIC_SEQUENCE_RE.finditer(text):
        for match in _IP_RE.finditer(text, *numeric_match.span()):
            if _has_valid_octets(match[0]):
                spans.append(Span("ip", *match.span()))
        for match in _CARD_RE.finditer(text, *numeric_match.span()):
            if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                spans.append(Span("card", *match.span()))
        for match in _PHONE_RE.finditer(text, *numeric_match.span()):
            if 8 <= len(_extract_digits(match[0])) <= 15:
                spans.append(Span("phone", *match.span()))
    return sort_spans(spans)


def is_plausible_pii(kind: str, value: str) -> bool:
    """Check whether ``value`` is plausible PII of this kind, in a standard or variant format."""
    if kind == "email":
        return bool(_LOOSE_EMAIL_RE.fullmatch(value))
    if kind == "ip":
        return bool(_LOOSE_IP_RE.fullmatch(value)) and _has_valid_octets(value)
    if kind == "card":
        return bool(_LOOSE_CARD_RE.fullmatch(value)) and passes_luhn(
            _extract_digits(value)
        )
    return bool(_LOOSE_PHONE_RE.fullmatch(value))


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by kind in ``PII_KINDS`` order, then by start offset."""
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start() + 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
