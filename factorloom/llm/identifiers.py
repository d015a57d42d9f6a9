"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
# RE2 prefilter that matches every text containing an identifier.
PREFILTER_PATTERN = r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]|[0-9](\.[0-9]+){3}|[0-9]([ -]?[0-9]){15}|\+[0-9][ ().0-9-]{7}"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Match only at the start of a run of local-part characters to keep the search linear on long runs.
_EMAIL_AT_RUN = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, normalised value) for each identifier, ordered by kind then start.

    Within a kind, matches are leftmost and do not overlap. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN.search(text, position):
        yield "email", *match.span(), match[0].lower()
        position = match.end()
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield "ip", *match.span(), ".".join(octets)
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span(), digits
    for match in _PHONE.finditer(text):
        if 8 <= len(digits := _extract_digits(match[0])) <= 15:
            yield "phone", *match.span(), digits


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(digits: str) -> bool:
    undoubled_sum = sum(map(int, digits[::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0
