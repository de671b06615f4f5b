"""Regexes and validators for known PII formats and other identifier-like strings."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import regex

_MIN_IDENTIFIER_LENGTH = 6


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet := raw_octet.lstrip("0") or "0") <= 3 and int(octet) <= 255
        for raw_octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Maps each PII kind to its (regex, validator). A match can only start at the beginning of a run of its leading
# characters or at the end of the previous match; anchoring it there keeps the search linear on very long runs.
FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (
        regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
        _is_ip_address,
    ),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
# Matches a word containing a digit, "@" or "_", optionally followed by more digit groups.
_IDENTIFIER_PATTERN = regex.compile(
    r"(?<![\w.%+@/-])(?=[\w.%+/-]*?[0-9@_])[\w+@](?:[\w.%+@/-]*\w)?(?:(?<=[0-9])\)? \(?[0-9](?:[0-9-]*[0-9])?\b)*"
)
_NON_TRIGGER_BYTES = bytes(set(range(256)) - set(b"0123456789@_"))


def may_contain_mentions(text: bytes) -> bool:
    return bool(text.translate(None, _NON_TRIGGER_BYTES))


def find_mentions(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield ``(start, end, kind)`` for known-format matches, then for other identifier-like strings with kind ``None``.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying a shorter one.
    """
    known_spans = sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    yield from known_spans
    starts = [start for start, _, _ in known_spans]
    max_ends = [0, *accumulate((end for _, end, _ in known_spans), max)]
    for match in _IDENTIFIER_PATTERN.finditer(text):
        if (
            len(match[0]) >= _MIN_IDENTIFIER_LENGTH
            and max_ends[bisect_left(starts, match.end())] <= match.start()
        ):
            yield *match.span(), None
