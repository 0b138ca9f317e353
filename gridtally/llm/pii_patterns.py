"""Rule-based PII detection using regex patterns and validation checks."""

import re
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# (start, end, kind). Offsets are in code points, and the end is exclusive.
Span = tuple[int, int, str]

_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(rf"{_LOCAL_PART_CHAR}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The negative lookbehind stops the search from restarting at every character of a long run.
_NEXT_EMAIL_PATTERN = re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL_PATTERN.pattern}")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL_PATTERN.match(text, end) or _NEXT_EMAIL_PATTERN.search(
        text, end
    ):
        yield match
        end = match.end()


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return (len(digits), digits) <= (3, "255")


def passes_luhn(digits: list[str]) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_pattern_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    spans = (
        [(*match.span(), "email") for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if not _DIGIT_PATTERN.search(text):
        return spans
    for match in _IP_PATTERN.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            spans.append((*match.span(), "ip"))
    for match in _CARD_PATTERN.finditer(text):
        digits = _DIGIT_PATTERN.findall(match[0])
        if 12 <= len(digits) <= 19 and (not check_digit or passes_luhn(digits)):
            spans.append((*match.span(), "card"))
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            spans.append((*match.span(), "phone"))
    return spans
