"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Mention(NamedTuple):
    """The span of a detected identifier, in code points. `end` is exclusive."""

    start: int
    end: int
    kind: str


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = list(map(int, reversed(_extract_digits(match))))
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Regex and validator for each identifier type. The lookbehinds do not change the matches: they only stop the
# regex engine from retrying at every character of a long run that has just failed to match.
IDENTIFIER_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

# Identifiers never span lines and always contain one of these characters, so other lines can be skipped.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Mention]:
    """Return each type's valid leftmost non-overlapping matches, sorted by start, then `IDENTIFIER_PATTERNS` order."""
    mentions, line_end = [], 0
    while prefilter_match := regex.search(PREFILTER_PATTERN, text, pos=line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        for kind, (pattern, is_valid) in IDENTIFIER_PATTERNS.items():
            matches = regex.finditer(pattern, text, pos=line_start, endpos=line_end)
            mentions += [
                Mention(*match.span(), kind) for match in matches if is_valid(match[0])
            ]
    return sorted(mentions, key=lambda mention: mention.start)


def normalise_entity(text: str, mention: Mention) -> str:
    """Return a canonical entity key for a mention, ignoring case and card or phone number formatting."""
    raw_value = text[mention.start : mention.end]
    return f"{mention.kind}:{_extract_digits(raw_value) if mention.kind in ('card', 'phone') else raw_value.lower()}"
